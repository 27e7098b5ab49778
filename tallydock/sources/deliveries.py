"""Sources of delivered CSV data: files read in place, or an archive table of their lines.

Every job accepts either source. Both can split a single large file across multiple tasks.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    convert_timezone,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    min_by,
    regexp_replace,
    replace,
    spark_partition_id,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallydock.filesystem import list_hidden_files, list_input_files, escape_glob
from tallydock.functions.csv_text import (
    is_blank,
    unquote_permissive_field,
    split_fields_permissive,
    strip_carriage_return,
)
from tallydock.functions.literals import array_literal
from tallydock.functions.positions import row_index_in_partition, pin_partitioning
from tallydock.functions.values import parse_unpadded_integer
from tallydock.operators.numbering import with_prefix_sum
from tallydock.schemas import CSV_LAYOUT, TableSpec
from tallydock.scratch import (
    materialize_lookup,
    materialize_measured,
    materialize_partitioned,
)
from tallydock.session import limit_listing_parallelism

log = logging.getLogger(__name__)

PathFunction = Callable[[Column], Column]
_Reader = DataFrameReader | DataStreamReader

MAX_NAMED_FILES = 200_000

_LINES_PER_PREVIEW_ROW = 100
_MAX_PART_BYTES = 2**40
_LINE_READ_OPTIONS = {
    # With a delimiter that never occurs in a line, the reader only skips headers and blank lines.
    "header": True,
    "sep": "\r",
    "quote": "",
    # The default allocates 2 MB per file, regardless of size. Longer lines refill the buffer.
    "inputBufferSize": str(32 * 1024),
}


class CsvSource(ABC):
    """A set of CSV files with headers, identified by a ``file_id`` column."""

    spark: SparkSession

    @property
    @abstractmethod
    def id_type(self) -> str:
        """The Spark data type of ``file_id``."""

    def read_permissive(self, layout: TableSpec = CSV_LAYOUT) -> DataFrame:
        """Return ``file_id`` and the fields of every data line, mapped to ``layout`` by position.

        Blank lines and headers are skipped, and headers are not validated. No line is rejected:
        empty, missing or unparseable fields become null, and extra fields are dropped.
        """
        return _parse_lines(self.data_lines(), layout)

    def peek(self, num_rows: int) -> DataFrame:
        """Return any ``num_rows`` rows of :meth:`read_permissive`, scanning minimal input."""
        return self.read_permissive().limit(num_rows)

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return ``file_id``, ``line_no`` (only a sort key within a file) and ``line_text``."""

    @abstractmethod
    def header_lines(self) -> DataFrame:
        """Return ``file_id`` and ``line_text`` for the first non-blank line of each file."""

    @abstractmethod
    def data_lines(self) -> DataFrame:
        """Return ``file_id`` and ``line_text`` for non-blank data lines, without line endings."""

    @abstractmethod
    def blocks(self) -> DataFrame:
        """Return ``file_id``, ``block`` and ``line_text``.

        A block is a contiguous range of one file that a single task emits consecutively, in order.
        Sorting by ``block`` gives file order.
        """

    def offered_files(self) -> DataFrame | None:
        """Return ``file_id`` and ``is_hidden`` per file, or None if files always yield a line."""
        return None

    def hidden_paths(self) -> list[str]:
        """List the files that Spark cannot read because their names start with an underscore."""
        return []

    def warn_of_hidden_files(self) -> None:
        for path in self.hidden_paths():
            log.warning(
                "%s cannot be read while its name starts with an underscore", path
            )

    @abstractmethod
    def only(self, files_df: DataFrame) -> CsvSource:
        """Return this source filtered to the ``file_id`` values in ``files_df``."""

    def in_steps(
        self, files_df: DataFrame, files_per_step: int, max_steps: int | None = None
    ) -> Iterator[tuple[DataFrame, CsvSource]]:
        """Yield batches of ``files_df``, ordered by its columns, each with a matching source.

        The source is scanned once, regardless of the number of batches.
        """
        weighted_df = files_df.withColumn("_one", lit(1))
        indexed_df, file_count = with_prefix_sum(
            weighted_df, "_before", "_one", files_df.columns
        )
        step_count = len(range(0, file_count, files_per_step)[:max_steps])
        step = floor(col("_before") / files_per_step).alias("step")
        steps_df = indexed_df.select(*files_df.columns, step).filter(
            col("step") < step_count
        )
        if step_count == 1:
            batch_df = materialize_lookup(steps_df.drop("step"))
            yield batch_df, self.only(batch_df)
        elif step_count:
            get_files = materialize_partitioned(steps_df, "step")
            get_source = self._split(
                materialize_lookup(steps_df.select("file_id", "step"))
            )
            yield from ((get_files(i), get_source(i)) for i in range(step_count))

    @abstractmethod
    def _split(self, steps_df: DataFrame) -> Callable[[int], CsvSource]:
        """Return a function that maps a ``step`` to this source filtered to that step's files."""


def path_as_id(path: Column) -> Column:
    return path


class LandingFolder(CsvSource):
    """CSV files read in place from any file system that Spark can access.

    ``location`` is a file, a directory (read recursively), a glob or a list of these.
    ``identify`` derives ``file_id`` from a file's full path; by default the path is the ID.

    A large delivery may be split into parts of up to 1 TB, at line boundaries after the header.
    All parts must arrive together. They are treated as one file if ``identify`` gives them the same
    ID and ``part_number`` numbers them from 0. Headerless parts need a separate reader, which lists
    all of ``location`` again unless ``later_parts``, a glob or a list of paths, specifies a
    narrower location that contains all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Sequence[str],
        identify: PathFunction = path_as_id,
        part_number: PathFunction | None = None,
        later_parts: str | list[str] | None = None,
    ):
        if not location:
            raise ValueError("an input path is required")
        self.spark = spark
        self.location = location if isinstance(location, str) else list(location)
        self._identify = identify
        self._part_number = part_number
        self._later_parts = self.location if later_parts is None else later_parts
        self._streams: dict[tuple[str, int], DataFrame] = {}

    @property
    def id_type(self) -> str:
        return self.spark.range(0).select(self._identify(lit(""))).dtypes[0][1]

    def stream_permissive(self, max_bytes_per_batch: int) -> DataFrame:
        """Streaming version of :meth:`read_permissive`. Each file is read once, in full."""
        return _parse_lines(
            self._stream("data", self._data_lines, max_bytes_per_batch), CSV_LAYOUT
        )

    def lines(self) -> DataFrame:
        """Return the line columns plus ``part`` and ``part_size``. A leading BOM is dropped."""
        # Row indexes continue across a task's blocks, so they only order lines within a block.
        line_no = struct(col("block"), row_index_in_partition().alias("position"))
        return self._text(self.spark.read).select(
            "file_id", line_no.alias("line_no"), "line_text", "part", "part_size"
        )

    def header_lines(self) -> DataFrame:
        lines_df = pin_partitioning(self.blocks()).withColumn(
            "position", row_index_in_partition()
        )
        headers_df = (
            lines_df.filter(~is_blank(col("line_text")))
            .groupBy("file_id", "block")
            .agg(F.min("position").alias("position"))
            .groupBy("file_id")
            .agg(
                F.min("block").alias("block"),
                min_by("position", "block").alias("position"),
            )
        )
        return lines_df.join(materialize_lookup(headers_df), headers_df.columns).select(
            "file_id", "line_text"
        )

    def data_lines(self) -> DataFrame:
        return self._data_lines(lambda: self.spark.read)

    def blocks(self) -> DataFrame:
        return self._text(self.spark.read).drop("part", "part_size")

    def stream_blocks(self, max_bytes_per_batch: int) -> DataFrame:
        """Streaming version of :meth:`blocks`. Each file is read once, in full."""
        text_df = self._stream(
            "text", lambda make_reader: self._text(make_reader()), max_bytes_per_batch
        )
        return text_df.drop("part", "part_size")

    def offered_files(self) -> DataFrame:
        """List all files, including empty ones that Spark skips and hidden ones it cannot read."""
        hidden_path = explode(array_literal(self.hidden_paths(), "string"))
        hidden_df = self.spark.range(1).select(hidden_path, lit(True))
        paths_df = self._paths().withColumn("is_hidden", lit(False)).union(hidden_df)
        by_file = paths_df.groupBy(self._identify(col("path")).alias("file_id"))
        return by_file.agg(bool_or("is_hidden").alias("is_hidden"))

    def hidden_paths(self) -> list[str]:
        locations = [self.location] if isinstance(self.location, str) else self.location
        return list_hidden_files(self.spark, locations)

    def listing(self) -> DataFrame:
        """Return each file's ``file_id``, ``object_key`` and ``arrived_at`` without opening it.

        Spark's scans skip zero-byte files, so their arrival time is unknown.
        """
        arrived_at = convert_timezone(None, lit("UTC"), "modificationTime")
        arrivals_df = self._binary_files().select(
            _file_path().alias("path"), arrived_at.alias("time")
        )
        return (
            self._paths()
            .join(arrivals_df, "path", "left")
            .groupBy(self._identify(col("path")).alias("file_id"))
            .agg(F.min("path").alias("object_key"), F.max("time").alias("arrived_at"))
        )

    def only(self, files_df: DataFrame) -> CsvSource:
        return self._at(self._identified_paths().join(files_df, "file_id", "left_semi"))

    def _split(self, steps_df: DataFrame) -> Callable[[int], CsvSource]:
        get_paths = materialize_partitioned(
            self._identified_paths().join(steps_df, "file_id"), "step"
        )
        return lambda step: self._at(get_paths(step))

    def _at(self, paths_df: DataFrame) -> CsvSource:
        """Return a source restricted to the files in ``paths_df``.

        Spark's reader takes a list of paths, not a DataFrame, so they are collected to avoid
        opening other files. If there are too many, all files are scanned and their lines filtered.
        """
        path_rows = paths_df.select("path", self._part(col("path")) > 0).take(
            MAX_NAMED_FILES + 1
        )
        paths = [escape_glob(path) for path, _ in path_rows]
        if 0 < len(paths) <= MAX_NAMED_FILES:
            later_paths = [
                escape_glob(path) for path, is_later_part in path_rows if is_later_part
            ]
            return LandingFolder(
                self.spark, paths, self._identify, self._part_number, later_paths
            )
        if paths:
            return LineArchive(pin_partitioning(self.lines())).only(paths_df)
        schema = f"file_id {self.id_type}, line_no bigint, line_text string"
        return LineArchive(self.spark.createDataFrame([], schema))

    def _paths(self) -> DataFrame:
        uri = regexp_replace("value", "^([^:]+):///", "$1:/")
        return list_input_files(self._binary_files()).select(
            _decode_uri(uri).alias("path")
        )

    def _identified_paths(self) -> DataFrame:
        return self._paths().withColumn("file_id", self._identify(col("path")))

    def _binary_files(self) -> DataFrame:
        return self._load(self.spark.read, "binaryFile")

    def _load(
        self, reader: _Reader, file_format: str, **options: str | bool
    ) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return reader.load(
                self.location, file_format, recursiveFileLookup=True, **options
            )

    def _stream(
        self,
        name: str,
        build_stream: Callable[[Callable[[], _Reader]], DataFrame],
        max_bytes: int,
    ) -> DataFrame:
        """Return a stream cached across runs, because Spark lists every file just to define one."""
        if (name, max_bytes) not in self._streams:
            self._streams[name, max_bytes] = build_stream(
                self._stream_reader(max_bytes)
            )
        return self._streams[name, max_bytes]

    def _stream_reader(self, max_bytes_per_batch: int) -> Callable[[], _Reader]:
        # A size limit could split a multipart delivery across micro-batches.
        return lambda: stream_reader(
            self.spark, None if self._part_number else max_bytes_per_batch
        )

    def _data_lines(self, make_reader: Callable[[], _Reader]) -> DataFrame:
        columns = self._file_id(), col("value").alias("line_text")
        csv_df = self._load(
            make_reader(), "csv", schema="value string", **_LINE_READ_OPTIONS
        )
        if not self._part_number:
            return csv_df.select(*columns)
        first_part_df = csv_df.filter(self._part() == 0).select(*columns)
        if (later_parts_df := self._load_later_parts(make_reader())) is None:
            return first_part_df
        non_blank_df = later_parts_df.filter(
            (self._part() > 0) & ~is_blank(col("value"))
        )
        return first_part_df.union(non_blank_df.select(*columns))

    def _load_later_parts(self, reader: _Reader) -> DataFrame | None:
        """Load headerless parts, or return None if absent. Streams still watch unmatched globs."""
        if not self._later_parts:
            return None
        try:
            return LandingFolder(self.spark, self._later_parts)._load(reader, "text")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or isinstance(
                reader, DataStreamReader
            ):
                raise
            return None

    def _text(self, reader: _Reader) -> DataFrame:
        return self._load(reader, "text", lineSep="\n").select(
            self._file_id(),
            (self._part() * _MAX_PART_BYTES + col("_metadata.file_block_start")).alias(
                "block"
            ),
            col("value").alias("line_text"),
            self._part().alias("part"),
            col("_metadata.file_size").alias("part_size"),
        )

    def _file_id(self) -> Column:
        return self._identify(_file_path()).alias("file_id")

    def _part(self, path: Column | None = None) -> Column:
        path = _file_path() if path is None else path
        return (self._part_number(path) if self._part_number else lit(0)).cast("long")


class LineArchive(CsvSource):
    """Files archived as a table of ``file_id``, ``line_no`` and ``line_text``, one row per line.

    Jobs produce the same results as on the original files, so past deliveries can be audited and
    reloaded after the landing folder has been cleared.
    """

    def __init__(self, lines_df: DataFrame):
        self.spark = lines_df.sparkSession
        self._lines = lines_df.select("file_id", "line_no", "line_text")

    @property
    def id_type(self) -> str:
        return self._lines.dtypes[0][1]

    def peek(self, num_rows: int) -> DataFrame:
        # Finding headers needs a full scan, but only a file's first sampled line can be a header.
        min_line_no = F.min("line_no").over(Window.partitionBy("file_id"))
        sample_df = self._filled_lines().limit(num_rows * _LINES_PER_PREVIEW_ROW)
        data_df = sample_df.withColumn("is_data", col("line_no") > min_line_no).filter(
            "is_data"
        )
        parsed_df = _parse_lines(data_df.limit(num_rows), CSV_LAYOUT)
        preview_df, metrics = materialize_measured(parsed_df, rows=count("*"))
        return preview_df if metrics["rows"] == num_rows else super().peek(num_rows)

    def lines(self) -> DataFrame:
        return self._lines

    def header_lines(self) -> DataFrame:
        return self._against_headers("left_semi")

    def data_lines(self) -> DataFrame:
        return self._against_headers("left_anti")

    def blocks(self) -> DataFrame:
        sort_keys = ("file_id", "line_no")
        sorted_df = self._lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        block = spark_partition_id().cast("long")
        return sorted_df.select("file_id", block.alias("block"), "line_text")

    def only(self, files_df: DataFrame) -> LineArchive:
        return LineArchive(self._lines.join(files_df, "file_id", "left_semi"))

    def _split(self, steps_df: DataFrame) -> Callable[[int], CsvSource]:
        get_lines = materialize_partitioned(
            self._lines.join(steps_df, "file_id"), "step"
        )
        return lambda step: LineArchive(get_lines(step))

    def _filled_lines(self) -> DataFrame:
        non_blank_df = self._lines.filter(~is_blank(col("line_text")))
        return non_blank_df.withColumn(
            "line_text", strip_carriage_return(col("line_text"))
        )

    def _against_headers(self, join_type: str) -> DataFrame:
        non_blank_df = self._filled_lines()
        headers_df = materialize_lookup(
            non_blank_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
        )
        return non_blank_df.join(headers_df, ["file_id", "line_no"], join_type).drop(
            "line_no"
        )


def as_source(spark: SparkSession, source: CsvSource | str) -> CsvSource:
    """Wrap a path in a :class:`LandingFolder`, or return an existing source unchanged."""
    return source if isinstance(source, CsvSource) else LandingFolder(spark, source)


def stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest one.
    """
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def _parse_lines(lines_df: DataFrame, layout: TableSpec) -> DataFrame:
    text_cols = [
        unquote_permissive_field(get("fields", i)).alias(name)
        for i, name in enumerate(layout.names)
    ]
    typed_cols = [
        (parse_unpadded_integer(col(c.name)) if c.is_integer else col(c.name)).alias(
            c.name
        )
        for c in layout.columns
    ]
    fields_df = lines_df.select(
        "file_id", split_fields_permissive(col("line_text")).alias("fields")
    )
    # The generator blocks predicate pushdown, which would repeat the parsing for each filter.
    return fields_df.select("file_id", *text_cols).select(
        "file_id", inline(array(struct(*typed_cols)))
    )


def _file_path() -> Column:
    return _decode_uri(col("_metadata.file_path"))


def _decode_uri(uri: Column) -> Column:
    """Decode the percent-encoding in a path reported by Spark."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
