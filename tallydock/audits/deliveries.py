"""Pre-load checks on delivered files.

``listing_df`` has one row per file, with ``file_id``, ``object_key`` and ``arrived_at``. Every
listed file is reported, including empty ones. Unlisted files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    length,
    lit,
    min_by,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tallydock.functions.csv_text import is_blank, has_unbalanced_quotes
from tallydock.functions.keys import FINGERPRINT_COLUMNS, fingerprint_aggregates
from tallydock.operators.constraints import refused_fields
from tallydock.operators.groups import with_group_min
from tallydock.schemas import CSV_HEADER, UNITS
from tallydock.scratch import materialize
from tallydock.sources.deliveries import CsvSource, LandingFolder
from tallydock.sources.headers import loose_names, read_headers
from tallydock.sources.records import split_records
from tallydock.sources.strict import parse_irregular_records

# Common field delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

_BYTE_ORDER_MARK_BYTES = 3


def build_file_inventory(landing: LandingFolder, listing_df: DataFrame) -> DataFrame:
    """Return each file's ``line_count``, ``byte_count`` and ``longest_line`` (in code points)."""
    line_length = length("line_text")
    first_block_position = when(col("line_no.block") == 0, col("line_no.position"))
    # Spark strips the byte-order mark (BOM), so infer it from the bytes that no line accounts for.
    # The difference is one byte smaller if the last line has no line feed.
    unaccounted_bytes = F.max("part_size") - F.sum(octet_length("line_text") + 1)
    has_bom = unaccounted_bytes.between(
        _BYTE_ORDER_MARK_BYTES - 1, _BYTE_ORDER_MARK_BYTES
    )
    first_line_length = min_by(line_length, first_block_position) + has_bom.cast("int")
    file_stats_df = (
        landing.lines()
        .groupBy("file_id", "part")
        .agg(
            F.count("*").alias("lines"),
            F.max("part_size").alias("bytes"),
            greatest(F.max(line_length), first_line_length).alias("longest"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("byte_count"),
            F.max("longest").alias("longest_line"),
        )
    )
    return listing_df.join(file_stats_df, "file_id", "left").fillna(
        0, ["line_count", "byte_count"]
    )


def file_dialects(source: CsvSource, listing_df: DataFrame) -> DataFrame:
    """Detect each file's CSV dialect, the usual cause when every record in a file fails.

    ``delimiter`` names the delimiter found on the most lines, or is null if none is found.
    ``line_ending`` is ``lf``, ``crlf`` or ``mixed``. ``ends_in_quotes`` flags a file that is
    truncated inside a quoted field or contains an unmatched quote.
    """
    line = col("line_text")
    is_crlf = col("line_text").endswith("\r")
    delimiter_counts = {
        name: count_if(line.contains(char)) for name, char in DELIMITERS.items()
    }
    max_count = greatest(lit(1), *delimiter_counts.values())
    delimiter = coalesce(
        *[when(count == max_count, name) for name, count in delimiter_counts.items()]
    )
    line_ending = (
        when(bool_and(is_crlf), "crlf").when(bool_or(is_crlf), "mixed").otherwise("lf")
    )
    dialects_df = (
        source.lines()
        .groupBy("file_id")
        .agg(
            delimiter.alias("delimiter"),
            line_ending.alias("line_ending"),
            count_if(is_blank(line)).alias("blank_lines"),
            count_if(line.startswith("#")).alias("comment_lines"),
            (count_if(has_unbalanced_quotes(line)).bitwiseAND(1) == 1).alias(
                "ends_in_quotes"
            ),
        )
    )
    empty_file_defaults = {
        "blank_lines": 0,
        "comment_lines": 0,
        "ends_in_quotes": False,
    }
    return (
        listing_df.select("file_id")
        .join(dialects_df, "file_id", "left")
        .fillna(empty_file_defaults)
    )


def header_check(source: CsvSource, listing_df: DataFrame) -> DataFrame:
    """Validate each file's header, since loads map fields by position and would miss a mismatch.

    ``verdict`` is ``empty``, ``exact``, ``restyled`` (different case or padding), ``reordered`` or
    ``mismatch``. ``missing_names`` lists the expected columns missing from the header.
    """
    names = col("names")
    normalized_names = col("loose")
    expected_names = [name.upper() for name in CSV_HEADER]
    verdict = (
        when(size(names) == 0, "empty")
        .when(names == lit(list(CSV_HEADER)), "exact")
        .when(normalized_names == lit(expected_names), "restyled")
        .when(sort_array(normalized_names) == lit(sorted(expected_names)), "reordered")
        .otherwise("mismatch")
    )
    missing_names = [
        when(~array_contains(normalized_names, name.upper()), name)
        for name in CSV_HEADER
    ]
    return (
        listing_df.join(read_headers(source), "file_id", "left")
        .withColumn("names", coalesce(split(replace("header", lit('"')), ","), array()))
        .withColumn("loose", loose_names(names))
        .select(
            "file_id",
            verdict.alias("verdict"),
            size(names).alias("field_count"),
            concat_ws(",", *missing_names).alias("missing_names"),
        )
    )


def duplicate_files(source: CsvSource, listing_df: DataFrame) -> DataFrame:
    """Find files with the same lines, in any order, before a load duplicates their rows.

    ``original_file_id`` identifies the earliest arrival among the ``copies``.
    """
    fingerprints_df = (
        source.lines().groupBy("file_id").agg(*fingerprint_aggregates(["line_text"]))
    )
    files_df = listing_df.select("file_id", "arrived_at").join(
        fingerprints_df, "file_id", "left"
    )
    files_df = materialize(files_df.fillna(0, FINGERPRINT_COLUMNS))
    arrival_order = struct("arrived_at", "file_id")
    original_file_id = col("group_least.file_id")
    return with_group_min(
        files_df, FINGERPRINT_COLUMNS, arrival_order, spread_by=["file_id"]
    ).select(
        "file_id",
        original_file_id.alias("original_file_id"),
        col("group_size").alias("copies"),
        (original_file_id != col("file_id")).alias("is_duplicate"),
    )


def find_invalid_fields(source: CsvSource) -> DataFrame:
    """Return fields of well-formed records that violate the raw table's type or length constraints."""
    records_df = parse_irregular_records(
        split_records(source.blocks(), UNITS), UNITS.names
    )
    return refused_fields(
        records_df.select("file_id", "record_no", *UNITS.names), UNITS
    )
