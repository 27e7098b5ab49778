"""Read and write ``.warc.zst`` web archives: a dictionary, then one Zstandard frame per record.

I/O goes through Spark's built-in reader and writer, so any file system works and task retries leave
no duplicate files. Only archives too large to load into memory are streamed directly by a task.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallydock.filesystem import Folder, escape_glob
from tallydock.llm.corpus import sanitize_text
from tallydock.llm.joins import (
    GroupStats,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from tallydock.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_FRAME_MAGICS,
    RecordFormatError,
    parse_record,
    read_frames,
    serialize_record,
    build_skippable_header,
)
from tallydock.llm.workers import SLICE_BYTES, map_batches, split_text_batches

RECORD_SCHEMA = (
    "archive string, offset bigint, frame_bytes bigint, record_type string, record_id string, "
    "refers_to string, url string, page_id string, payload binary, fault string"
)

_HEADER_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "page-id",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DICTIONARY_BYTES = 64 * 1024
_SAMPLED_CHARACTERS = 4096
_READ_AHEAD_BYTES = 8 * 1024 * 1024
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    location: str,
    crawled_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 8 * 1024 * 1024,
    dictionary_pages: int = 500,
) -> None:
    """Append archives of about ``archive_bytes`` each to a folder, with one record per page.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (the payload). Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest id is written as a response record and the
    rest as revisit records. The compression dictionary is trained on the prefixes of at most
    ``dictionary_pages`` pages, and omitted if there is too little training data. ``crawled_at`` is
    in UTC. The archives are committed together as a new subfolder, so an interrupted run never
    leaves a revisit without its response.

    A null payload is written as empty, and a null URL becomes a URN of the id. Duplicate rows each
    get a record. Rows with a null id are dropped, other columns are ignored, and an empty input
    produces no files.
    """
    pages = pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("text"),
    )
    pages = pages.withColumn("digest", unhex(sha2("text", 256)))
    digests, metrics = materialize_with_metrics(
        pages.select("page_id", "digest", octet_length("text").alias("bytes"))
    )
    revisits = _find_revisits(digests.filter(col("bytes") >= min_revisit_bytes))
    date = f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}"
    dictionary = _train_dictionary(pages, metrics["rows"], dictionary_pages, date)

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row for batch in split_text_batches(batches) for row in batch.to_pylist()
        )
        records = (_build_page_record(date, **row) for row in rows)
        return (
            [[content]]
            for content in _build_archives(records, dictionary, archive_bytes)
        )

    with_original_ids = pages.join(revisits, ["page_id", "digest"], "left").drop(
        "digest"
    )
    _write_files(
        map_batches(with_original_ids, serialize_partition, "content binary"), location
    )


def read_archives(
    spark: SparkSession, location: str, *, max_held_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Read every archive under a folder into a DataFrame with the :data:`RECORD_SCHEMA` columns.

    Each frame must contain exactly one record, with the mandatory fields, the declared length and
    matching digests if any are declared. Otherwise its row has only its location and a ``fault``:
    ``bad_dictionary``, ``bad_frame``, ``bad_header``, ``bad_field``, ``bad_length`` or
    ``bad_digest``. The remaining records of a corrupt archive are still read.

    Archives larger than ``max_held_bytes`` are streamed frame by frame with no size limit, which
    requires a file system that Arrow supports. On other file systems, raise ``max_held_bytes``;
    Spark's built-in reader handles files up to 2 GB.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(path, content.as_py()) as archive:
                    for offset, length, record in read_frames(archive):
                        rows.append((path, offset, length, *_record_columns(record)))
                        buffered_bytes += (
                            len(record) if isinstance(record, bytes) else length
                        )
                        if buffered_bytes >= SLICE_BYTES:
                            yield zip(*rows)
                            rows, buffered_bytes = [], 0
        yield zip(*rows)

    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    files = reader.load(escape_glob(location), "binaryFile")
    small_files = files.filter(col("length") <= max_held_bytes).select(
        "path", "content"
    )
    large_files = files.filter(col("length") > max_held_bytes).select("path")
    records = map_batches(
        small_files.unionByName(large_files, allowMissingColumns=True),
        read_partition,
        RECORD_SCHEMA,
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    That is the referenced record for a revisit, and the record itself otherwise. ``original`` is
    null if the referenced record is not in ``records``. Use only narrow columns.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).withColumn("original", struct(*columns))
    revisit_counts = (
        records.filter(is_revisit)
        .groupBy("refers_to")
        .agg(count("*").alias("group_size"))
    )
    referenced_originals = (
        originals.select(col("record_id").alias("refers_to"), "original")
        .join(revisit_counts, "refers_to")
        .groupBy("refers_to", "group_size")
        .agg(F.min("original").alias("original"))
    )
    resolved = GroupStats.of(referenced_originals, ["refers_to"]).attach_to(
        records.filter(is_revisit), "left"
    )
    return originals.unionByName(resolved.drop("group_size"))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the pages that duplicate the payload of a page with a lower id, ``original_id``."""
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), count("*").alias("group_size")
    )
    duplicates = GroupStats.of(
        digest_groups.filter("group_size > 1"), ["digest"]
    ).attach_to(digests)
    revisits = duplicates.filter("page_id != original_id").select(
        "page_id", "digest", "original_id"
    )
    return broadcast_if_small(revisits.distinct())


def _train_dictionary(
    pages: DataFrame, page_count: int, sample_size: int, date: str
) -> bytes:
    hash_bucket = pmod(xxhash64("page_id"), lit(max(page_count, 1)))
    sample = (
        pages.filter(hash_bucket < sample_size)
        .select(
            "page_id",
            *(substring(name, 1, _SAMPLED_CHARACTERS) for name in ("url", "text")),
        )
        .orderBy(hash_bucket, "page_id")
        .take(sample_size)
    )
    records = [_build_page_record(date, *page) for page in sample]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_page_record(
    date: str, page_id: int, url: str | None, text: str, original_id: int | None = None
) -> bytes:
    payload = text.encode()
    digest = hashlib.sha256(payload).hexdigest()

    def build_record_id(record_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {record_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            url or f"urn:page:{page_id}", safe="%:/?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if original_id is None:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id),
    }
    return serialize_record(fields | revisit_fields, http_header)


def _build_archives(
    records: Iterable[bytes], dictionary: bytes, archive_bytes: int
) -> Iterator[bytes]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    header = b""
    if dictionary:
        dictionary_payload = zstandard.compress(dictionary)
        header = (
            build_skippable_header(DICTIONARY_FRAME_MAGIC, len(dictionary_payload))
            + dictionary_payload
        )
    # Spark's text writer appends a line feed to each file, so wrap it in a skippable frame.
    trailer = build_skippable_header(SKIPPABLE_FRAME_MAGICS[0], 1)
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield header + frames + trailer
            frames.clear()
    if frames:
        yield header + frames + trailer


def _write_files(archives: DataFrame, location: str) -> None:
    """Write one file per row to a staging directory, then commit them all with a single rename."""
    folder = Folder(archives.sparkSession, location)
    run_id = uuid.uuid4().hex
    staging_dir = f"_draft-{run_id}"

    def move(source: str, target: str) -> None:
        if not folder.rename(source, target):
            raise OSError(f"could not move {folder.uri(source)} into place")

    def rename_part_file(index: int, part_file: str) -> None:
        if folder.size(part_file):
            move(part_file, f"{staging_dir}/named/{run_id}-{index:06}.warc.zst")

    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    try:
        folder.make(f"{staging_dir}/named")
        writer.text(
            folder.uri(f"{staging_dir}/parts"), compression="none", lineSep="\n"
        )
        part_files = folder.find(f"{staging_dir}/parts/part-*")
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename_part_file, range(len(part_files)), part_files))
        move(f"{staging_dir}/named", run_id)
    finally:
        folder.discard(staging_dir)


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    fs, fs_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(path, safe=":/@")))
    return io.BufferedReader(fs.open_input_file(fs_path), _READ_AHEAD_BYTES)


def _record_columns(record: bytes | RecordFormatError) -> tuple:
    try:
        if isinstance(record, RecordFormatError):
            raise record
        fields, payload = parse_record(record)
    except RecordFormatError as error:
        return *[None] * len(_HEADER_FIELDS), None, str(error)
    return *map(fields.get, _HEADER_FIELDS), payload, None
