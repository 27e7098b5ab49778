"""Tests that WARC archives round-trip exactly and a corrupt record does not affect the others."""

import io
import struct

import pytest
import zstandard
from pyspark.sql.functions import col, when

from tallydock.filesystem import Folder
from tallydock.llm.warc import read_archives, resolve_revisits, write_archives
from tallydock.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    read_frames,
    serialize_record,
    build_skippable_header,
)
from tests.building import MONDAY
from tests.comparison import assert_rows, collect_rows
from tests.failures import fail_first_task_attempts
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-06",
}


def make_pages_df(rows):
    # This fake URL contains a header terminator to simulate header injection.
    url = when(col("doc_id") % 2 == 0, "https://example.org/é ?\r\n\r\nWARC-Type: x")
    column_mapping = {"doc_id": "page_id", "text": "html"}
    return (
        make_documents_df(rows)
        .withColumn("url", url)
        .withColumnsRenamed(column_mapping)
    )


def test_pages_round_trip_across_multiple_archives(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((100 + seed, f"<p>{make_prose(90, seed)}</p>") for seed in range(200)),
    ]
    rows += [(400, "é" * 50), (401, "é" * 50), (402, "a" * 99), (403, "a" * 99)]
    rows += [(404, "é" * 50), (405, "\r\n\r\nWARC/1.1\r\n\r\n")]
    output_dir = tmp_path / "crawl [1]"
    pages_df = fail_first_task_attempts(make_pages_df(rows).repartition(2))
    write_archives(pages_df, str(output_dir), MONDAY, archive_bytes=20_000)

    records = read_archives(spark, str(output_dir))
    expected = [
        (
            (page_id, "revisit", b"", None)
            if page_id in (401, 404)
            else (page_id, "response", (html or "").encode(), None)
        )
        for page_id, html in rows
        if page_id is not None
    ]
    assert_rows(records.select("page_id", "record_type", "payload", "fault"), expected)
    assert_rows(
        read_archives(spark, str(output_dir), max_held_bytes=0), collect_rows(records)
    )
    resolved_df = resolve_revisits(records.drop("payload"), "page_id")
    original_ids_df = resolved_df.selectExpr("page_id", "original.page_id AS holder")
    assert_rows(original_ids_df.filter("page_id != holder"), [(401, 400), (404, 400)])

    archives = [path.read_bytes() for path in output_dir.glob("*/[!.]*")]
    record_count = 0
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        stream = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        )
        record_count += stream.readall().count(b"\r\nWARC-Record-ID: ")
        assert magic == DICTIONARY_FRAME_MAGIC
    assert len(archives) > 2 and record_count == len(expected)


@pytest.mark.parametrize("rows", [[], [(1, "too little to train a dictionary on")]])
def test_empty_or_single_page_input_round_trips(spark, tmp_path, rows):
    write_archives(make_pages_df(rows), str(tmp_path / "crawl"), MONDAY)
    records = read_archives(spark, str(tmp_path / "crawl"))
    assert_rows(records.select("page_id", col("payload").cast("string")), rows)
    assert len(list(tmp_path.glob("crawl/*/*.warc.zst"))) == len(rows)


def test_failed_write_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    write_archives(make_pages_df([(1, "an earlier crawl")]), str(tmp_path), MONDAY)
    original_rename = Folder.rename

    def fail_third_archive_rename(folder, source, target):
        return not target.endswith("2.warc.zst") and original_rename(
            folder, source, target
        )

    monkeypatch.setattr(Folder, "rename", fail_third_archive_rename)
    new_pages_df = make_pages_df(
        [(page_id, make_prose(50, page_id)) for page_id in range(2, 7)]
    )
    with pytest.raises(OSError, match="into place"):
        write_archives(new_pages_df, str(tmp_path), MONDAY, archive_bytes=1)
    assert_rows(read_archives(spark, str(tmp_path)).select("page_id"), [(1,)])
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("garbage", range(2**16 - 3, 2**16 + 3))
def test_reading_resumes_after_garbage_of_any_length(garbage):
    # The zero bytes simulate a corrupt region.
    archive = io.BytesIO(bytes(garbage) + zstandard.compress(b"record"))
    (_, skipped_bytes, fault), (offset, _, content) = read_frames(archive)
    assert (skipped_bytes, str(fault), offset, content) == (
        garbage,
        "bad_frame",
        garbage,
        b"record",
    )


@pytest.mark.parametrize("held", [0, 200, 2**20])
def test_reports_each_corruption_type_and_reads_remaining_records(
    spark, tmp_path, held
):
    # These records are deliberately corrupted.
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    digest_header = {"WARC-Block-Digest": "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"}
    valid_record = serialize_record(FIELDS | digest_header, b"abc")
    frames = [
        (compress(valid_record), None),
        (compress(valid_record.replace(b"WARC/1.1", b"WARC/9")), "bad_header"),
        (compress(valid_record.replace(b"WARC-Date", b"Date")), "bad_field"),
        (compress(valid_record.replace(b"Length: 3", b"Length: 2")), "bad_length"),
        (compress(valid_record + valid_record), "bad_length"),
        (compress(valid_record.replace(b"abc", b"abd")), "bad_digest"),
        (compress(valid_record)[:-4] + bytes(4), "bad_frame"),
        (compress(serialize_record(FIELDS, bytes(400_000))), None),
        (compress(valid_record)[:30], "bad_frame"),
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frame for frame, _ in frames))
    (tmp_path / "b.warc.zst").write_bytes(
        build_skippable_header(DICTIONARY_FRAME_MAGIC, 99) + bytes(99)
    )
    records = read_archives(spark, str(tmp_path), max_held_bytes=held)
    actual = sorted(collect_rows(records, "archive", "offset", "fault"))
    assert [row[2] for row in actual] == [
        *(fault for _, fault in frames),
        "bad_dictionary",
    ]
