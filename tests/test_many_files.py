"""Tests for per-file load overhead when a landing folder contains many files."""

import pytest
from pyspark.sql.functions import regexp_extract, substring_index

from tallydock import LandingFolder, streaming
from tallydock.loads import load_staging_in_steps
from tallydock.sinks.folder import FolderStore
from tallydock.streaming.runner import MAX_BYTES_PER_BATCH
from tests.building import make_csv_text, make_df
from tests.comparison import assert_rows

RECORD = "A,X,2024,1,2"


@pytest.fixture
def files_listed(spark):
    """Return a callable that reports how many files Spark's readers have listed during the test."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    files_discovered = metrics.METRIC_FILES_DISCOVERED()
    initial_count = files_discovered.getCount()
    return lambda: files_discovered.getCount() - initial_count


def test_multipart_files_are_read_without_listing_every_file_twice(
    spark, tmp_path, folder_store, files_listed
):
    folder = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    folder.mkdir()
    for file_id in range(20):
        (folder / f"{file_id}.csv.0").write_text(make_csv_text(RECORD))
    files = LandingFolder(
        spark,
        str(folder),
        identify=lambda path: regexp_extract(path, r"(\d+)\.csv", 1).cast("long"),
        part_number=lambda path: substring_index(path, ".", -1),
        later_parts=f"{folder}/*.csv.[1-9]*",
    )
    assert (files.read_permissive().count(), files_listed()) == (20, 20)
    streaming.load_new_files(files, folder_store, "staging", checkpoint)
    (folder / "20.csv.0").write_text(make_csv_text(RECORD))
    (folder / "20.csv.1").write_text("B,X,2024,1,2\n")
    streaming.load_new_files(files, folder_store, "staging", checkpoint)
    for df in (files.read_permissive(), folder_store.read("staging")):
        assert df.count() == 22
    for file_id, codes in [(0, [("A",)]), (20, [("A",), ("B",)])]:
        single_file = files.only(make_df("file_id bigint", [(file_id,)]))
        assert_rows(single_file.read_permissive().select("anzsic06"), codes)


def test_subsequent_run_defines_stream_without_listing_files(
    landing, tmp_path, folder_store, files_listed
):
    files = landing(dict.fromkeys(range(20), make_csv_text(RECORD)))
    stream_args = (files, folder_store, "totals", str(tmp_path / "checkpoint"))
    streaming.keep_load_totals(*stream_args)
    listed_before = files_listed()
    assert (
        files.stream_permissive(MAX_BYTES_PER_BATCH).isStreaming
        and files_listed() == listed_before
    )
    landing({20: make_csv_text(RECORD)})
    streaming.keep_load_totals(*stream_args)
    assert_rows(
        streaming.read_load_totals(folder_store, "totals"), [("X_2024", 21, 21, 42)]
    )


def test_load_in_steps_packs_small_files_into_few_tasks(spark, landing, tmp_path):
    untuned_spark = spark.newSession()
    untuned_spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    files = LandingFolder(
        untuned_spark, landing(dict.fromkeys(range(40), make_csv_text(RECORD))).location
    )
    store = FolderStore(untuned_spark, str(tmp_path / "tables"))
    load_args = ("nightly", files, files.offered_files(), store, "staging")
    assert [
        report.rows_stored
        for report in load_staging_in_steps(*load_args, files_per_step=40)
    ] == [40]
    assert (
        len(store.read("staging").inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_hidden_files_are_found_at_every_depth(spark, tmp_path):
    hidden_files = [f"{'deeper/' * depth}_late.csv" for depth in range(6)]
    for name in [
        *hidden_files,
        "_work/_late.csv",
        "deeper/_SUCCESS",
        "deeper/_old.d/units.csv",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(make_csv_text(RECORD))
    found_paths = LandingFolder(spark, str(tmp_path)).hidden_paths()
    assert found_paths == [f"file:{tmp_path}/{name}" for name in hidden_files]


def test_reads_lines_longer_than_read_buffer(landing):
    codes = ["é" * length for length in (*range(32_750, 32_770), 100_000)]
    files = landing({1: make_csv_text(*(f"{code},X,2024,1,2" for code in codes))})
    assert_rows(
        files.read_permissive().select("anzsic06", "ec_count"),
        [(code, 2) for code in codes],
    )
