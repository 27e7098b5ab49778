"""Tests for the streaming jobs, including restarts and crashes before or after a commit."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallydock import streaming
from tallydock.schemas import UPDATES
from tallydock.streaming.corrections import held_table_name
from tests.building import MONDAY, make_arrow_table, make_csv_text, table
from tests.comparison import assert_rows, collect_rows
from tests.failures import dying

parametrize_commit_timing = pytest.mark.parametrize("after_commit", [False, True])


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that writes updates to a new Parquet file and returns the stream."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_updates(*updates):
        path = feed_dir / f"{len(os.listdir(feed_dir))}.parquet"
        pq.write_table(make_arrow_table(UPDATES.ddl, updates), path)
        return streaming.stream_updates(spark, str(feed_dir))

    return write_updates


def update(
    update_id,
    area="X",
    issued_at=MONDAY,
    received_at=MONDAY,
    withdrawn=None,
    industry="A",
):
    return (
        update_id,
        industry,
        area,
        2024,
        update_id,
        None,
        withdrawn,
        issued_at,
        received_at,
    )


def test_ingests_file_with_old_modification_time(
    landing, folder_store, checkpoint, tmp_path
):
    files = landing({1: make_csv_text("A,X,2024,1,2")})
    streaming.load_new_files(files, folder_store, "staging", checkpoint)
    landing({2: make_csv_text("B,X,2024,1,2")})
    os.utime(next(tmp_path.glob("landing/* 2.csv")), (10**9, 10**9))
    streaming.load_new_files(files, folder_store, "staging", checkpoint)
    assert_rows(folder_store.read("staging").select("anzsic_code"), [("A",), ("B",)])


@pytest.mark.parametrize("job", [streaming.load_new_files, streaming.keep_load_totals])
def test_hidden_file_logs_warning(
    landing, folder_store, checkpoint, tmp_path, caplog, job
):
    files = landing({})
    (tmp_path / "landing" / "_late.csv").write_text(make_csv_text("A,X,2024,1,2"))
    job(files, folder_store, "target", checkpoint)
    assert "_late.csv cannot be read" in caplog.text


@parametrize_commit_timing
def test_load_totals_count_each_file_exactly_once(
    landing, folder_store, checkpoint, after_commit
):
    csv_text = make_csv_text(
        "A,X,2000,2147483647,", "A,,2024,-1,5", f"A,{'z' * 101},2024,1,1"
    )
    files = landing({1: csv_text})
    run_job = partial(
        streaming.keep_load_totals, files, folder_store, "totals", checkpoint
    )
    with dying(folder_store, after_commit=after_commit):
        run_job()
    landing({2: csv_text})
    run_job()
    assert_rows(
        streaming.read_load_totals(folder_store, "totals"),
        [("X_2000", 2, 2**32 - 2, None), (None, 2, -2, 10)],
    )


@parametrize_commit_timing
def test_deduplicates_updates_across_restarts(
    feed, folder_store, checkpoint, after_commit
):
    lookups = table("industries", [("A", None, None)]), table(
        "areas", [("X", None, None)]
    )

    def run_job(*updates):
        streaming.screen_updates(
            feed(*updates), *lookups, folder_store, "updates", checkpoint
        )

    with dying(folder_store, after_commit=after_commit):
        run_job(update(1), update(1), update(2, None, industry="?"))
    run_job(
        update(1),
        update(2, None, industry="?"),
        update(3, "x"),
        update(4, "x", industry="?"),
    )
    assert collect_rows(folder_store.read("updates"), "update_id") == [(1,)]
    assert_rows(
        folder_store.read(held_table_name("updates")).select(
            "update_id", "hold_reason"
        ),
        [(2, "incomplete"), (3, "unknown_area"), (4, "unknown_industry")],
    )
