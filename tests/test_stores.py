"""Tests for the contract shared by both store types and the behaviour specific to each."""

from datetime import datetime
from itertools import count

import pytest

from tallydock import Period
from tallydock.errors import TableError
from tallydock.schemas import RAW, UNITS
from tests.building import MONDAY, TUESDAY, make_df
from tests.comparison import assert_rows

ROWS = [
    (1, "", " padded ", -(2**31), 2**31 - 1, None, MONDAY),
    (2, None, "😀" * 100, None, 0, -1, TUESDAY),
    (2**40, "'\"\n", "Ōtaki", 2024, 1, 2, datetime(2024, 2, 29, 23, 59, 59, 999_999)),
    (-4, None, None, None, None, None, None),
]


def make_raw_df(rows):
    return make_df(RAW.ddl, rows)


def start(store, rows=ROWS):
    store.create("raw", RAW)
    store.append("raw", make_raw_df(rows))


def test_folder_store_replace_preserves_reader_snapshot_and_reports_old_batch(
    folder_store,
):
    start(folder_store)
    snapshot_df = folder_store.read("raw")
    assert folder_store.unlisted_batches("raw") == []
    folder_store.replace("raw", make_raw_df(ROWS[:1]))
    assert_rows(snapshot_df, ROWS)
    assert_rows(folder_store.read("raw"), ROWS[:1])
    assert len(folder_store.unlisted_batches("raw")) == 1


def test_folder_store_delete_rewrites_only_affected_batches(folder_store):
    start(folder_store, ROWS[2:])
    unaffected_files = set(folder_store.read("raw").inputFiles())
    start(folder_store, ROWS[:2])
    with folder_store.transaction() as transaction:
        transaction.delete("raw", Period.at(MONDAY))
        with pytest.raises(TableError, match="only once"):
            transaction.delete("raw", Period.at(TUESDAY))
    assert_rows(folder_store.read("raw"), ROWS[1:])
    assert unaffected_files < set(folder_store.read("raw").inputFiles())


def test_folder_store_rejects_unmanaged_files_invalid_names_and_schema_mismatch(
    folder_store,
):
    folder_store.folder.write_text("notes/keep.txt", "not a table")
    with pytest.raises(TableError, match="not a table's"):
        folder_store.create("notes", RAW)
    with pytest.raises(ValueError, match="not a table name"):
        folder_store.create("../raw", RAW)
    folder_store.create("units", UNITS)
    with pytest.raises(TableError, match="record_id"):
        folder_store.append("units", make_raw_df(ROWS))
