"""Tests for the raw load, backlog and quarantine. Malformed records are synthetic."""

import pytest

from tallydock import loads
from tallydock.plans.loads import concurrent_raw_loads
from tallydock.plans.trial import LOADED_AT
from tests.building import make_csv_text, listing, table
from tests.comparison import assert_rows, collect_rows
from tests.csv_model import expected_raw_rows
from tests.odd_tables import make_edge_case_files, make_edge_case_tables


def make_valid_csv(code, row_count):
    return make_csv_text(
        *(f"{code},X,2024,{number}," for number in range(1, row_count + 1))
    )


def read_stored_keys(store):
    return sorted(
        collect_rows(store.read("raw"), "record_id", "anzsic_code", "geographic_count")
    )


def test_concurrent_raw_loads_match_reference_implementation(spark, odd_dir):
    existing_rows = make_edge_case_tables()["raw_units"]
    result_df = concurrent_raw_loads(spark, odd_dir)
    is_existing = result_df.record_id <= max(row[0] for row in existing_rows)
    assert_rows(result_df.filter(is_existing), existing_rows)
    new_rows = [
        (*row[2:], LOADED_AT) for row in expected_raw_rows(make_edge_case_files())
    ]
    assert_rows(result_df.filter(~is_existing).drop("record_id"), new_rows)
    assert len(set(collect_rows(result_df, "record_id"))) == len(existing_rows) + len(
        new_rows
    )


def test_reject_limit_is_inclusive(landing, folder_store):
    files = {
        1: make_valid_csv("A", 99) + "bad\n",
        2: make_valid_csv("B", 98) + "bad\n",
        3: make_csv_text(),
    }
    file_status_df = loads.load_within_limit(
        landing(files), folder_store, "units", max_bad_percent=1
    )
    assert_rows(
        file_status_df,
        [(1, 100, 1, "tolerated"), (2, 99, 1, "rejected"), (3, 0, 0, "clean")],
    )
    assert collect_rows(folder_store.read("units"), "file_id") == [(1,)] * 99
    assert_rows(
        loads.read_quarantine(folder_store, "units"), [(1, 100, "field_count", "bad")]
    )
