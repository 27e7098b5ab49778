"""Tests for the staging load and its variants."""

import logging
from datetime import datetime, timedelta, timezone

import pytest

from tallydock import loads
from tallydock.loads.staging import preview_staging
from tallydock.session import overridden
from tests.building import MONDAY, make_csv_text, listing, table
from tests.comparison import assert_rows, collect_rows

LINE = "A,X,2024,1,2"


def expected_staging_row(load_time):
    return ("A", "X", 2024, 1, 2, load_time, "X_2024")


def test_logs_warning_for_hidden_file(landing, folder_store, tmp_path, caplog):
    files = landing({1: make_csv_text(LINE)})
    (tmp_path / "landing" / "_late.csv").write_text(make_csv_text(LINE))
    assert (
        loads.load_staging(
            "nightly", files, folder_store, "staging", MONDAY
        ).rows_stored
        == 1
    )
    assert "_late.csv cannot be read" in caplog.text


def test_load_by_header_maps_reordered_columns(landing, folder_store):
    files = landing({1: "Area,anzsic06,year,ec_count,geo_count\nX,A,2024,2,1\n"})
    loads.load_staging(
        "nightly", files, folder_store, "staging", MONDAY, by_header=True
    )
    assert_rows(folder_store.read("staging"), [expected_staging_row(MONDAY)])


@pytest.mark.parametrize("missing", ["job_name", "source", "table"])
def test_empty_required_argument_raises_value_error(folder_store, missing):
    kwargs = {
        "job_name": "nightly",
        "source": "landing",
        "table": "staging",
        missing: "",
    }
    with pytest.raises(ValueError):
        loads.load_staging(store=folder_store, **kwargs)


def test_load_time_defaults_to_same_current_utc_time_for_all_rows(
    spark, landing, folder_store
):
    files = landing({1: make_csv_text(LINE), 2: make_csv_text(LINE)})
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        report = loads.load_staging("nightly", files.location, folder_store, "staging")
    assert_rows(
        folder_store.read("staging"), [expected_staging_row(report.load_time)] * 2
    )
    elapsed = datetime.now(timezone.utc) - report.load_time.replace(tzinfo=timezone.utc)
    assert timedelta(0) < elapsed < timedelta(minutes=10)


def test_preview_returns_five_untruncated_rows(source):
    code = "z" * 500
    files = source({1: make_csv_text(*(f"A,{code},{year},1,2" for year in range(8)))})
    rows = collect_rows(preview_staging(files, MONDAY))
    assert len(set(rows)) == 5
    assert set(rows) < {
        ("A", code, year, 1, 2, MONDAY, f"{code}_{year}") for year in range(8)
    }
