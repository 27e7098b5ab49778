"""Tests for load rollback and for table compaction, publishing and export."""

from collections import Counter
from pathlib import Path

import pytest

from tallydock import Period, maintenance
from tallydock.errors import ConstraintError, VerificationError
from tallydock.filesystem import escape_glob
from tallydock.schemas import RAW
from tallydock.sinks.csv_export import export_csv, verify_export
from tests.building import HEADER, MONDAY, TUESDAY, table
from tests.comparison import assert_rows, collect_rows
from tests.csv_model import stored_values, parse_strict_records
from tests.failures import dying
from tests.odd_tables import make_edge_case_tables

ROWS = [
    (1, "A", "X", 2023, 1, 1, None),
    (2, "A", "", 2024, 1, 1, TUESDAY),
    (3, "A", "X", -1, 1, 1, MONDAY),
]
ON_MONDAY = Period(MONDAY, TUESDAY)


def start(store, *batches):
    store.create("raw", RAW)
    for rows in batches:
        store.append("raw", table("raw_units", rows))


def read_without_manifest(store, table_name):
    df = store.spark.read.parquet(escape_glob(store.folder.uri(table_name)))
    return df.select(store.read(table_name).columns)


def test_restore_fails_when_keys_were_reused(folder_store):
    start(folder_store, ROWS)
    maintenance.undo_loads(folder_store, "raw", ON_MONDAY)
    start(folder_store, [(3, "B", "Y", 2024, 1, 1, TUESDAY)])
    with pytest.raises(ConstraintError, match="already_stored"):
        maintenance.restore_loads(folder_store, "raw", ON_MONDAY)


def test_compaction_merges_files_and_preserves_rows(folder_store):
    rows = make_edge_case_tables()["raw_units"]
    start(folder_store, rows[:100], rows[100:200], rows[200:])
    file_count = len(folder_store.read("raw").inputFiles())
    with dying(folder_store):
        maintenance.compact_table(folder_store, "raw")
    assert maintenance.compact_table(folder_store, "raw", 100).files_after == file_count
    report = maintenance.compact_table(folder_store, "raw")
    assert (report.files_before, report.files_after) == (file_count, 1)
    assert_rows(folder_store.read("raw"), rows)
    assert_rows(read_without_manifest(folder_store, "raw"), rows)
    assert len(read_without_manifest(folder_store, "raw").inputFiles()) == 1


def test_compaction_rerun_recovers_from_crash_after_commit(folder_store):
    start(folder_store, ROWS[:1], ROWS[1:])
    with dying(folder_store, after_commit=True):
        maintenance.compact_table(folder_store, "raw")
    assert_rows(folder_store.read("raw"), ROWS)
    maintenance.compact_table(folder_store, "raw")
    assert_rows(read_without_manifest(folder_store, "raw"), ROWS)
    assert len(folder_store.unlisted_batches("raw")) == 2


def test_republishing_overwrites_only_selected_year_partitions(folder_store):
    lookup_dfs = table("industries", [("A", None, "Farming")]), table(
        "areas", [("X", "North", "R1")]
    )

    def publish(rows, years=None):
        maintenance.publish_by_year(
            table("raw_units", rows), *lookup_dfs, folder_store, "cells", years
        )
        return set(folder_store.read("cells").inputFiles())

    files_before = publish(ROWS)
    partition_dirs = {Path(file).parents[1].name for file in files_before}
    assert partition_dirs == {f"observation_year={year}" for year in (-1, 2023, 2024)}
    revised_rows = [(4, "A", "X", 2023, 9, 9, None), (5, "A", "", 2024, 9, 9, None)]
    files_after = publish(revised_rows, years=[2024, -1])
    assert files_before & files_after == {
        file for file in files_before if "=2023/" in file
    }
    assert_rows(
        read_without_manifest(folder_store, "cells"),
        collect_rows(folder_store.read("cells")),
    )
    assert_rows(
        folder_store.read("cells"),
        [
            ("A", "X", 2023, 1, 1, "X_2023", "Farming", "North", "R1"),
            ("A", "", 2024, 9, 9, "_2024", "Farming", None, None),
        ],
    )


def test_export_matches_reported_records_and_round_trips(spark, tmp_path):
    codes = [
        None,
        "",
        " ",
        " a ",
        "#a",
        "a\\",
        '\\"',
        "a,b",
        '"',
        "a\nb",
        "a\rb",
        "\t",
        "\ufeffa",
    ]
    rows = [
        (key, code, code, None, -1, 2**31 - 1, None) for key, code in enumerate(codes)
    ]
    rows += [(100, *[None] * 6), (101, *[None] * 6)]
    exported_df = export_csv(table("raw_units", rows), str(tmp_path / "out"))

    contents = [path.read_bytes().decode() for path in tmp_path.glob("out/*.csv")]
    assert all(content.startswith(f"{HEADER}\n") for content in contents)
    records = [
        record for content in contents for record in parse_strict_records(content)
    ]
    assert Counter(map(stored_values, records)) == Counter(row[1:6] for row in rows)
    assert sorted(collect_rows(exported_df, "record_text")) == sorted(
        (r.text,) for r in records
    )
    with pytest.raises(VerificationError):
        verify_export(table("raw_units", rows[1:]), str(tmp_path / "out"))
