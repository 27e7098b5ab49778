"""Tests for query plan and scratch storage properties that matter only on a large cluster."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest

from tallydock import scratch
from tallydock.audits.contents import sample_rows_per_year
from tallydock.loads.staging import get_accepted_rows
from tallydock.operators.numbering import with_surrogate_key
from tallydock.plans import reports
from tallydock.schemas import UNITS
from tallydock.session import overridden, preferring
from tallydock.sources.record_texts import build_validation_texts
from tallydock.sources.records import split_records
from tallydock.sources.tables import read_table
from tests.building import make_csv_text, make_df
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_staging_load_uses_single_scan_without_shuffle(landing, plan_of):
    plan = plan_of(
        get_accepted_rows(landing({1: make_csv_text("A,X,2024,1,2")}).read_permissive())
    )
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_multiline_record_lines_are_limited_before_shuffle(landing, plan_of):
    records = split_records(
        landing({1: make_csv_text('A,"X', "Y", '",2024,1,2')}).blocks(), UNITS
    )
    pre_shuffle_plan = plan_of(build_validation_texts(records.lines, UNITS)).rpartition(
        "hashpartitioning"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (reports.current_cells, 1),
        (reports.snapshot_diff, 1),
        (reports.yearly_change, 2),
    ],
)
def test_cell_reports_scan_once_and_partially_aggregate_before_shuffle(
    spark, odd_dir, plan_of, report, shuffles
):
    plan = plan_of(report(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_max_by" in plan.rpartition("Exchange")[2]


def test_sampling_uses_partial_window_group_limit(spark, odd_dir, plan_of):
    plan = plan_of(sample_rows_per_year(read_table(spark, odd_dir, "raw_units")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_oversized_sample_returns_all_rows(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_units")
    assert_rows(
        sample_rows_per_year(raw_df, per_year=5000).drop("year_rows"),
        collect_rows(raw_df),
    )


def test_preferred_config_stays_set_until_last_context_exits(spark):
    config_key = "spark.sql.files.minPartitionNum"
    with ExitStack() as stack:
        with preferring(spark, {config_key: "3"}):
            stack.enter_context(preferring(spark, {config_key: "3"}))
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_surrogate_key_assignment_distributes_duplicates_across_tasks(
    spark, many_tasks
):
    duplicates_df = spark.range(0, 7000, numPartitions=14).selectExpr("id * 0 AS value")
    keyed_df = with_surrogate_key(duplicates_df, "key", ["value"])
    task_counts_df = (
        keyed_df.selectExpr("input_file_name() AS task").groupBy("task").count()
    )
    assert max(collect_rows(task_counts_df, "count")) <= (1500,)


def test_lookup_table_is_broadcast_only_within_size_limit(spark, plan_of):
    keys_df = make_df("key string", [("a" * 2_000_000,), (None,)])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for max_bytes, is_broadcast in [(2_100_000, True), (1_900_000, False)]:
            plan = plan_of(
                keys_df.join(
                    scratch.materialize_lookup(keys_df, max_bytes), "key", "left"
                )
            )
            assert ("BroadcastExchange" in plan) == is_broadcast


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with patch.object(
        scratch, "shared_folder", lambda _: str(tmp_path)
    ), scratch.scratch_scope():
        file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert Path(file.removeprefix("file://")).parents[1] == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
    assert scratch.shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
