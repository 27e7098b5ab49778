"""Check each deterministic plan against the DuckDB reference query defined alongside it."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallydock.plans import (
    discover_plans,
    audits,
    deliveries,
    loads,
    maintenance,
    models,
    reports,
    steps,
)
from tallydock.scratch import materialize
from tests.comparison import assert_matches_sql, collect_rows

SQL_BY_PLAN = {
    audits.cell_conflicts: audits.CELL_CONFLICTS_SQL,
    audits.column_profile: audits.COLUMN_PROFILE_SQL,
    audits.frequent_area_years: audits.FREQUENT_AREA_YEARS_SQL,
    audits.load_history: audits.LOAD_HISTORY_SQL,
    audits.missing_years: audits.MISSING_YEARS_SQL,
    audits.record_id_gaps: audits.RECORD_ID_GAPS_SQL,
    audits.repeated_loads: audits.REPEATED_LOADS_SQL,
    audits.unknown_codes: audits.UNKNOWN_CODES_SQL,
    deliveries.delivery_impact: deliveries.DELIVERY_IMPACT_SQL,
    deliveries.duplicate_files: deliveries.DUPLICATE_FILES_SQL,
    deliveries.enforce_column_types: deliveries.REFUSED_FIELDS_SQL,
    deliveries.file_dialects: deliveries.FILE_DIALECTS_SQL,
    deliveries.header_check: deliveries.HEADER_CHECK_SQL,
    deliveries.load_by_header: deliveries.LOAD_BY_HEADER_SQL,
    deliveries.load_mode_diff: deliveries.LOAD_MODE_DIFF_SQL,
    deliveries.load_reconciliation: deliveries.LOAD_RECONCILIATION_SQL,
    deliveries.silent_null_audit: deliveries.SILENT_NULLS_SQL,
    deliveries.staging_refusals: deliveries.STAGING_REFUSALS_SQL,
    loads.append_new_rows: loads.APPEND_NEW_ROWS_SQL,
    loads.apply_column_defaults: loads.COLUMN_DEFAULTS_SQL,
    loads.atomic_batch_load: loads.BATCH_LOAD_SQL,
    loads.enforce_primary_key: loads.KEY_VIOLATIONS_SQL,
    loads.quarantine_load: loads.QUARANTINE_LOAD_SQL,
    loads.quarantine_replay: loads.QUARANTINE_REPLAY_SQL,
    loads.raw_load_resume: loads.BACKLOG_LEDGER_SQL,
    loads.reject_limit_load: loads.REJECT_LIMIT_SQL,
    loads.replace_area_years: loads.REPLACE_AREA_YEARS_SQL,
    loads.staging_from_raw: loads.STAGING_FROM_RAW_SQL,
    loads.staging_surrogate_keys: loads.STAGING_KEYS_SQL,
    loads.staging_upsert: loads.STAGING_UPSERT_SQL,
    maintenance.export_csv: maintenance.EXPORTED_RECORDS_SQL,
    maintenance.publish_by_year: maintenance.PUBLISHED_CELLS_SQL,
    maintenance.remove_reloaded_rows: maintenance.FIRST_COPIES_SQL,
    maintenance.repair_codes: maintenance.REPAIRED_CODES_SQL,
    maintenance.undo_loads: maintenance.UNDONE_LOADS_SQL,
    models.forecast_unit_counts: models.FORECAST_SQL,
    reports.area_recode: reports.AREA_RECODE_SQL,
    reports.area_year_totals: reports.AREA_YEAR_TOTALS_SQL,
    reports.comparable_areas: reports.COMPARABLE_AREAS_SQL,
    reports.current_cells: reports.CURRENT_CELLS_SQL,
    reports.industry_tree_totals: reports.INDUSTRY_TREE_TOTALS_SQL,
    reports.region_year_totals: reports.REGION_YEAR_TOTALS_SQL,
    reports.revision_history: reports.REVISION_HISTORY_SQL,
    reports.snapshot_diff: reports.SNAPSHOT_DIFF_SQL,
    reports.yearly_change: reports.YEARLY_CHANGE_SQL,
    steps.atomic_bulk_load: steps.COLUMN_LIST_LOAD_SQL,
    steps.cast_to_string: steps.YEAR_TEXT_SQL,
    steps.composite_key: steps.COMPOSITE_KEY_SQL,
    steps.ingestion_timestamp: steps.STAMPED_SQL,
    steps.map_columns_by_position: steps.BOUND_BY_POSITION_SQL,
    steps.project_to_target: steps.PROJECTED_SQL,
    steps.rename_columns: steps.RENAMED_SQL,
    steps.surrogate_key: steps.NUMBERED_RECORDS_SQL,
    steps.table_append: steps.APPENDED_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans in a thread pool, since small jobs leave most cores idle."""
    fixture_names = [
        "odd_dir",
        "empty_dir",
        *["sample_dir"] * ("TEST_DATA_DIR" in os.environ),
    ]
    data_dirs = {name: request.getfixturevalue(name) for name in fixture_names}
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["plan"], test.callspec.params["folder"]) for test in tests
    ]

    def run_plan(plan, folder):
        return materialize(plan(spark, data_dirs[folder]))

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_plan, *case) for case in cases if case[1] in data_dirs}
    pool.shutdown(cancel_futures=True)


def name_of(plan):
    return plan.__name__


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=name_of)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_plan_matches_reference_sql(request, results, folder, plan):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(results[plan, folder].result(), SQL_BY_PLAN[plan], data_dir)


@pytest.mark.parametrize(
    "plan",
    [plan for plan in discover_plans().values() if plan not in SQL_BY_PLAN],
    ids=name_of,
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_plans_without_reference_sql_handle_empty_tables(results, folder, plan):
    expected = [("all", 0, 0, 0, 0)] if plan is audits.approx_distinct_keys else []
    assert collect_rows(results[plan, folder].result()) == expected
