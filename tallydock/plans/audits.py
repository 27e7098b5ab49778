"""Plans for data quality checks and profiling of ``raw_units``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.audits import contents, estimates, past_loads
from tallydock.plans.rules_sql import (
    CELL_KEY_SQL,
    DATA_COLUMNS_SQL,
    COMPLETE_CELL_KEY_SQL,
)
from tallydock.plans.trial import create_temp_store
from tallydock.schemas import DATA_COLUMNS
from tallydock.sources.tables import read_table


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, record ID range and data quality issues of each past load."""
    return past_loads.summarize_load_history(read_table(spark, data_dir, "raw_units"))


LOAD_HISTORY_SQL = f"""
SELECT ingestion_timestamp, count(*) AS row_count, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, count(DISTINCT area_code) AS area_count,
       count(*) FILTER (NOT ({COMPLETE_CELL_KEY_SQL})) AS incomplete_rows,
       count(*) FILTER (observation_year < 2000 OR observation_year > 2024) AS odd_year_rows,
       count(*) FILTER (geographic_count < 0 OR economic_count < 0) AS negative_rows
FROM raw_units GROUP BY ALL
"""


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that duplicate the content of an earlier load."""
    return past_loads.find_duplicate_loads(read_table(spark, data_dir, "raw_units"))


REPEATED_LOADS_SQL = f"""
WITH loads AS (
    SELECT ingestion_timestamp, count(*) AS row_count,
           list_sort(list(struct_pack({DATA_COLUMNS_SQL}))) AS content
    FROM raw_units WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
)
SELECT ingestion_timestamp, row_count,
       min(ingestion_timestamp) OVER (PARTITION BY content) AS first_loaded_at,
       first_loaded_at < ingestion_timestamp AS is_repeat
FROM loads
"""


def record_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the raw table's ``record_id`` sequence."""
    return past_loads.find_record_id_gaps(read_table(spark, data_dir, "raw_units"))


RECORD_ID_GAPS_SQL = """
SELECT lag(record_id) OVER keys + 1 AS gap_start, record_id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_keys,
       lag(ingestion_timestamp) OVER keys AS loaded_before, ingestion_timestamp AS loaded_after
FROM raw_units WINDOW keys AS (ORDER BY record_id) QUALIFY missing_keys > 0
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each data column: null count, distinct count, min, max and maximum length."""
    return contents.profile_columns(read_table(spark, data_dir, "raw_units"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column_name}' AS column_name, count(*) AS row_count, count(*) - count({column_name}) AS null_count,
           count(DISTINCT {column_name}) AS distinct_count, min({column_name})::TEXT AS min_value,
           max({column_name})::TEXT AS max_value, max(length({column_name}::TEXT))::INT AS max_length
    FROM raw_units
    """ for column_name in DATA_COLUMNS)


def cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that were loaded with conflicting counts."""
    return contents.find_cell_conflicts(read_table(spark, data_dir, "raw_units"))


CELL_CONFLICTS_SQL = f"""
SELECT {CELL_KEY_SQL}, count(*) AS row_count,
       count(DISTINCT [geographic_count, economic_count]) AS variants,
       max(geographic_count)::BIGINT - min(geographic_count) AS geographic_spread,
       max(economic_count)::BIGINT - min(economic_count) AS economic_spread
FROM raw_units WHERE {COMPLETE_CELL_KEY_SQL} GROUP BY ALL HAVING variants > 1
"""


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the lookup tables, suggesting fixes for case or padding errors."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("raw_units", "industries", "areas")
    ]
    return contents.find_unknown_codes(*inputs)


UNKNOWN_CODES_SQL = """
WITH listed(column_name, code) AS (
    SELECT 'anzsic_code', anzsic_code FROM industries
    UNION ALL SELECT 'area_code', area_code FROM areas
), used(column_name, code, record_id) AS (
    SELECT 'anzsic_code', anzsic_code, record_id FROM raw_units
    UNION ALL SELECT 'area_code', area_code, record_id FROM raw_units
), unknown AS (
    SELECT column_name, code, count(*) AS row_count, min(record_id) AS first_record_id
    FROM used ANTI JOIN listed USING (column_name, code) WHERE code IS NOT NULL GROUP BY ALL
)
SELECT u.*, l.code AS suggested_code
FROM unknown u LEFT JOIN listed l ON l.column_name = u.column_name AND l.code =
    translate(trim(u.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
"""


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years within the time series of each industry and area."""
    return contents.find_missing_years(read_table(spark, data_dir, "raw_units"))


MISSING_YEARS_SQL = f"""
SELECT anzsic_code, area_code, observation_year + 1 AS first_missing,
       lead(observation_year) OVER series - 1 AS last_missing
FROM raw_units WHERE {COMPLETE_CELL_KEY_SQL} AND observation_year BETWEEN 2000 AND 2024
WINDOW series AS (PARTITION BY anzsic_code, area_code ORDER BY observation_year)
QUALIFY first_missing <= last_missing
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rows per year for manual review."""
    return contents.sample_rows_per_year(read_table(spark, data_dir, "raw_units"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of areas, area-years and rows, per load month and overall."""
    return estimates.approx_distinct_keys(read_table(spark, data_dir, "raw_units"))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ``economic_count`` for each industry."""
    return estimates.approx_count_quantiles(read_table(spark, data_dir, "raw_units"))


def frequent_area_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area-year keys that account for at least 0.2% of the rows."""
    return estimates.find_frequent_area_years(read_table(spark, data_dir, "raw_units"))


FREQUENT_AREA_YEARS_SQL = """
SELECT area_code || '_' || observation_year AS area_year_combined, count(*) AS estimated_rows
FROM raw_units WHERE area_year_combined IS NOT NULL GROUP BY area_year_combined
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""


def approx_cell_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify updated cells that are definitely new, using a saved Bloom filter of raw cells."""
    store = create_temp_store(spark)
    estimates.save_cell_bloom_filter(
        read_table(spark, data_dir, "raw_units"), store, "cell_summary"
    )
    updates_df = read_table(spark, data_dir, "unit_updates")
    return estimates.probe_cell_bloom_filter(updates_df, store, "cell_summary")
