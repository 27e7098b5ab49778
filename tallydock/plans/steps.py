"""Query plans that run a single load step in isolation to show its effect on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tallydock.functions.keys import as_text
from tallydock.loads.raw import load_raw
from tallydock.loads.staging import rebuild_staging_from_raw, to_staging
from tallydock.operators import shaping
from tallydock.operators.numbering import with_surrogate_key
from tallydock.operators.validation import check_files
from tallydock.plans.rules_sql import (
    DATA_COLUMNS_SQL,
    PERMISSIVE_SCAN_CTES,
    STAGING_COLUMNS_SQL,
    LOAD_TIME_SQL,
    STRICT_SCAN_CTES,
)
from tallydock.plans.trial import LOADED_AT, create_seeded_store, create_temp_store
from tallydock.schemas import (
    CELL_KEY,
    COUNT_COLUMNS,
    DATA_COLUMNS,
    RECORD_ID,
    STAGING,
    UNITS,
)
from tallydock.scratch import materialize
from tallydock.sources.strict import read_strict
from tallydock.sources.tables import read_archive, read_table


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive in permissive mode and rename its columns to match the table."""
    return shaping.rename_columns(read_archive(spark, data_dir).read_permissive())


RENAMED_SQL = (
    f"WITH {PERMISSIVE_SCAN_CTES} SELECT file_id, {DATA_COLUMNS_SQL} FROM shaped"
)


def map_columns_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the string fields of well-formed records to columns by position, ignoring the header."""
    well_formed_df = (
        read_strict(read_archive(spark, data_dir)).filter(isnull("fault")).drop("fault")
    )
    return shaping.rename_by_position(
        well_formed_df, ["file_id", "record_no", *DATA_COLUMNS]
    )


BOUND_BY_POSITION_SQL = f"""
WITH {STRICT_SCAN_CTES}
SELECT *
FROM (SELECT file_id, record_no, f[1], f[2], f[3], f[4], f[5] FROM records WHERE fault IS NULL)
    AS bound(file_id, record_no, {DATA_COLUMNS_SQL})
"""


def project_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project rows to the staging table's column order, without applying length limits."""
    parsed_df = read_archive(spark, data_dir).read_permissive()
    return shaping.project(to_staging(parsed_df, LOADED_AT), STAGING)


PROJECTED_SQL = f"WITH {PERMISSIVE_SCAN_CTES} SELECT {STAGING_COLUMNS_SQL} FROM shaped"


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's year to the string used in its area-year key."""
    raw_df = read_table(spark, data_dir, "raw_units")
    return raw_df.select(
        RECORD_ID, "observation_year", as_text("observation_year").alias("year_text")
    )


YEAR_TEXT_SQL = """
SELECT record_id, observation_year, observation_year::TEXT AS year_text FROM raw_units
"""


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area-year key for each correction. The key is null if either part is null."""
    updates_df = read_table(spark, data_dir, "unit_updates")
    return shaping.with_area_year(
        updates_df.select("update_id", "area_code", "observation_year")
    )


COMPOSITE_KEY_SQL = """
SELECT update_id, area_code, observation_year,
       area_code || '_' || observation_year AS area_year_combined
FROM unit_updates
"""


def ingestion_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive in permissive mode and add the same ingestion timestamp to every row."""
    return shaping.with_load_time(
        read_archive(spark, data_dir).read_permissive(), LOADED_AT
    )


STAMPED_SQL = f"WITH {PERMISSIVE_SCAN_CTES} SELECT *, {LOAD_TIME_SQL} FROM scanned"


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to valid records in file order, after the raw table's maximum key."""
    max_key = read_table(spark, data_dir, "raw_units").agg(F.max(RECORD_ID)).first()[0]
    valid_df = materialize(
        check_files(read_archive(spark, data_dir).blocks(), UNITS).good
    )
    return with_surrogate_key(
        valid_df, RECORD_ID, ["file_id", "record_no"], (max_key or 0) + 1
    )


NUMBERED_RECORDS_SQL = f"""
WITH {STRICT_SCAN_CTES}
SELECT (SELECT coalesce(max(record_id), 0) FROM raw_units)
           + row_number() OVER (ORDER BY file_id, record_no) AS record_id,
       file_id, record_no, {DATA_COLUMNS_SQL}
FROM checked WHERE reason IS NULL
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five untruncated rows from the raw table."""
    return shaping.preview(read_table(spark, data_dir, "raw_units"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a staging table from the raw rows, then append the backfill rows without validation."""
    staging_df = rebuild_staging_from_raw(read_table(spark, data_dir, "raw_units"))
    store = create_seeded_store(staging_df, "staging", STAGING)
    store.append(
        "staging",
        rebuild_staging_from_raw(read_table(spark, data_dir, "backfill_rows")),
    )
    return store.read("staging")


APPENDED_SQL = f"""
SELECT {DATA_COLUMNS_SQL}, ingestion_timestamp, area_code || '_' || observation_year AS area_year_combined
FROM (FROM raw_units UNION ALL BY NAME FROM backfill_rows)
"""


def atomic_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new raw table file by file, using a column list with the count columns swapped."""
    archive = read_archive(spark, data_dir)
    store = create_temp_store(spark)
    load_raw(
        archive,
        store,
        "raw",
        [*CELL_KEY, *reversed(COUNT_COLUMNS)],
        LOADED_AT,
        raise_on_failure=False,
    )
    return store.read("raw")


COLUMN_LIST_LOAD_SQL = f"""
WITH {STRICT_SCAN_CTES}
SELECT row_number() OVER (ORDER BY file_id, record_no) AS record_id, anzsic_code, area_code,
       observation_year, l.economic_count AS geographic_count, l.geographic_count AS economic_count,
       ingestion_timestamp
FROM loadable l
"""
