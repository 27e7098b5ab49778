"""Plans that run the maintenance jobs on a copy of ``raw_units``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock import maintenance
from tallydock.maintenance.undo import read_with_archive
from tallydock.plans.rules_sql import CURRENT_CELLS_CTE, DATA_COLUMNS_SQL
from tallydock.plans.trial import MID_YEAR, create_seeded_store, create_temp_store
from tallydock.schemas import RAW, RECORD_ID
from tallydock.scratch import create_scratch_folder
from tallydock.sinks import Period, csv_export
from tallydock.sources.tables import read_table

JULY_AND_AUGUST = Period(MID_YEAR, datetime(2024, 9, 1))


def remove_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table on its data columns, keeping the lowest ``record_id``."""
    store = create_temp_store(spark)
    maintenance.remove_reloaded_rows(
        read_table(spark, data_dir, "raw_units"), store, "cleaned"
    )
    return store.read("cleaned")


FIRST_COPIES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {DATA_COLUMNS_SQL}) - 1 AS removed FROM raw_units
QUALIFY record_id = min(record_id) OVER (PARTITION BY {DATA_COLUMNS_SQL})
"""


def repair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, normalizing codes that are invalid only in case or padding."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("raw_units", "industries", "areas")
    ]
    return maintenance.repair_codes(*inputs)


REPAIRED_CODES_SQL = """
WITH tidied AS (
    SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters,
           translate(trim(anzsic_code, ' '), letters, upper(letters)) AS tidy_industry,
           translate(trim(area_code, ' '), letters, upper(letters)) AS tidy_area,
           anzsic_code IN (SELECT anzsic_code FROM industries) AS industry_listed,
           area_code IN (SELECT area_code FROM areas) AS area_listed
    FROM raw_units
)
SELECT record_id, coalesce(i.anzsic_code, t.anzsic_code) AS anzsic_code,
       coalesce(a.area_code, t.area_code) AS area_code, observation_year, geographic_count,
       economic_count, ingestion_timestamp,
       coalesce(i.anzsic_code, a.area_code) IS NOT NULL AS repaired
FROM tidied t
LEFT JOIN industries i ON i.anzsic_code = CASE WHEN NOT industry_listed THEN tidy_industry END
LEFT JOIN areas a ON a.area_code = CASE WHEN NOT area_listed THEN tidy_area END
"""


def undo_loads(
    spark: SparkSession, data_dir: str, period: Period = JULY_AND_AUGUST
) -> DataFrame:
    """Roll back the loads in ``period`` and return every row, with ``kept_in`` naming its table."""
    store = create_seeded_store(read_table(spark, data_dir, "raw_units"), "raw", RAW)
    maintenance.undo_loads(store, "raw", period)
    return read_with_archive(store, "raw")


UNDONE_LOADS_SQL = """
SELECT *, CASE WHEN ingestion_timestamp >= '2024-07-01' AND ingestion_timestamp < '2024-09-01'
               THEN 'archive' ELSE 'raw' END AS kept_in
FROM raw_units
"""


def publish_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current cells and their labels to a table partitioned by year and read it back."""
    store = create_temp_store(spark)
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("raw_units", "industries", "areas")
    ]
    maintenance.publish_by_year(*inputs, store, "published")
    return store.read("published")


PUBLISHED_CELLS_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT {DATA_COLUMNS_SQL}, area_code || '_' || observation_year AS area_year_combined,
       industry_name, area_name, region_code
FROM cells LEFT JOIN industries USING (anzsic_code) LEFT JOIN areas USING (area_code)
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table to CSV with a round-trip check and return each row's CSV record."""
    raw_df = read_table(spark, data_dir, "raw_units")
    exported_df = csv_export.export_csv(
        raw_df, f"{create_scratch_folder(spark)}/export"
    )
    return exported_df.select(RECORD_ID, "record_text")


EXPORTED_RECORDS_SQL = r"""
SELECT record_id, array_to_string([
           CASE WHEN v IS NULL THEN ''
                WHEN v = '' OR regexp_matches(v, '[,"\r\n]')
                    THEN '"' || replace(v, '"', '""') || '"'
                ELSE v END
           FOR v IN [anzsic_code, area_code, observation_year::TEXT, geographic_count::TEXT,
                     economic_count::TEXT]], ',') AS record_text
FROM raw_units
"""
