"""Read tables from a data directory that stores each one as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.schemas import RAW, UPDATES
from tallydock.sources.deliveries import LineArchive

SCHEMAS = {
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "csv_files": "file_id bigint, object_key string, arrived_at timestamp_ntz",
    "raw_units": RAW.ddl,
    "unit_updates": UPDATES.ddl,
    "backfill_rows": f"batch_id bigint, {RAW.ddl}",
    "areas": "area_code string, area_name string, region_code string",
    "area_changes": "old_code string, new_code string, change_year int",
    "industries": "anzsic_code string, parent_code string, industry_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet file or directory. The explicit schema avoids an inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str) -> LineArchive:
    """Read the delivered files archived in the ``csv_lines`` table."""
    return LineArchive(read_table(spark, data_dir, "csv_lines"))
