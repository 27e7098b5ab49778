"""Conform DataFrames to a table schema (names, order, defaults, derived columns). No shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallydock.functions.keys import area_year_key
from tallydock.functions.values import resolve_load_time, timestamp_literal
from tallydock.schemas import AREA_YEAR, CSV_HEADER, DATA_COLUMNS, LOAD_TIME, TableSpec

HEADER_TO_COLUMN = dict(zip(CSV_HEADER, DATA_COLUMNS))
PREVIEW_ROWS = 5


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = HEADER_TO_COLUMN
) -> DataFrame:
    """Rename CSV headers to table column names, ignoring any that are missing from ``df``."""
    return df.withColumnsRenamed(dict(mapping))


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the i-th column to ``names[i]``."""
    return df.toDF(*names)


def project(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the table's columns, in schema order."""
    return df.select(*spec.names)


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load timestamp as a literal, so it is constant across rows and Spark actions."""
    return df.withColumn(LOAD_TIME, timestamp_literal(resolve_load_time(load_time)))


def with_area_year(df: DataFrame) -> DataFrame:
    """Add the area-year key, which is null if either the area or the year is null."""
    return df.withColumn(AREA_YEAR, area_year_key())


def with_defaults(
    df: DataFrame, spec: TableSpec, load_time: datetime | None = None
) -> DataFrame:
    """Add the table columns missing from ``df``, filled with their default value or null.

    As in SQL, defaults do not replace nulls in existing columns.
    """
    load_ts = timestamp_literal(resolve_load_time(load_time))
    missing_cols = [column for column in spec.columns if column.name not in df.columns]
    return df.withColumns(
        {
            c.name: load_ts if c.defaults_to_load_time else lit(None).cast(c.type)
            for c in missing_cols
        }
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(num_rows)


def format_preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> str:
    """Format the schema and up to ``num_rows`` untruncated rows for logging."""
    sample_lines = [repr(tuple(row)) for row in preview(df, num_rows).collect()]
    return df.schema.treeString() + "\n".join(sample_lines)
