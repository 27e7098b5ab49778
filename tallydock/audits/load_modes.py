"""Compare the strict raw load and the permissive staging load on the same files.

These audits apply each load's rules to the files without writing to any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from tallydock.functions.values import parse_unpadded_integer
from tallydock.loads.staging import get_accepted_rows
from tallydock.operators.validation import check_files
from tallydock.schemas import (
    COUNT_COLUMNS,
    CSV_LAYOUT,
    DATA_COLUMNS,
    UNITS,
    text_layout,
)
from tallydock.sources.deliveries import CsvSource

_CONTROL_TOTAL_NAMES = ("rows", "geographic", "economic")


def reconcile_load_modes(source: CsvSource) -> DataFrame:
    """Return each load mode's row count and count-column sums per file, and whether they match."""
    validation = check_files(source.blocks(), UNITS)
    files_df = validation.files.withColumn("loadable", isnull("cause"))
    raw_totals_df = _compute_control_totals(validation.good, "raw").withColumn(
        "loadable", lit(True)
    )
    staging_totals_df = _compute_control_totals(
        get_accepted_rows(source.read_permissive()), "staging"
    )
    total_columns = [
        f"{load_mode}_{name}"
        for name in _CONTROL_TOTAL_NAMES
        for load_mode in ("raw", "staging")
    ]
    totals_match = array(*total_columns[0::2]) == array(*total_columns[1::2])
    return (
        files_df.join(raw_totals_df, ["file_id", "loadable"], "left")
        .join(staging_totals_df, "file_id", "left")
        .fillna(0, total_columns)
        .select("file_id", "line_count", *total_columns, totals_match.alias("balanced"))
    )


def diff_load_modes(source: CsvSource) -> DataFrame:
    """Return rows whose occurrence count per file differs between strict and permissive parsing.

    Strict rules are applied per record, so one invalid record does not exclude the whole file.
    """
    group_columns = ["file_id", *DATA_COLUMNS]
    is_strict = col("is_strict")
    strict_df = check_files(source.blocks(), UNITS).good
    permissive_df = get_accepted_rows(source.read_permissive())
    return (
        strict_df.select(*group_columns, lit(True).alias("is_strict"))
        .unionByName(
            permissive_df.select(*group_columns, lit(False).alias("is_strict"))
        )
        .groupBy(*group_columns)
        .agg(
            count_if(is_strict).alias("strict_rows"),
            count_if(~is_strict).alias("permissive_rows"),
        )
        .filter(col("strict_rows") != col("permissive_rows"))
    )


def find_silent_nulls(source: CsvSource) -> DataFrame:
    """Return values in integer fields that the permissive load coerces to null, with their counts."""
    integer_columns = [
        column.name for column in CSV_LAYOUT.columns if column.is_integer
    ]
    field_text = col("field_text")
    return (
        source.read_permissive(text_layout(CSV_LAYOUT.names))
        .unpivot("file_id", integer_columns, "column_name", "field_text")
        .filter(field_text.isNotNull() & parse_unpadded_integer(field_text).isNull())
        .groupBy("column_name", "field_text")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file_id").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def _compute_control_totals(df: DataFrame, load_mode: str) -> DataFrame:
    totals_df = df.groupBy("file_id").agg(count("*"), *map(F.sum, COUNT_COLUMNS))
    return totals_df.toDF(
        "file_id", *(f"{load_mode}_{name}" for name in _CONTROL_TOTAL_NAMES)
    )
