"""Audits of the raw table's load history. A load is the set of rows sharing a load timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, least

from tallydock.functions.keys import FINGERPRINT_COLUMNS, fingerprint_aggregates
from tallydock.operators.cells import has_complete_cell_key
from tallydock.operators.gaps import find_key_gaps
from tallydock.operators.groups import with_group_min
from tallydock.schemas import (
    COUNT_COLUMNS,
    DATA_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    LOAD_TIME,
    RECORD_ID,
)
from tallydock.scratch import materialize


def has_out_of_range_year() -> Column:
    return ~col("observation_year").between(FIRST_YEAR, LAST_YEAR)


def has_negative_count() -> Column:
    return least(*COUNT_COLUMNS) < 0


def summarize_load_history(raw_df: DataFrame) -> DataFrame:
    """Return each load's row count, record id range, area count and data quality issue counts."""
    return raw_df.groupBy(LOAD_TIME).agg(
        count("*").alias("row_count"),
        F.min(RECORD_ID).alias("first_record_id"),
        F.max(RECORD_ID).alias("last_record_id"),
        count_distinct("area_code").alias("area_count"),
        count_if(~has_complete_cell_key()).alias("incomplete_rows"),
        count_if(has_out_of_range_year()).alias("odd_year_rows"),
        count_if(has_negative_count()).alias("negative_rows"),
    )


def find_duplicate_loads(raw_df: DataFrame) -> DataFrame:
    """Flag duplicate loads. ``first_loaded_at`` is the time of the earliest load with the same rows."""
    loads_df = (
        raw_df.filter(isnotnull(LOAD_TIME))
        .groupBy(LOAD_TIME)
        .agg(*fingerprint_aggregates(DATA_COLUMNS))
    )
    loads_df = materialize(loads_df)
    return with_group_min(
        loads_df, FINGERPRINT_COLUMNS, col(LOAD_TIME), spread_by=[LOAD_TIME]
    ).select(
        LOAD_TIME,
        "row_count",
        col("group_least").alias("first_loaded_at"),
        (col("group_least") < col(LOAD_TIME)).alias("is_repeat"),
    )


def find_record_id_gaps(raw_df: DataFrame) -> DataFrame:
    """Return record id gaps left by rolled-back or deleted loads, with the adjacent load times."""
    return find_key_gaps(raw_df, RECORD_ID, LOAD_TIME).select(
        "gap_start",
        "gap_end",
        (col("gap_end") - col("gap_start") + 1).alias("missing_keys"),
        col("label_before").alias("loaded_before"),
        col("label_after").alias("loaded_after"),
    )
