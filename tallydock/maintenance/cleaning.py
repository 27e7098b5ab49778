"""Clean raw data by deduplicating reloaded rows and repairing malformed codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by

from tallydock.audits.contents import find_unknown_codes
from tallydock.operators.shaping import project
from tallydock.schemas import (
    CODE_COLUMNS,
    DATA_COLUMNS,
    LOAD_TIME,
    RAW,
    RECORD_ID,
    ColumnSpec,
)
from tallydock.scratch import materialize_lookup
from tallydock.sinks.store import Store

DEDUPLICATED = RAW.plus(ColumnSpec("removed", "bigint"))


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on the data columns, keeping the row with the lowest ``record_id``.

    The ``removed`` column counts the duplicates dropped for each row.
    """
    deduplicated_df = raw_df.groupBy(*DATA_COLUMNS).agg(
        F.min(RECORD_ID).alias(RECORD_ID),
        min_by(LOAD_TIME, RECORD_ID).alias(LOAD_TIME),
        (count("*") - 1).alias("removed"),
    )
    return project(deduplicated_df, DEDUPLICATED)


def remove_reloaded_rows(raw_df: DataFrame, store: Store, cleaned_table: str) -> int:
    """Overwrite ``cleaned_table`` with :func:`deduplicate_rows` output and return the row count."""
    store.create(cleaned_table, DEDUPLICATED)
    return store.replace(cleaned_table, deduplicate_rows(raw_df))


def repair_codes(
    raw_df: DataFrame, industries_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Normalize codes that differ from a reference code only by case or padding.

    Returns all raw rows, with ``repaired`` flagging those that changed. Repairs are computed once
    per distinct code and then joined back to the rows.
    """
    repairs_df = materialize_lookup(
        find_unknown_codes(raw_df, industries_df, areas_df).dropna(
            subset="suggested_code"
        )
    )
    result_df = raw_df.withColumn("repaired", lit(False))
    for column in CODE_COLUMNS:
        lookup_df = repairs_df.filter(col("column_name") == column).withColumnRenamed(
            "code", column
        )
        result_df = (
            result_df.join(lookup_df.select(column, "suggested_code"), column, "left")
            .withColumn(column, coalesce("suggested_code", column))
            .withColumn("repaired", col("repaired") | isnotnull("suggested_code"))
            .select(*result_df.columns)
        )
    return result_df
