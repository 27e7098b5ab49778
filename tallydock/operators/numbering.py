"""Compute global row numbers and prefix sums without a single-partition window.

Rows are range-partitioned and each partition is processed independently. One total per range, so
at most one per shuffle partition, is then collected to compute each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, spark_partition_id

from tallydock.functions.literals import array_literal
from tallydock.functions.positions import row_index_in_partition
from tallydock.scratch import materialize


def with_surrogate_key(
    df: DataFrame, output_col: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Number rows consecutively from ``start``, sorted by ``order_by`` ascending, nulls first."""
    # Break ties by input partition ID so that duplicate rows can spread over several ranges.
    # Unlike a random salt, it is stable across task retries.
    ranked_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_rank": row_index_in_partition()}
        )
    )
    offset, _ = _compute_partition_offsets(ranked_df, count("*"))
    return ranked_df.select(
        (offset + col("_rank") + start).alias(output_col), *df.columns
    )


def with_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``value_col``, and return the result and the grand total.

    ``order_by`` must uniquely identify each row, and ``value_col`` must not contain nulls.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    offset, total = _compute_partition_offsets(materialized_df, F.sum(value_col))
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - col(value_col)
    return (
        materialized_df.withColumn(output_col, offset + local_sum).drop("_range"),
        total,
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, agg_expr: Column
) -> tuple[Column, int]:
    totals = dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    ordered_totals = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_totals, initial=0))
    return get(array_literal(offsets, "bigint"), "_range"), offsets[-1]
