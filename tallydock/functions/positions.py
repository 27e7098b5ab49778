"""Row indexes within a partition, computed without a sort or a shuffle.

They depend on the input partitioning. To reuse them, materialize them or pin the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, when

_COUNTER_BITS = 33


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Return the same rows with a partitioning that is stable across actions.

    Spark replans each use from the current cores and configuration, and resamples range bounds.
    This plans only once. Nothing is persisted, and a lost partition is recomputed from its input.
    """
    spark = df.sparkSession
    rdd = df._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, df._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def row_index_in_partition() -> Column:
    """Number the rows on which this expression is evaluated, starting at 0 in each partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _COUNTER_BITS) - 1)


def earlier_matches(condition: Column, row_index: Column) -> Column:
    """Count the preceding rows in the partition that satisfy ``condition``.

    ``row_index`` is a column holding :func:`row_index_in_partition`. Each branch has its own
    counter, which advances only when that branch is evaluated: a matching row reads the running
    match count, and any other row subtracts the running non-match count from its index. A window
    function would give the same result, but would shuffle and sort every row. Spark does not
    guarantee this counter behavior, so callers validate the counts against totals.
    """
    return when(condition, row_index_in_partition()).otherwise(
        row_index - row_index_in_partition()
    )
