"""Add group-level aggregates to each row, using salting to handle skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

SALT_BUCKETS = 4096


def with_group_min(
    df: DataFrame, keys: Sequence[str], value: Column, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add the minimum ``value`` (``group_least``) and row count (``group_size``) per ``keys``.

    A plain window would send a whole group to one task. Instead, groups are salted with a hash of
    ``spread_by``, and the window sees only one pre-aggregated row per bucket. ``df`` is scanned
    twice, so it should be cheap to read, and its keys must not be null.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)))
    salted_keys = [*keys, "_salt"]
    group_window = Window.partitionBy(*keys)
    group_stats_df = salted_df.groupBy(*salted_keys).agg(
        F.min(F.min(value)).over(group_window).alias("group_least"),
        F.sum(count("*")).over(group_window).alias("group_size"),
    )
    return salted_df.join(group_stats_df, salted_keys).drop("_salt")
