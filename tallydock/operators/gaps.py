"""Find gaps in a sequence of unique 64-bit keys without a single-partition sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    try_subtract,
)

_LEVEL_SHIFTS = (13, 30, 47)


def find_key_gaps(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return each range of missing keys as ``gap_start`` and ``gap_end``.

    ``label_before`` and ``label_after`` hold the ``label`` of the rows on either side of the gap.

    Gaps are first found within buckets of keys that differ only in their lowest 13 bits. Each
    bucket is then aggregated to one span, and the search repeats with buckets 17 bits wider. No
    window partition exceeds 131,072 rows, regardless of the key distribution.
    """
    spans_df = df.select(key, key, label, label).toDF(
        "low", "high", "low_label", "high_label"
    )
    gap_dfs = []
    for shift in _LEVEL_SHIFTS:
        bucket = shiftright("low", shift)
        gap_dfs.append(_find_gaps_between_spans(spans_df, Window.partitionBy(bucket)))
        spans_df = spans_df.groupBy(bucket.alias("stretch")).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            min_by("low_label", "low").alias("low_label"),
            max_by("high_label", "high").alias("high_label"),
        )
    gap_dfs.append(_find_gaps_between_spans(spans_df, Window.partitionBy()))
    return reduce(DataFrame.unionByName, gap_dfs)


def _find_gaps_between_spans(spans_df: DataFrame, bucket_window: Window) -> DataFrame:
    ordered_window = bucket_window.orderBy("low")
    return spans_df.select(
        (lag("high").over(ordered_window) + 1).alias("gap_start"),
        try_subtract("low", lit(1)).alias("gap_end"),
        lag("high_label").over(ordered_window).alias("label_before"),
        col("low_label").alias("label_after"),
    ).filter(col("gap_start") <= col("gap_end"))
