"""Collapse events into intervals of unchanged state, with handling for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallydock.functions.arrays import count_at_most
from tallydock.scratch import materialize

MAX_SPLIT_POINTS = 20_000

_SAMPLES_PER_SPLIT_POINT = 16


def build_state_intervals(
    events_df: DataFrame,
    keys: Sequence[str],
    max_events: int,
    num_splits: int | None = None,
) -> DataFrame:
    """Keep the events that change their key's ``state``, with ``valid_to`` set to the next change.

    ``events_df`` must have the key columns, a non-null ``state`` and a ``valid_from`` that is
    unique per key. ``valid_to`` is null for a key's latest state.

    A hot key's history is split into time slices that are processed in parallel. Only the first
    and last interval of each slice are then merged across slices. A slice holds about
    ``max_events / num_splits`` events, by default a fraction of an average shuffle partition.
    Neither parameter affects the result.
    """
    num_partitions = int(
        events_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_splits = min(num_splits or 4 * num_partitions, MAX_SPLIT_POINTS)
    split_points_df = broadcast(
        _sample_split_points(events_df, keys, max_events, num_splits)
    )
    slice_index = count_at_most(col("_cuts"), col("valid_from"), 2 * num_splits)
    sliced_df = events_df.join(split_points_df, list(keys), "left").select(
        *events_df.columns,
        when(isnotnull("_cuts"), slice_index).alias("_slice"),
        lit(None).cast(events_df.schema["valid_from"].dataType).alias("valid_to"),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("valid_from")
    is_boundary = (row_number().over(slice_window) == 1) | col("valid_to").isNull()
    intervals_df = _merge_intervals(sliced_df, slice_window).withColumn(
        "_loose", col("_slice").isNotNull() & is_boundary
    )
    merged_df = _merge_intervals(
        intervals_df.filter("_loose"), Window.partitionBy(*keys).orderBy("valid_from")
    )
    return (
        intervals_df.filter(~col("_loose"))
        .unionByName(merged_df)
        .drop("_slice", "_loose")
    )


def _sample_split_points(
    events_df: DataFrame, keys: Sequence[str], max_events: int, num_splits: int
) -> DataFrame:
    """Return up to ``2 * num_splits`` timestamps that split hot keys into similarly sized slices.

    As in range partitioning, the split points come from a sample. They are materialized so that
    every consumer sees the same values.
    """
    event_key = [*keys, "valid_from"]
    sample_size = num_splits * _SAMPLES_PER_SPLIT_POINT
    uniform_hash = xxhash64(*event_key) / 2.0**64 + 0.5
    sample_df = events_df.select(*event_key).filter(
        uniform_hash * max_events < sample_size
    )
    timestamps = sort_array(collect_list("valid_from"))
    split_points = F.filter(
        timestamps, lambda _, index: (index + 1) % _SAMPLES_PER_SPLIT_POINT == 0
    )
    split_points_df = (
        sample_df.limit(2 * sample_size).groupBy(*keys).agg(split_points.alias("_cuts"))
    )
    return materialize(split_points_df.filter(size("_cuts") > 0))


def _merge_intervals(intervals_df: DataFrame, window: Window) -> DataFrame:
    """Close each open interval at the start of the next, merging the two if their states match."""
    previous_end = lag("valid_to").over(window)
    is_continuation = previous_end.isNull() & lag("state").over(window).eqNullSafe(
        col("state")
    )
    return (
        intervals_df.withColumns(
            {
                "_carries_on": is_continuation,
                "_previous_end": coalesce(previous_end, "valid_from"),
            }
        )
        .filter(~col("_carries_on"))
        .withColumn("valid_to", lead("_previous_end").over(window))
        .drop("_carries_on", "_previous_end")
    )
