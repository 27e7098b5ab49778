"""Rank past loads by data quality anomalies that constraints do not catch.

Baselines are medians over the loads themselves, so they are robust to a minority of corrupt
loads. Every signal is scaled so that a value of about 1 represents normal variation:

``swapped_counts``  unusually high rate of rows with fewer people than business units
``missing_values``  unusually high rate of null fields
``invalid_values``  unusually high rate of rows with a negative count or an out-of-range year
``shifted_values``  counts are higher or lower than in other loads for the same industry and area
``truncated``       fewer rows than the loads that cover the same year range
``unusual_years``   few other loads cover this year range, e.g. because a file was truncated
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hypot,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tallydock.audits.past_loads import has_negative_count, has_out_of_range_year
from tallydock.operators.numbering import with_surrogate_key
from tallydock.schemas import CODE_COLUMNS, COUNT_COLUMNS, DATA_COLUMNS, LOAD_TIME
from tallydock.scratch import materialize_lookup, materialize

ANOMALY_THRESHOLD = 6.0

_RATE_SIGNALS = ("swapped_counts", "missing_values", "invalid_values")
_SIGNALS = (*_RATE_SIGNALS, "shifted_values", "truncated", "unusual_years")
_YEAR_RANGE_COLUMNS = ["first_year", "last_year"]
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the scale of log counts and log sizes, in case the loads have no variance.
_MIN_LOG_SCALE = 0.1


def score_load_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return ``rank``, ``score``, ``main_signal``, ``is_suspect`` and all signals per load time.

    The score is the maximum signal. Rows with a null load time have no known load and are excluded.
    """
    timestamped_df = raw_df.filter(isnotnull(LOAD_TIME))
    loads_df = materialize(
        _compute_load_metrics(timestamped_df).join(
            _compute_level_shifts(timestamped_df), LOAD_TIME, "left"
        )
    )
    signals = [
        struct(col(name).alias("score"), lit(name).alias("main_signal"))
        for name in _SIGNALS
    ]
    max_signal = array_max(array(*signals))
    scored_df = _compute_anomaly_signals(loads_df).select(
        LOAD_TIME,
        "row_count",
        max_signal["score"].alias("score"),
        max_signal["main_signal"].alias("main_signal"),
        (max_signal["score"] >= ANOMALY_THRESHOLD).alias("is_suspect"),
        *_SIGNALS,
        (-max_signal["score"]).alias("worst_first"),
    )
    return with_surrogate_key(scored_df, "rank", ["worst_first", LOAD_TIME]).drop(
        "worst_first"
    )


def _compute_load_metrics(df: DataFrame) -> DataFrame:
    def rate(condition: Column) -> Column:
        return count_if(condition) / count("*")

    null_count = sum(isnull(name).cast("int") for name in DATA_COLUMNS)
    valid_year = when(~has_out_of_range_year(), col("observation_year"))
    is_likely_swapped = col("economic_count") < col("geographic_count")
    return df.groupBy(LOAD_TIME).agg(
        count("*").alias("row_count"),
        coalesce(F.min(valid_year), lit(0)).alias("first_year"),
        coalesce(F.max(valid_year), lit(0)).alias("last_year"),
        rate(is_likely_swapped & ~has_negative_count()).alias("swapped_counts"),
        (avg(null_count) / len(DATA_COLUMNS)).alias("missing_values"),
        rate(has_out_of_range_year() | has_negative_count()).alias("invalid_values"),
    )


def _compute_level_shifts(df: DataFrame) -> DataFrame:
    """Compute each load's median log difference from the same series in other loads.

    Uses the smaller count of each row, so a load with swapped counts does not bias other loads.
    """
    level = least(*COUNT_COLUMNS)
    load_levels_df = materialize(
        df.dropna(subset=[*CODE_COLUMNS, *COUNT_COLUMNS])
        .filter(level >= 0)
        .groupBy(*CODE_COLUMNS, LOAD_TIME)
        .agg(avg(log1p(level)).alias("level"))
    )
    series_df = load_levels_df.groupBy(*CODE_COLUMNS).agg(
        F.sum("level").alias("level_sum"), count("*").alias("loads")
    )
    leave_one_out_mean = (col("level_sum") - col("level")) / (col("loads") - 1)
    return (
        load_levels_df.join(
            materialize_lookup(series_df.filter(col("loads") > 1)), list(CODE_COLUMNS)
        )
        .groupBy(LOAD_TIME)
        .agg(
            percentile_approx(col("level") - leave_one_out_mean, 0.5, 100).alias(
                "level_shift"
            )
        )
    )


def _compute_anomaly_signals(loads_df: DataFrame) -> DataFrame:
    """Convert each load's metrics to scaled deviations from their baselines."""
    row_count = col("row_count")
    log_row_count = log("row_count")
    metric_names = (*_RATE_SIGNALS, "level_shift")
    baselines = loads_df.agg(
        *[_robust_stats(col(name)).alias(name) for name in metric_names]
    ).first()
    year_ranges_df = materialize_lookup(
        loads_df.groupBy(*_YEAR_RANGE_COLUMNS)
        .agg(count("*").alias("span_loads"), _robust_stats(log_row_count).alias("size"))
        .select(*_YEAR_RANGE_COLUMNS, "span_loads", "size.*")
    )
    max_loads_per_range = year_ranges_df.agg(F.max("span_loads")).scalar()

    def rate_z_score(name: str) -> Column:
        baseline = baselines[name]
        sampling_error = sqrt((baseline.centre + 1 / row_count) / row_count)
        return (col(name) - baseline.centre) / hypot(
            sampling_error, lit(baseline.scatter)
        )

    shift_baseline = baselines["level_shift"]
    shift_scale = max(shift_baseline.scatter, _MIN_LOG_SCALE)
    size_scale = greatest("scatter", lit(_MIN_LOG_SCALE))
    signals = {
        **{name: rate_z_score(name) for name in _RATE_SIGNALS},
        "shifted_values": F.abs(col("level_shift") - shift_baseline.centre)
        / shift_scale,
        "truncated": (col("centre") - log_row_count) / size_scale,
        "unusual_years": log2(max_loads_per_range / col("span_loads")),
    }
    return loads_df.join(year_ranges_df, _YEAR_RANGE_COLUMNS).withColumns(
        {name: F.round(greatest(value, lit(0.0)), 3) for name, value in signals.items()}
    )


def _robust_stats(value: Column) -> Column:
    """Aggregate a metric into its median (``centre``) and normalized IQR (``scatter``)."""
    quartiles = coalesce(
        percentile_approx(value, [0.25, 0.5, 0.75]), lit([0.0, 0.0, 0.0])
    )
    scale = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    return struct(quartiles[1].alias("centre"), scale.alias("scatter"))
