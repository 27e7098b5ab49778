"""Low-cost summaries of the raw table, for when an exact result would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tallydock.functions.keys import area_year_key, row_hash
from tallydock.operators.bloom import (
    BLOOM_FILTER,
    build_bloom_filter,
    with_maybe_present,
)
from tallydock.operators.cells import has_complete_cell_key
from tallydock.schemas import AREA_YEAR, CELL_KEY, DATA_COLUMNS, LOAD_TIME
from tallydock.sinks.store import Store

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Bounds the quantile rank error to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000
_PERCENTS = (50, 90, 99)


def approx_distinct_keys(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct areas, area-years and rows per ``load_month`` and overall (``all``).

    Estimates are accurate to within a few percent. A distinct row count far below the row count
    indicates heavy duplication. Monthly HyperLogLog sketches are merged for the overall
    estimates, so the table is scanned once.
    """
    area = col("area_code")
    year = col("observation_year")
    hashes = {
        "distinct_areas": when(area.isNotNull(), xxhash64(area)),
        "distinct_area_years": when(
            area.isNotNull() & year.isNotNull(), xxhash64(area, year)
        ),
        "distinct_rows": row_hash(DATA_COLUMNS),
    }
    sketches_df = raw_df.groupBy(trunc(to_date(LOAD_TIME), "month").alias("month")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(hash_expr, _HLL_PRECISION).alias(name)
            for name, hash_expr in hashes.items()
        ],
    )
    monthly_df = sketches_df.select(
        coalesce(date_format("month", "yyyy-MM"), lit("none")).alias("load_month"),
        "row_count",
        *hashes,
    )
    overall_df = sketches_df.agg(
        lit("all").alias("load_month"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in hashes],
    )
    estimates = {name: hll_sketch_estimate(name) for name in hashes}
    return monthly_df.unionByName(overall_df).withColumns(estimates)


def approx_count_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 economic count per industry, as a baseline for new loads."""
    fractions = [percent / 100 for percent in _PERCENTS]
    quantiles = percentile_approx("economic_count", fractions, _QUANTILE_ACCURACY)
    return (
        raw_df.filter(isnotnull("economic_count"))
        .groupBy("anzsic_code")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[i].alias(f"p{percent}") for i, percent in enumerate(_PERCENTS)],
        )
    )


def find_frequent_area_years(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return area-year keys that account for at least ``min_share`` of rows with a non-null key."""
    keys_df = raw_df.select("area_code", "observation_year").dropna()
    total_rows = keys_df.agg(count("*")).scalar()
    key_counts_df = keys_df.groupBy(*keys_df.columns).agg(
        count("*").alias("estimated_rows")
    )
    frequent_keys_df = key_counts_df.filter(
        col("estimated_rows") / total_rows >= min_share
    )
    return frequent_keys_df.select(area_year_key().alias(AREA_YEAR), "estimated_rows")


def save_cell_bloom_filter(raw_df: DataFrame, store: Store, table: str) -> None:
    """Save a Bloom filter of the raw table's cell keys to ``table``, using a few bytes per row."""
    store.create(table, BLOOM_FILTER)
    bloom_filter_df = build_bloom_filter(
        raw_df.filter(has_complete_cell_key()), CELL_KEY, capacity=raw_df.count()
    )
    store.replace(table, bloom_filter_df)


def probe_cell_bloom_filter(
    updates_df: DataFrame, store: Store, table: str
) -> DataFrame:
    """Flag each cell key in ``updates_df`` with ``maybe_stored``, using only the saved Bloom filter.

    There are no false negatives, and the false positive rate is well under 1%.
    """
    cell_keys_df = (
        updates_df.filter(has_complete_cell_key()).select(*CELL_KEY).distinct()
    )
    return with_maybe_present(cell_keys_df, CELL_KEY, store.read(table), "maybe_stored")
