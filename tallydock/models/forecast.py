"""Forecast the next delivery from a linear trend per industry and area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallydock.operators.cells import get_current_cells
from tallydock.schemas import CODE_COLUMNS, FIRST_YEAR, LAST_YEAR

MIN_YEARS = 3


def forecast_unit_counts(
    raw_df: DataFrame, target_year: int = LAST_YEAR + 1
) -> DataFrame:
    """Forecast each series' unit count for ``target_year`` by least squares on earlier years.

    Returns ``year_count``, ``slope`` and ``forecast_<target_year>``. The sums are exact integers,
    so the result does not depend on aggregation order.
    """
    in_training_range = col("observation_year").between(FIRST_YEAR, target_year - 1)
    training_df = get_current_cells(raw_df.filter(in_training_range)).filter(
        col("geographic_count") >= 0
    )
    # Express years relative to the target so that the forecast is the intercept.
    x = col("observation_year").cast("long") - target_year
    y = col("geographic_count")
    n = count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    determinant = n * sum_xx - sum_x * sum_x
    forecasts_df = training_df.groupBy(*CODE_COLUMNS).agg(
        n.cast("int").alias("year_count"),
        try_divide(n * sum_xy - sum_x * sum_y, determinant).alias("slope"),
        try_divide(sum_y * sum_xx - sum_x * sum_xy, determinant).alias(
            f"forecast_{target_year}"
        ),
    )
    return forecasts_df.filter(col("year_count") >= MIN_YEARS)
