"""Plans that fit the models to ``raw_units``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.models import clustering, forecast, imputation, suspect_loads
from tallydock.plans.rules_sql import CURRENT_CELLS_CTE
from tallydock.sources.tables import read_table


def forecast_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each industry and area and forecast next year's unit count."""
    return forecast.forecast_unit_counts(read_table(spark, data_dir, "raw_units"))


FORECAST_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT anzsic_code, area_code, count(*)::INT AS year_count,
       regr_slope(geographic_count, observation_year) AS slope,
       regr_intercept(geographic_count, observation_year - 2025) AS forecast_2025
FROM cells WHERE observation_year BETWEEN 2000 AND 2024 AND geographic_count >= 0
GROUP BY ALL HAVING year_count >= 3
"""


def impute_economic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing economic counts and predict the latest year's counts for validation."""
    return imputation.impute_economic_count(
        read_table(spark, data_dir, "raw_units")
    ).estimates


def cluster_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into six clusters by industry mix."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("raw_units", "areas", "industries")
    ]
    return clustering.cluster_areas(*inputs)


def suspect_load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank past loads by anomaly score to detect possible silent data corruption."""
    return suspect_loads.score_load_anomalies(read_table(spark, data_dir, "raw_units"))
