"""Cluster areas by industry mix to identify comparable peer groups."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
)

from tallydock.functions.literals import array_literal
from tallydock.operators.cells import get_current_cells
from tallydock.scratch import materialize_measured
from tallydock.session import run_concurrently

NUM_INITIALIZATIONS = 8


def build_area_profiles(
    raw_df: DataFrame, areas_df: DataFrame, industries_df: DataFrame
) -> DataFrame:
    """Return ``geographic_total`` and a ``profile`` vector of division shares per listed area.

    A division is the first character of an industry code, so its cardinality is low.
    """
    divisions_df = industries_df.select(
        "anzsic_code", substring("anzsic_code", 1, 1).alias("division")
    )
    division_codes = divisions_df.agg(sort_array(collect_set("division"))).first()[0]
    unit_counts_df = (
        get_current_cells(raw_df)
        .filter(col("geographic_count") > 0)
        .join(divisions_df, "anzsic_code")
        .groupBy("area_code", "division")
        .agg(F.sum("geographic_count").alias("units"))
        .groupBy("area_code")
        .agg(
            F.sum("units").alias("geographic_total"),
            map_from_entries(collect_list(struct("division", "units"))).alias(
                "by_division"
            ),
        )
    )

    def division_share(division_code: Column) -> Column:
        division_units = coalesce(try_element_at("by_division", division_code), lit(0))
        return division_units / col("geographic_total")

    profile = array_to_vector(
        transform(array_literal(division_codes, "string"), division_share)
    )
    matched_df = unit_counts_df.join(areas_df.select("area_code"), "area_code")
    return matched_df.select("area_code", "geographic_total", profile.alias("profile"))


def cluster_areas(
    raw_df: DataFrame,
    areas_df: DataFrame,
    industries_df: DataFrame,
    k: int = 6,
    n_init: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Return each area's ``geographic_total`` and a ``cluster_id`` in ``[0, k)``."""
    profiles_df = build_area_profiles(raw_df, areas_df, industries_df)
    profiles_df, metrics = materialize_measured(profiles_df, areas=count("*"))
    if metrics["areas"]:
        clustered_df = fit_best_kmeans(profiles_df, k, n_init).transform(profiles_df)
    else:
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    return clustered_df.drop("profile")


def fit_best_kmeans(
    profiles_df: DataFrame, k: int, n_init: int = NUM_INITIALIZATIONS
) -> KMeansModel:
    """Return the lowest-cost of ``n_init`` k-means fits, to guard against poor local optima."""
    kmeans = KMeans(k=k, featuresCol="profile", predictionCol="cluster_id", tol=1e-3)
    fit_tasks = [
        partial(kmeans.fit, profiles_df, {kmeans.seed: seed}) for seed in range(n_init)
    ]
    models = run_concurrently(profiles_df.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)
