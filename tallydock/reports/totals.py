"""Aggregations over current cells, so that duplicate or revised rows are counted only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, struct, when

from tallydock.functions.keys import area_year_key
from tallydock.operators.cells import get_current_cells
from tallydock.operators.graphs import find_ancestors
from tallydock.schemas import AREA_YEAR

_MEASURES = ("cell_count", "geographic_total", "economic_total")


def sum_counts() -> list[Column]:
    """Return 64-bit sum expressions for the two count columns."""
    return [
        F.sum("geographic_count").alias("geographic_total"),
        F.sum("economic_count").alias("economic_total"),
    ]


def aggregate_by_area_year(raw_df: DataFrame) -> DataFrame:
    """Compute the totals and the ``top_industry`` by economic count for each area-year key."""
    economic_count = col("economic_count").cast("long")
    top_industry = F.min(
        when(economic_count.isNotNull(), struct(-economic_count, "anzsic_code"))
    )["anzsic_code"]
    totals_df = (
        get_current_cells(raw_df)
        .groupBy("area_code", "observation_year")
        .agg(
            count("*").alias("industry_count"),
            *sum_counts(),
            top_industry.alias("top_industry"),
        )
    )
    return totals_df.select(area_year_key().alias(AREA_YEAR), "*")


def aggregate_by_region_year(raw_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compute yearly totals per ``grain``: ``region_industry``, ``region``, ``industry``, ``all``.

    Areas that are unlisted or have no region are grouped under a null region, so every grain sums
    to the same total.
    """
    year = "observation_year"
    region = "region_code"
    industry = "anzsic_code"
    cells_df = get_current_cells(raw_df).join(areas_df, "area_code", "left")
    base_totals_df = _aggregate_cells(cells_df, year, region, industry)
    by_region = grouping(region) == 0
    by_industry = grouping(industry) == 0
    grain = (
        when(by_region & by_industry, "region_industry")
        .when(by_region, "region")
        .when(by_industry, "industry")
        .otherwise("all")
    )
    grouping_sets = [[year, region, industry], [year, region], [year, industry], [year]]
    return (
        base_totals_df.groupingSets(grouping_sets, year, region, industry)
        .agg(grain.alias("grain"), *_sum_measures())
        .select(year, "grain", region, industry, *_MEASURES)
    )


def roll_up_industry_tree(raw_df: DataFrame, industries_df: DataFrame) -> DataFrame:
    """Compute yearly totals for each listed industry, including its descendants at any depth."""
    direct_totals_df = _aggregate_cells(
        get_current_cells(raw_df), "anzsic_code", "observation_year"
    )
    ancestors_df = find_ancestors(
        industries_df.select("anzsic_code", "parent_code").toDF("node", "parent")
    )
    return (
        direct_totals_df.join(ancestors_df, col("anzsic_code") == col("node"))
        .groupBy(col("ancestor").alias("anzsic_code"), "observation_year")
        .agg(*_sum_measures())
    )


def _aggregate_cells(cells_df: DataFrame, *keys: str) -> DataFrame:
    return cells_df.groupBy(*keys).agg(count("*").alias("cell_count"), *sum_counts())


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]
