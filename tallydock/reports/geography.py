"""Make areas comparable over time despite boundary and code changes.

Each row of ``changes_df`` is a land transfer from ``old_code`` to ``new_code`` in ``change_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from tallydock.functions.keys import area_year_key
from tallydock.operators.graphs import find_terminal_nodes, connected_components
from tallydock.operators.groups import with_group_min
from tallydock.schemas import AREA_YEAR, RECORD_ID
from tallydock.scratch import materialize_lookup


def get_area_successors(changes_df: DataFrame) -> DataFrame:
    """Map each retired code (``node``) to its latest change's lowest new code (``successor``)."""
    year = col("change_year").cast("long")
    successor = F.min(struct(year.isNull(), -year, "new_code"))["new_code"]
    return (
        changes_df.dropna(subset=["old_code", "new_code"])
        .groupBy(col("old_code").alias("node"))
        .agg(successor.alias("successor"))
        .filter(col("node") != col("successor"))
    )


def recode_areas(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Resolve each raw row's ``current_area``, the ``hops`` to reach it and its new area-year key.

    All three are null if the changes form a cycle. Successor chains are resolved on the codes
    alone, so the raw table is scanned only once, for a lookup join.
    """
    terminal_df = materialize_lookup(
        find_terminal_nodes(get_area_successors(changes_df))
    )
    area = col("area_code")
    is_retired = col("node").isNotNull()
    return (
        raw_df.join(terminal_df, area == col("node"), "left")
        .select(
            RECORD_ID,
            area,
            "observation_year",
            when(is_retired, col("end")).otherwise(area).alias("current_area"),
            when(is_retired, col("hops"))
            .when(area.isNotNull(), 0)
            .cast("int")
            .alias("hops"),
        )
        .withColumn(AREA_YEAR, area_year_key("current_area"))
    )


def group_comparable_areas(areas_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Group all known codes into zones, the connected components of the boundary change graph.

    ``zone_code`` is the lowest code in the zone and ``zone_size`` is its number of codes.
    """
    edges_df = changes_df.select("old_code", "new_code")
    components_df = connected_components(edges_df).toDF("area_code", "zone_code")
    codes_df = areas_df.select("area_code").union(
        edges_df.select(explode(array(*edges_df.columns)))
    )
    zones_df = (
        codes_df.dropna()
        .withColumn("zone_code", col("area_code"))
        .unionByName(components_df)
        .groupBy("area_code")
        .agg(F.min("zone_code").alias("zone_code"))
    )
    zone_sizes_df = with_group_min(
        zones_df, ["zone_code"], col("area_code"), spread_by=["area_code"]
    )
    return zone_sizes_df.select(
        "area_code", "zone_code", col("group_size").alias("zone_size")
    )
