"""Traverse graphs of linked codes to any depth in O(log depth) iterations.

Each iteration is materialized to shared storage. This keeps query plans short and limits
recomputation after an executor loss to part of one iteration. It also makes both sides of each
join plain scans, so adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallydock.functions.keys import FINGERPRINT_COLUMNS, fingerprint_aggregates
from tallydock.operators.groups import with_group_min
from tallydock.scratch import materialize, materialize_measured


def find_terminal_nodes(successors_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the terminal node of its ``successor`` chain by pointer doubling.

    The input has one row per node. The result has ``node``, ``end`` and the number of ``hops``.
    Both ``end`` and ``hops`` are null if the chain enters a cycle.
    """
    paths_df = materialize(
        successors_df.select(
            "node",
            col("successor").alias("end"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("arrived"),
        )
    )
    resolved_count = 0
    while True:
        next_paths_df = paths_df.toDF("end", "far_end", "far_hops", "far_arrived")
        extended_df = (
            paths_df.filter(~col("arrived"))
            .join(next_paths_df, "end", "left")
            .select(
                "node",
                coalesce("far_end", "end").alias("end"),
                (col("hops") + coalesce("far_hops", lit(0))).alias("hops"),
                coalesce("far_arrived", lit(True)).alias("arrived"),
            )
        )
        paths_df, metrics = materialize_measured(
            paths_df.filter("arrived").unionByName(extended_df),
            arrived=count_if("arrived"),
            nodes=count("*"),
        )
        # An acyclic chain has nodes at every distance from its end, so each iteration resolves
        # some of them. No progress means that all remaining paths lead into cycles.
        if metrics["arrived"] in (resolved_count, metrics["nodes"]):
            break
        resolved_count = metrics["arrived"]
    resolved_cols = [
        when(col("arrived"), col(name)).alias(name) for name in ("end", "hops")
    ]
    return paths_df.select("node", *resolved_cols)


def find_ancestors(parents_df: DataFrame) -> DataFrame:
    """Return distinct ``(node, ancestor)`` pairs, including self-pairs. Cycles are supported.

    The input has one row per ``node``. Traversal stops at a ``parent`` that is null or not a node.
    """
    nodes_df = parents_df.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    edges_df = parents_df.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    candidates_df = nodes_df.unionByName(
        edges_df.join(nodes_df, "ancestor", "left_semi")
    )
    search_depth = 1
    while True:
        pairs_df, metrics = materialize_measured(
            candidates_df.groupBy("node", "ancestor").agg(
                F.min("distance").alias("distance")
            ),
            depth=F.max("distance"),
        )
        if metrics["depth"] != search_depth:
            return pairs_df.drop("distance")
        frontier_df = (
            pairs_df.filter(col("distance") == search_depth)
            .drop("distance")
            .toDF("node", "via")
        )
        extended_df = frontier_df.join(
            pairs_df.withColumnRenamed("node", "via"), "via"
        ).select("node", "ancestor", (col("distance") + search_depth).alias("distance"))
        candidates_df = pairs_df.unionByName(extended_df)
        search_depth *= 2


def connected_components(df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``.

    ``df`` is a two-column list of undirected edges. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never increases the number of edges.
    """
    src, dst = (col(name) for name in df.columns)
    edges_df, fingerprint = _materialize_edges(
        df.filter(src != dst).select(greatest(src, dst), least(src, dst))
    )
    while True:
        large_star_df, _ = _materialize_edges(_large_star(edges_df))
        edges_df, new_fingerprint = _materialize_edges(_small_star(large_star_df))
        if new_fingerprint == fingerprint:
            break
        fingerprint = new_fingerprint
    roots_df = edges_df.select("low", "low").toDF("high", "low").distinct()
    return edges_df.unionByName(roots_df).toDF("node", "component")


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, dict]:
    aggregates = dict(zip(FINGERPRINT_COLUMNS, fingerprint_aggregates(["high", "low"])))
    return materialize_measured(edges_df.toDF("high", "low").distinct(), **aggregates)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = edges_df.union(edges_df.select("low", "high")).toDF(
        "node", "neighbour"
    )
    adjacency_df = with_group_min(
        adjacency_df, ["node"], least("node", "neighbour"), spread_by=["neighbour"]
    )
    return adjacency_df.filter(col("neighbour") > col("node")).select(
        "neighbour", "group_least"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    edges_df = with_group_min(edges_df, ["high"], col("low"), spread_by=["low"])
    src = when(col("low") == col("group_least"), col("high")).otherwise(col("low"))
    return edges_df.select(src, "group_least")
