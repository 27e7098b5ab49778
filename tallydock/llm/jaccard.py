"""Cluster the paragraphs in LSH buckets into connected components by exact Jaccard similarity.

A task verifies a *tile*, a bounded list of paragraphs, and emits only a spanning forest for it.
A small bucket is a single tile. Paragraphs in oversized buckets are rebucketed by their rarest
shingles. This prefix filtering loses no similar pair (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008) but separates paragraphs that only share a common passage. A bucket
that is still oversized is split into tiles that each include its leader, and only paragraphs left
outside the leader's component are then compared against the other tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    least,
    lit,
    md5,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from tallydock.llm.components import EDGE_SCHEMA, find_connected_components
from tallydock.llm.joins import (
    GroupStats,
    broadcast_if_small,
    spread,
    materialize,
    materialize_with_metrics,
)
from tallydock.llm.paragraphs import SimilarityConfig
from tallydock.llm.workers import map_batches, split_text_batches

_ROUNDING_TOLERANCE = 1e-9
_TYPICAL_LENGTH = 20_000


def shingle_set(text: str, width: int) -> set[bytes]:
    words = text.encode().lower().split()
    return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))


def find_similar_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Run :func:`find_connected_components` over the similar pairs of forms that share a bucket.

    ``members`` has one row per ``bucket`` and ``form``, with the ``length`` of that form's single
    ``text`` in ``texts``. A tile holds about ``tile_size`` paragraphs, or fewer if they are long.
    """
    weight = least(ceil(col("length") / _TYPICAL_LENGTH), lit(max(tile_size // 4, 1)))
    lsh_buckets = _aggregate_shared_buckets(members, weight)
    with_sizes = lsh_buckets.attach_to(members)
    is_oversized = col("group_size") > tile_size
    small_buckets = _collect_forms(with_sizes.filter(~is_oversized), "bucket").select(
        "forms"
    )
    if lsh_buckets.largest <= tile_size:
        return find_connected_components(
            _find_similarity_edges(small_buckets, texts, config)
        )

    by_shingle = _bucket_by_rarest_shingles(
        _filter_texts_by_form(with_sizes.filter(is_oversized), texts), config
    )
    buckets = _aggregate_shared_buckets(
        by_shingle, weight, leader=min_by("form", struct("rarer", "form"))
    )
    tiles = materialize(
        _assign_tiles_with_leaders(buckets.attach_to(by_shingle), tile_size)
    )
    components = find_connected_components(
        _find_similarity_edges(
            small_buckets.union(tiles.select("forms")), texts, config
        )
    )
    if buckets.largest <= tile_size:
        return components

    split_tiles = tiles.filter("tiles > 1")
    unmatched, metrics = materialize_with_metrics(
        _collect_unmatched_members(split_tiles, components, tile_size)
    )
    if not metrics["rows"]:
        return components
    recheck_tiles = split_tiles.join(unmatched, "bucket").select(
        concat("forms", "strays").alias("forms")
    )
    recheck_texts = _filter_texts_by_form(
        split_tiles.select(explode("forms").alias("form")), texts
    )
    return find_connected_components(
        components.union(_find_similarity_edges(recheck_tiles, recheck_texts, config))
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    # Deduplicate tiles: similar paragraphs collide in most bands, producing the same tile in each.
    unique_tiles = tiles.select(
        sort_array(array_distinct("forms")).alias("forms")
    ).distinct()
    tile_texts = (
        unique_tiles.withColumn("tile", unhex(md5(col("forms").cast("string"))))
        .select("tile", explode("forms").alias("form"))
        .join(texts, "form")
        .transform(spread, "tile")
        .groupBy("tile")
        .agg(collect_list(struct("form", "text")).alias("paragraphs"))
    )
    return map_batches(
        tile_texts.select("paragraphs"), partial(_verify_tiles, config), EDGE_SCHEMA
    )


def _filter_texts_by_form(forms: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(forms.select("form").distinct()), "form", "left_semi"
    )


def _assign_tiles_with_leaders(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into tiles of about ``tile_size`` and add the bucket's leader to each."""
    df = members.withColumn("tiles", ceil(col("group_size") / tile_size))
    tiles = _collect_forms(
        df, "bucket", "tiles", "leader", pmod("form", "tiles").alias("tile")
    )
    return tiles.withColumn("forms", array_append("forms", col("leader")))


def _aggregate_shared_buckets(
    members: DataFrame, weight: Column | int = 1, **aggregates: Column
) -> GroupStats:
    """Aggregate buckets with multiple members, using their total ``weight`` as ``group_size``."""
    agg_columns = (expr.alias(name) for name, expr in aggregates.items())
    size = when(count("*") > 1, F.sum(lit(weight))).alias("group_size")
    bucket_stats = members.groupBy("bucket").agg(size, *agg_columns)
    return GroupStats.of(bucket_stats.filter(col("group_size").isNotNull()), ["bucket"])


def _collect_forms(members: DataFrame, *keys: Column | str) -> DataFrame:
    return members.groupBy(*keys).agg(collect_list("form").alias("forms"))


def _bucket_by_rarest_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket each paragraph by every shingle that could be the rarest it shares with a match.

    A pair's overlap is then limited to that shingle and the more frequent ones. This upper bound
    must be enough to reach the threshold when paired with the bucket's smallest paragraph.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            sets = (
                shingle_set(text.as_py(), config.shingle_words)
                for text in batch["text"]
            )
            hashes = [
                [xxh3_64_intdigest(s) >> 1 for s in shingles] for shingles in sets
            ]
            yield batch["form"], pc.utf8_length(batch["text"]), hashes

    schema = "form bigint, length int, shingles array<bigint>"
    hashed = materialize(
        map_batches(spread(texts, "form"), hash_shingles, schema)
    ).select(
        "form",
        "length",
        F.size("shingles").alias("size"),
        explode("shingles").alias("bucket"),
    )
    frequency_window = Window.partitionBy("form").orderBy(desc("group_size"), "bucket")
    threshold = config.threshold - _ROUNDING_TOLERANCE
    prefixes = materialize(
        _aggregate_shared_buckets(hashed)
        .attach_to(hashed)
        .withColumn("shareable", row_number().over(frequency_window))
        .filter(col("shareable") >= threshold * col("size"))
        .drop("group_size")
    )
    min_overlap = threshold / (1 + threshold) * (col("size") + col("smallest"))
    return (
        _aggregate_shared_buckets(prefixes, smallest=F.min("size"))
        .attach_to(prefixes)
        .filter(col("shareable") >= min_overlap)
        .select(
            "bucket", "form", "length", (col("size") - col("shareable")).alias("rarer")
        )
    )


def _collect_unmatched_members(
    tiles: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Batch each bucket's members outside its leader's component into bounded ``strays`` arrays."""
    labeled = (
        tiles.select("bucket", "tile", "leader", explode("forms").alias("node"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    leader_component = F.max(when(col("node") == col("leader"), col("component")))
    unmatched = labeled.withColumn(
        "led", leader_component.over(Window.partitionBy("bucket", "tile"))
    )
    unmatched = unmatched.filter("component != led").withColumnRenamed("node", "form")
    running_count = F.sum(F.size("forms")).over(
        Window.partitionBy("bucket").orderBy("tile")
    )
    return (
        _collect_forms(unmatched, "bucket", "tile")
        .withColumn("lot", floor(running_count / tile_size))
        .groupBy("bucket", "lot")
        .agg(flatten(collect_list("forms")).alias("strays"))
    )


def _verify_tiles(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    for batch in batches:
        tiles = (tile.values.to_pylist() for tile in batch["paragraphs"])
        yield zip(
            *(edge for tile in tiles for edge in _find_spanning_edges(tile, config))
        )


def _find_spanning_edges(
    tile: list[dict], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield one edge from each paragraph to every earlier cluster that has a similar member."""
    shingles = {
        row["form"]: shingle_set(row["text"], config.shingle_words) for row in tile
    }

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= config.threshold
        )

    clusters: list[list[int]] = []
    for form in shingles:
        merged, unmatched = [], []
        for cluster in clusters:
            if any(is_similar(form, member) for member in cluster):
                merged += cluster
                yield form, cluster[0]
            else:
                unmatched.append(cluster)
        clusters = [*unmatched, [*merged, form]]
