"""SimHash near-duplicate detection using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, if two fingerprints differ in ``r`` bits, their distances to any pivot
differ by at most ``r``. Candidate pairs that violate this bound for any pivot are pruned, and the
rest are verified by exact Hamming distance.

Pivot distances also provide the blocking keys for candidate generation. The pivots include zero and
each disjoint pair of adjacent bits. A *contrast* is the distance to a bit-pair pivot minus the
distance to zero, so flipping one bit changes one contrast. If the contrasts are partitioned into
``r + 3`` bands, near duplicates match on at least three, which together identify a shared bucket
(a *cell*).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallydock.functions.literals import array_literal
from tallydock.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_to_stars,
)
from tallydock.llm.corpus import drop_null_ids, select_doc_texts
from tallydock.llm.joins import GroupStats, broadcast_if_small, materialize
from tallydock.llm.workers import (
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    split_text_batches,
)

SEED = 42
MAX_DISTANCE = 4

CELL_PIVOTS = np.array([0b11 << bit for bit in range(0, 64, 2)], np.uint64)
RANDOM_PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 31, np.uint64)
PIVOTS = np.concatenate([np.zeros(1, np.uint64), CELL_PIVOTS, RANDOM_PIVOTS])

_AGREEING_SETS = 3
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MEMBER_BATCH_SIZE = 16_384


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text: the bitwise majority of its word shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each row's full text.

    Text is split on ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield batch["doc_id"], [simhash(text, shingle_words) for text in texts]

    return map_batches(
        select_doc_texts(docs), fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, *, max_distance: int = 2, max_cell: int = 256
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints within ``max_distance`` bits are connected, and no edge is missed. Cells with more
    than ``max_cell`` members are re-bucketed: each member is keyed by every value within half that
    distance. The new cells are bounded in size because each value has a fixed number of neighbors.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = materialize(
        drop_null_ids(fingerprints).select("doc_id", "fingerprint")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("group_size")
        )
    )
    cells = _build_candidate_cells(nodes.drop("group_size"), max_distance, max_cell)
    components = find_connected_components(
        map_batches(
            cells, partial(_find_near_duplicate_edges, max_distance), EDGE_SCHEMA
        )
    )
    duplicate_nodes = nodes.join(components, "node", "left").filter(
        col("component").isNotNull() | (col("group_size") > 1)
    )
    return (
        GroupStats.of(duplicate_nodes, ["fingerprint"])
        .attach_to(fingerprints, "left")
        .withColumn("component_id", coalesce("component", "node", "doc_id"))
        .select("doc_id", "fingerprint", "component_id")
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Null and blank texts have fingerprint zero and are clustered like any other. Duplicate rows are
    preserved. Rows with a null id are dropped, other columns are ignored, and empty input produces
    empty output.
    """
    return cluster_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance=max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows with the lowest id in each :func:`find_near_duplicates` cluster, unchanged."""
    clusters = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    duplicate_ids = broadcast_if_small(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    return drop_null_ids(docs).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_candidate_cells(
    nodes: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Build size-bounded ``members`` lists so that every near-duplicate pair shares at least one."""
    entries = nodes.withColumn(
        "contrasts", _relative_pivot_distances(col("fingerprint"))
    ).select(
        "node",
        "fingerprint",
        explode(_cell_keys(col("contrasts"), max_distance)).alias("cell"),
    )
    cell_sizes = entries.groupBy("cell").agg(count("*").alias("group_size"))
    cell_stats = GroupStats.of(cell_sizes.filter(col("group_size") > 1), ["cell"])
    entries = cell_stats.attach_to(entries)
    cells = _collect_cell_members(entries.filter(col("group_size") <= max_cell))
    if cell_stats.largest <= max_cell:
        return cells
    overflow_nodes = (
        entries.filter(col("group_size") > max_cell)
        .select("node", "fingerprint")
        .distinct()
    )
    flip_masks = array_literal(_generate_bit_masks((max_distance + 1) // 2), "bigint")
    rebucketed = overflow_nodes.withColumn("flip", explode(flip_masks)).withColumn(
        "cell", col("fingerprint").bitwiseXOR(col("flip"))
    )
    return cells.union(_collect_cell_members(rebucketed).filter(F.size("members") > 1))


def _relative_pivot_distances(fingerprint: Column) -> Column:
    pivots = (lit(pivot).cast("long") for pivot in CELL_PIVOTS.view(np.int64).tolist())
    distances = (bit_count(fingerprint.bitwiseXOR(pivot)) for pivot in pivots)
    return array(*(distance - bit_count(fingerprint) for distance in distances))


def _cell_keys(contrasts: Column, max_distance: int) -> Column:
    band_indices = np.array_split(
        np.arange(len(CELL_PIVOTS)), max_distance + _AGREEING_SETS
    )
    bands = [
        F.slice(contrasts, int(indices[0]) + 1, len(indices))
        for indices in band_indices
    ]
    band_combinations = enumerate(combinations(bands, _AGREEING_SETS))
    return array(
        *(xxhash64(lit(i), *selected_bands) for i, selected_bands in band_combinations)
    )


def _generate_bit_masks(max_set_bits: int) -> list[int]:
    bit_combinations = (
        bits
        for size in range(max_set_bits + 1)
        for bits in combinations(range(64), size)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _collect_cell_members(entries: DataFrame) -> DataFrame:
    members = collect_list(struct("node", "fingerprint"))
    return entries.groupBy("cell").agg(members.alias("members")).select("members")


def _find_near_duplicate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Compare each cell's members pairwise and emit only the edges needed for connectivity."""
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(cell_sizes, _MEMBER_BATCH_SIZE):
            members = batch["members"][chunk].flatten()
            nodes = members.field("node").to_numpy()
            fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
            pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(
                np.int8
            )
            cell_end = np.repeat(
                sizes_to_offsets(cell_sizes[chunk])[1:], cell_sizes[chunk]
            )
            left_idx, edges = np.arange(len(nodes)), []
            for offset in range(1, cell_sizes[chunk].max()):
                left_idx = left_idx[left_idx + offset < cell_end[left_idx]]
                lower_bound = np.abs(
                    pivot_distances[left_idx] - pivot_distances[left_idx + offset]
                ).max(axis=1)
                match_idx = left_idx[lower_bound <= max_distance]
                match_idx = match_idx[
                    np.bitwise_count(
                        fingerprints[match_idx] ^ fingerprints[match_idx + offset]
                    )
                    <= max_distance
                ]
                edges.append([nodes[match_idx], nodes[match_idx + offset]])
            yield contract_to_stars(*np.concatenate(edges, axis=1))
