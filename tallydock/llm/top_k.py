"""Exact top-k maximum inner product search (MIPS).

Vectors are scanned by descending norm, so a query terminates once the product of the two norms
falls below its k-th best score. Until then, scores are accumulated one subvector at a time in the
SVD basis, where the leading subvectors contribute most. A pair is pruned as soon as its partial sum
plus the Cauchy-Schwarz bound on the remainder is below the threshold. This follows Li et al.,
"FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).

On Spark, vector blocks are searched in rounds of geometrically increasing size. The scores found so
far determine which blocks a query is joined to in the next round, and prune within those blocks.
Thresholds rise as rounds grow, so a round yields few hits per query regardless of its block count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallydock.functions.literals import array_literal
from tallydock.llm.joins import spread, materialize, materialize_with_metrics
from tallydock.llm.workers import map_batches
from tallydock.operators.numbering import with_surrogate_key

HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

_NO_SCORE, _NO_ID = -(2**63) + 1, 2**63 - 1
_VECTOR_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192
_NUM_SUBVECTORS = 8
_MAX_SPARSE_DENSITY = 0.02
_NUM_TRIAL_QUERIES = 16
_ROUNDING_TOLERANCE = 1e-9
_ROUND_GROWTH_FACTOR = 8
_QUERY_BLOCKS_PER_SALT = 32
_KEYS_PER_CORE = 3
_LENGTH_PROFILE = 1024
_GRAM_TASKS = 4


def quantize_embedding(embedding: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    all_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    block_size: int = 8192,
    query_block_size: int = 512,
) -> DataFrame:
    """Return the top ``k`` ``vec_id`` per ``query_id``, with 1-based ``rank`` and exact ``score``.

    Both inputs need an integer array column ``vector``; shorter vectors are zero-padded. Ties go
    to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
    With ``exclude_own``, the vector with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored, and an empty input gives an empty result. The
    search fails rather than rank by a score that overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, query_metrics = _materialize_with_norms(queries, "query_id")
    vectors, vector_metrics = _materialize_with_norms(vectors, "vec_id")
    width = max(query_metrics["width"], vector_metrics["width"], 1)
    search = partial(_search_tiles, _compute_rotation(vectors, width), k, exclude_own)
    blocks = _build_blocks_by_norm(vectors, block_size)
    block_count = -(-vector_metrics["rows"] // block_size)
    query_block_count = query_metrics["rows"] // query_block_size + 1
    candidate_block_count = _count_candidate_blocks(blocks, block_count)
    top_k = _best(vectors.sparkSession.createDataFrame([], HIT_SCHEMA).limit(0), k)
    for start, stop in _plan_search_rounds(block_count):
        round_queries = _with_score_thresholds(queries, top_k, k).withColumn(
            "reach", least(candidate_block_count, lit(stop))
        )
        query_blocks, round_metrics = materialize_with_metrics(
            _build_query_blocks(
                round_queries.filter(col("reach") > start), query_block_count
            ),
            reach=F.max(array_max("queries.reach")),
        )
        if not round_metrics["rows"]:
            break
        tiles = _build_tiles(
            query_blocks,
            round_metrics["rows"],
            blocks,
            range(start, round_metrics["reach"]),
        )
        top_k = materialize(
            _best(top_k.drop("rank").union(map_batches(tiles, search, HIT_SCHEMA)), k)
        )
    return top_k


def _materialize_with_norms(rows: DataFrame, id_column: str) -> tuple[DataFrame, dict]:
    """Materialize the ``id``, ``vector`` and ``length`` (L2 norm) of valid, deduplicated rows."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows = rows.select(col(id_column).cast("long"), col("vector").cast("array<bigint>"))
    return materialize_with_metrics(
        rows.toDF("id", "vector")
        .filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm)),
        width=F.max(size("vector")),
    )


def _compute_rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the right singular vectors from the Gram matrix, using a two-stage aggregation."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        matrices = (
            _to_matrix(batch["vector"], width).astype(float) for batch in batches
        )
        yield [
            [
                sum(
                    (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
                ).tobytes()
            ]
        ]

    def sum_partial_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        grams = (
            np.frombuffer(gram.as_py()) for batch in batches for gram in batch["gram"]
        )
        yield [[sum(grams, np.zeros(width * width)).tobytes()]]

    partial_grams = map_batches(
        vectors.select("vector"), compute_partial_gram, "gram binary"
    )
    partial_sums = map_batches(
        partial_grams.repartition(_GRAM_TASKS), sum_partial_grams, "gram binary"
    ).collect()
    total = sum(
        (np.frombuffer(row.gram) for row in partial_sums), np.zeros(width * width)
    )
    return np.linalg.svd(total.reshape(width, width))[0]


def _build_blocks_by_norm(vectors: DataFrame, block_size: int) -> DataFrame:
    with_sort_key = vectors.withColumn("shortness", -col("length"))
    numbered = with_surrogate_key(with_sort_key, "place", ["shortness", "id"], start=0)
    return materialize(
        numbered.groupBy(floor(col("place") / block_size).alias("block")).agg(
            F.max("length").alias("longest"),
            sort_array(collect_list(struct("place", "id", "vector"))).alias("vectors"),
        )
    )


def _count_candidate_blocks(blocks: DataFrame, block_count: int) -> Column:
    """Bound the number of blocks a query must search, using a capped sample of block norms."""
    stride = block_count // _LENGTH_PROFILE + 1
    sample = blocks.filter(col("block") % stride == 0).select("longest").collect()
    max_norms = array_literal(
        [row.longest * (1 + _ROUNDING_TOLERANCE) for row in sample], "double"
    )
    candidate_norms = F.filter(
        max_norms, lambda norm: norm * col("length") >= col("floor")
    )
    return least(size(candidate_norms) * stride, lit(block_count))


def _plan_search_rounds(block_count: int) -> list[tuple[int, int]]:
    """Return the half-open ``(start, stop)`` block range of each search round."""
    boundaries = [0]
    while boundaries[-1] < block_count:
        boundaries.append(
            min(max(boundaries[-1] * _ROUND_GROWTH_FACTOR, 1), block_count)
        )
    return list(pairwise(boundaries))


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add the score (``floor``) and vector id (``floor_id``) of each query's k-th best hit."""
    kth_hits = top_k.filter(col("rank") == k).select("query_id", "score", "vec_id")
    with_thresholds = queries.join(
        kth_hits.toDF("id", "floor", "floor_id"), "id", "left"
    )
    return with_thresholds.fillna({"floor": _NO_SCORE, "floor_id": _NO_ID})


def _build_query_blocks(queries: DataFrame, block_count: int) -> DataFrame:
    query_block = pmod(xxhash64("id"), lit(block_count)).alias("query_block")
    query_list = collect_list(struct(*queries.columns)).alias("queries")
    return queries.groupBy(query_block).agg(query_list)


def _build_tiles(
    query_blocks: DataFrame,
    query_block_count: int,
    blocks: DataFrame,
    block_range: range,
) -> DataFrame:
    """Join each vector block in ``block_range`` to the queries that need to search it.

    The join key is salted with ``lane``, and each block is replicated once per salt. There are
    enough salts to bound the work per key and to keep all cores busy in a round with few blocks.
    """
    target_key_count = (
        _KEYS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    )
    target_salt_count = (
        max(
            query_block_count // _QUERY_BLOCKS_PER_SALT,
            target_key_count // len(block_range),
        )
        + 1
    )
    salt_count = lit(min(target_salt_count, query_block_count)).cast("long")
    block = col("block")
    candidate_blocks = sequence(
        lit(block_range.start).cast("long"), array_max("queries.reach") - 1
    )
    salted_queries = (
        query_blocks.withColumn("lane", pmod("query_block", salt_count))
        .withColumn("block", explode(candidate_blocks))
        .withColumn(
            "queries", F.filter("queries", lambda query: query["reach"] > block)
        )
    )
    replicated_blocks = blocks.filter(
        block.between(block_range[0], block_range[-1])
    ).withColumn("lane", explode(sequence(lit(0).cast("long"), salt_count - 1)))
    join_keys = ["block", "lane"]
    return spread(salted_queries, *join_keys).join(
        spread(replicated_blocks, *join_keys), join_keys
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


@dataclass(frozen=True)
class _RotatedVectors:
    """Original and rotated vectors. ``rests[:, i]`` is the norm of subvectors ``i`` onward."""

    ids: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray, rotation: np.ndarray) -> _RotatedVectors:
        exact = _to_matrix(rows.field("vector"), len(rotation))
        rotated = exact @ rotation
        residual_norms = [
            np.linalg.norm(rotated[:, start:], axis=1)
            for start in _subvector_boundaries(rotated)
        ]
        return cls(
            rows.field("id").to_numpy(), exact, rotated, np.column_stack(residual_norms)
        )

    def __getitem__(self, rows: slice | np.ndarray) -> _RotatedVectors:
        return _RotatedVectors(
            self.ids[rows], self.exact[rows], self.rotated[rows], self.rests[rows]
        )

    def abridged(self, num_subvectors: int) -> np.ndarray:
        """Return the leading subvectors and residual norm, whose inner products bound the scores."""
        stop = _subvector_boundaries(self.rotated)[num_subvectors]
        return np.column_stack([self.rotated[:, :stop], self.rests[:, num_subvectors]])


def _search_tiles(
    rotation: np.ndarray, k: int, exclude_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """For each tile and query, yield the top ``k`` vectors that beat the query's threshold."""
    for batch in batches:
        for query_block, vector_block in zip(batch["queries"], batch["vectors"]):
            queries = _RotatedVectors.of(query_block.values, rotation)
            vectors = _RotatedVectors.of(vector_block.values, rotation)
            kth_scores = query_block.values.field("floor").to_numpy()[:, None]
            kth_ids = query_block.values.field("floor_id").to_numpy()[:, None]
            scores = np.repeat(kth_scores, k, axis=1)
            ids = np.repeat(kth_ids, k, axis=1)
            for start in range(0, len(vectors.ids), _VECTOR_BATCH_SIZE):
                candidates = vectors[start : start + _VECTOR_BATCH_SIZE]
                upper_bounds = queries.rests[:, 0] * candidates.rests[:, 0].max()
                thresholds = scores[:, -1] - _ROUNDING_TOLERANCE * (
                    upper_bounds + np.abs(scores[:, -1]) + 1
                )
                if not len(active := np.flatnonzero(upper_bounds >= thresholds)):
                    break
                rows, columns = _prune_candidate_pairs(
                    queries[active], candidates, thresholds[active], ids[active, -1]
                )
                rows = active[rows]
                if exclude_own:
                    not_self = queries.ids[rows] != candidates.ids[columns]
                    rows, columns = rows[not_self], columns[not_self]
                for i in range(0, len(rows), _PAIR_BATCH_SIZE):
                    batch_rows = rows[i : i + _PAIR_BATCH_SIZE]
                    batch_columns = columns[i : i + _PAIR_BATCH_SIZE]
                    exact_scores = _compute_exact_scores(
                        queries.exact[batch_rows],
                        candidates.exact[batch_columns],
                        upper_bounds.max(),
                    )
                    _merge_top_k(
                        scores,
                        ids,
                        batch_rows,
                        exact_scores,
                        candidates.ids[batch_columns],
                    )
            is_new_hit = (scores != kth_scores) | (ids != kth_ids)
            yield queries.ids[np.nonzero(is_new_hit)[0]], ids[is_new_hit], scores[
                is_new_hit
            ]


def _prune_candidate_pairs(
    queries: _RotatedVectors,
    vectors: _RotatedVectors,
    thresholds: np.ndarray,
    kth_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound meets the threshold, adding subvectors until few remain.

    Each subvector count is first tried on a few queries, to avoid a full pass that prunes little.
    """
    sample = slice(_NUM_TRIAL_QUERIES)
    max_subvectors = vectors.rests.shape[1] - 1
    for num_subvectors in range(1, max_subvectors + 1):
        truncated_vectors = vectors.abridged(num_subvectors).T
        sample_mask = (
            queries[sample].abridged(num_subvectors) @ truncated_vectors
            >= thresholds[sample, None]
        )
        if num_subvectors == max_subvectors or _is_sparse(sample_mask):
            upper_bounds = queries.abridged(num_subvectors) @ truncated_vectors
            if _is_sparse(candidate_mask := upper_bounds >= thresholds[:, None]):
                break
    rows, columns = np.divmod(np.flatnonzero(candidate_mask), len(vectors.ids))
    # Scores are integers, so a vector that would lose the tie-break must score at least 1 higher.
    meets_threshold = upper_bounds[rows, columns] >= thresholds[rows] + (
        vectors.ids[columns] > kth_ids[rows]
    )
    return rows[meets_threshold], columns[meets_threshold]


def _is_sparse(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) <= _MAX_SPARSE_DENSITY * mask.size


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, upper_bound: float
) -> np.ndarray:
    limit = 2**63 * (1 - _ROUNDING_TOLERANCE)
    if (
        upper_bound > limit
        and np.abs(np.einsum("ij,ij->i", queries, vectors, dtype=float)).max() > limit
    ):
        raise OverflowError(
            "a score does not fit 64 bits; quantize with a smaller scale"
        )
    return np.einsum("ij,ij->i", queries, vectors)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new hits into the top-k ``scores`` and ``ids`` in place, keeping each row sorted."""
    k = scores.shape[1]
    affected_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(affected_rows, k), rows])
    all_scores = np.concatenate([scores[affected_rows].ravel(), new_scores])
    all_ids = np.concatenate([ids[affected_rows].ravel(), new_ids])
    order = np.lexsort((all_ids, -all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    scores[affected_rows], ids[affected_rows] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )


def _subvector_boundaries(rotated: np.ndarray) -> list[int]:
    return sorted(
        {rotated.shape[1] * i // _NUM_SUBVECTORS for i in range(_NUM_SUBVECTORS + 1)}
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
