"""Tests that the pruned top-k search exactly matches a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallydock.llm import top_k
from tallydock.llm.top_k import quantize_embedding, find_top_inner_products
from tests.building import make_df
from tests.comparison import assert_rows


def table(id_column: str, rows):
    vectors_df = make_df(f"{id_column} bigint, vector array<bigint>", rows)
    return vectors_df.withColumns(
        {column: lit("extra") for column in ("id", "length", "score")}
    )


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries.items():
        candidates = (item for item in vectors.items() if item[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return matches


@pytest.mark.parametrize(("k", "block_size"), [(20, 8192), (20, 700), (5, 3)])
def test_search_is_exact_with_duplicates_ties_and_varied_norms(
    spark, monkeypatch, k, block_size
):
    monkeypatch.setattr(top_k, "_LENGTH_PROFILE", 50)
    rng = np.random.default_rng(k)
    matrix = (rng.normal(size=(1500, 12)) * rng.lognormal(1, 1, (1500, 1))).astype(int)
    matrix[::3], matrix[::50], matrix[:, 0] = matrix[7] * 5, 0, np.abs(matrix[:, 0])
    vectors = dict(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    queries |= {-1: [0] * 12, -2: [-9] + [0] * 11}
    queries_df = table("query_id", queries.items())
    vectors_df = table("vec_id", vectors.items())
    matches_df = find_top_inner_products(
        queries_df,
        vectors_df,
        k,
        exclude_own=True,
        block_size=block_size,
        query_block_size=2,
    )
    assert_rows(matches_df, brute_force_top_k(queries, vectors, k))


def test_ranked_hit_count_scales_with_rounds_not_blocks(spark, monkeypatch):
    hit_counts, original_best = [], top_k._best

    def spy_best(hits, k):
        hit_counts.append(hits.count())
        return original_best(hits, k)

    monkeypatch.setattr(top_k, "_best", spy_best)
    # All vectors have the same norm, so no query can prune any of the 200 blocks.
    vectors = dict(
        enumerate(np.random.default_rng(0).choice([-1, 1], (2000, 64)).tolist())
    )
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2000, 100)}
    queries_df = table("query_id", queries.items())
    vectors_df = table("vec_id", vectors.items())
    matches_df = find_top_inner_products(
        queries_df, vectors_df, 5, exclude_own=True, block_size=10
    )
    assert_rows(matches_df, brute_force_top_k(queries, vectors, 5))
    assert sum(hit_counts) < 30 * 5 * len(queries)


def test_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**30, 5],
        2: [2**30, 6],
        3: [],
        4: [-1, -2, -3],
        5: [7],
        8: [0, 2**50],
    }
    rows = [
        *valid_vectors.items(),
        (5, [7]),
        (5, [6]),
        (6, None),
        (7, [1, None]),
        (None, [9]),
    ]
    matches_df = find_top_inner_products(
        table("query_id", rows), table("vec_id", rows), 9, exclude_own=True
    )
    assert_rows(matches_df, brute_force_top_k(valid_vectors, valid_vectors, 9))
    with pytest.raises(Exception, match="does not fit 64 bits"):
        find_top_inner_products(
            table("query_id", [(1, [2**40])]), table("vec_id", rows), 1
        ).count()


@pytest.mark.parametrize(("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input_returns_no_rows(spark, queries, vectors):
    assert (
        find_top_inner_products(
            table("query_id", queries), table("vec_id", vectors), 3
        ).count()
        == 0
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings = make_df(
        "embedding array<float>", [(vector,) for vector in vectors]
    ).coalesce(1)
    actual = embeddings.select(quantize_embedding(col("embedding"), 64)).collect()
    assert [row[0] for row in actual] == [[32, -1], [], None, None, None, None]


def test_bounds_prune_most_pairs_before_exact_scoring():
    matrix = (
        np.random.default_rng(0).normal(size=(500, 32)) * 0.8 ** np.arange(32) * 99
    ).round()
    rows = pa.array(
        [{"id": n, "vector": row} for n, row in enumerate(matrix.astype(int).tolist())]
    )
    rotated = top_k._RotatedVectors.of(rows, np.linalg.svd(matrix)[2].T)
    scores = matrix @ matrix.T
    thresholds = np.sort(scores)[:, -3] - 0.5
    candidates = set(
        zip(
            *top_k._prune_candidate_pairs(
                rotated, rotated, thresholds, np.full(500, 999)
            )
        )
    )
    assert candidates >= set(zip(*np.nonzero(scores > thresholds[:, None])))
    assert len(candidates) <= 0.02 * scores.size
