"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallydock.llm.components import find_connected_components, contract_to_stars
from tallydock.llm.queries import near_copies
from tallydock.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    make_documents_df,
    expected_components,
    make_edge_case_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(fingerprints: list[tuple], max_distance: int = 2) -> list[tuple]:
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= max_distance
    )
    components = expected_components(dict(fingerprints), edges)
    return [(doc_id, bits, components[doc_id]) for doc_id, bits in fingerprints]


def to_signed_fingerprints(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, bits - (bits >> 63 << 64), *rest) for doc_id, bits, *rest in rows]


def test_edge_case_documents_are_fully_fingerprinted_and_clustered(spark):
    rows = [
        *make_edge_case_rows(),
        (40, LONG_TEXT + " and more"),
        (41, "two words"),
        (42, LONG_TEXT * 2),
    ]
    expected = expected_groups(
        [
            (doc_id, reference_simhash(text))
            for doc_id, text in rows
            if doc_id is not None
        ]
    )
    docs = make_documents_df(rows)
    assert_rows(find_near_duplicates(docs), to_signed_fingerprints(expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in expected if row[0] == row[2]],
    )


@pytest.mark.parametrize(
    ("distance", "max_cell"), [(2, 256), (2, 3), (3, 40), (0, 256)]
)
def test_clustering_is_exact_for_chains_and_oversized_cells(spark, distance, max_cell):
    rng, fingerprints = random.Random(distance), []
    for size in (150, 40, 9, 2, 1):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += cluster
    fingerprints = list(
        zip(rng.sample(range(-999, 999), len(fingerprints)), fingerprints)
    )
    fingerprints_df = make_df(
        "doc_id bigint, fingerprint bigint", to_signed_fingerprints(fingerprints)
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df, max_distance=distance, max_cell=max_cell
    )
    assert_rows(
        clusters_df, to_signed_fingerprints(expected_groups(fingerprints, distance))
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = expected_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    )
    expected_hex = [
        (doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected
    ]
    assert_rows(near_copies(spark, sample_dir), expected_hex)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df([])).count() == 0


def test_local_and_distributed_connected_components_match(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = [
        pair
        for pair in expected_components(range(300), edges).items()
        if pair[0] != pair[1]
    ]
    assert list(zip(*contract_to_stars(*np.array(edges).T))) == expected
    assert_rows(
        find_connected_components(make_df("node bigint, component bigint", edges), 50),
        expected,
    )
