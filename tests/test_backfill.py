"""Tests for backfill batches with preassigned keys, checked against a sequential reference model."""

from random import Random
from unittest.mock import patch

import pytest
from tallydock.loads import load_batches
from tallydock.operators import admission
from tallydock.operators.admission import find_failed_batches
from tests.building import make_df, table
from tests.comparison import assert_rows


def make_backfill_df(batches):
    rows = [
        (batch_id, key, *[None] * 6)
        for batch_id, keys in batches.items()
        for key in keys
    ]
    return table("backfill_rows", rows)


def expected_failed_batches(batches, existing_keys):
    used_keys = set(existing_keys)
    for batch_id, keys in sorted(batches.items()):
        if None in keys or len(set(keys)) < len(keys) or used_keys & set(keys):
            yield batch_id
        else:
            used_keys.update(keys)


def test_conflict_chains_and_hot_keys_across_tasks_match_reference(many_tasks):
    rng = Random(5)
    chained_batches = {
        batch_id: [batch_id, batch_id + 3] for batch_id in range(0, 120, 3)
    }
    hot_key_batches = {batch_id: [-1, -batch_id - 1] for batch_id in range(1, 120, 3)}
    random_batches = {
        batch_id: rng.choices(range(1000, 1090), k=3) for batch_id in range(2, 120, 3)
    }
    batches = chained_batches | hot_key_batches | random_batches
    existing_df = make_df("record_id bigint", [(1000,)])
    failed_df = find_failed_batches(
        make_backfill_df(batches), existing_df, "record_id", claims_per_task=30
    )
    assert_rows(
        failed_df.select("batch_id"), zip(expected_failed_batches(batches, [1000]))
    )


@pytest.mark.parametrize(("chains", "length", "turns"), [(1, 101, 4), (12, 20, 1)])
def test_conflict_chains_resolve_in_parallel_with_rounds_set_by_longest(
    spark, chains, length, turns
):
    batches = {
        batch_id: [batch_id, batch_id + chains] for batch_id in range(chains * length)
    }
    with patch.object(admission, "_walk", wraps=admission._walk) as spy_walk:
        failed_df = find_failed_batches(
            make_backfill_df(batches), make_df("record_id bigint", []), "record_id", 50
        )
    assert_rows(failed_df.select("batch_id"), zip(expected_failed_batches(batches, [])))
    assert spy_walk.call_count == turns
