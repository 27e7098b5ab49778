"""Validate batches against a primary key as if they were inserted sequentially.

A batch is rejected if it shares a key with an earlier accepted batch, whose own outcome may depend
on a still earlier one. Aggregations and joins resolve everything except these conflict chains.
Each chain is resolved in order: independent chains in parallel, and long ones over several rounds.

A claim is a ``(batch_id, key)`` pair for a key that a batch would insert.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tallydock.functions.keys import FINGERPRINT_COLUMNS, fingerprint_aggregates
from tallydock.operators.graphs import connected_components
from tallydock.operators.groups import with_group_min
from tallydock.operators.numbering import with_prefix_sum
from tallydock.scratch import (
    materialize_lookup,
    materialize,
    materialize_measured,
    materialize_partitioned,
)

# Processing this many claims takes about as long as launching the jobs for another round.
CLAIMS_PER_TASK = 20_000


def find_failed_batches(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return ``batch_id`` and ``cause`` for batches that fail when inserted in ``batch_id`` order.

    The cause is the first match among ``null_key``, ``repeated_key`` (within the batch),
    ``already_stored`` and ``taken_by_earlier_batch``. A failed batch does not block later ones.
    """
    invalid_df = materialize_lookup(
        _find_invalid_batches(incoming_df, existing_df, key)
    )
    claims = incoming_df.select("batch_id", col(key).alias("key"))
    conflicts_df = _find_conflicting_claims(
        claims.join(invalid_df, "batch_id", "left_anti")
    )
    rejected_df = _resolve_key_conflicts(conflicts_df, claims_per_task)
    return invalid_df.unionByName(
        rejected_df.withColumn("cause", lit("taken_by_earlier_batch"))
    )


def _find_invalid_batches(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the batches that fail regardless of the other incoming batches."""
    claims = incoming_df.groupBy("batch_id", key).agg(count("*").alias("copies"))
    cause = (
        when(bool_or(isnull(key)), "null_key")
        .when(F.max("copies") > 1, "repeated_key")
        .when(bool_or("is_stored"), "already_stored")
    )
    return (
        claims.join(existing_df.select(key, lit(True).alias("is_stored")), key, "left")
        .groupBy("batch_id")
        .agg(cause.alias("cause"))
        .filter(col("cause").isNotNull())
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on keys that appear in more than one batch.

    Keys shared by the same set of batches describe the same conflict, so only one representative
    is kept. Two copies of a large batch therefore reduce to two rows.
    """
    shared_keys_df = (
        claims.groupBy("key")
        .agg(*fingerprint_aggregates(["batch_id"]))
        .filter(col("row_count") > 1)
    )
    representatives_df = shared_keys_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("key").alias("key")
    )
    return claims.join(
        materialize_lookup(representatives_df.select("key")), "key", "left_semi"
    )


def _resolve_key_conflicts(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the batches rejected because of a key conflict with an earlier batch.

    A batch that is the earliest for all its keys is accepted and blocks every conflicting batch.
    """
    claims = materialize(claims)
    is_first = bool_and(col("batch_id") == col("group_least")).alias("is_first")
    accepted_df = (
        _with_min_batch_id(claims).groupBy("batch_id").agg(is_first).filter("is_first")
    )
    accepted_df = materialize_lookup(accepted_df.select("batch_id"))
    remaining_df = claims.join(accepted_df, "batch_id", "left_anti")
    blocked_df, unresolved_df = _split_by_taken_keys(
        remaining_df, taken=claims.join(accepted_df, "batch_id", "left_semi")
    )
    rejected_dfs = _resolve_conflict_chains(
        _find_conflicting_claims(unresolved_df), claims_per_task
    )
    return reduce(DataFrame.union, rejected_dfs, blocked_df)


def _resolve_conflict_chains(
    claims: DataFrame, claims_per_task: int
) -> Iterator[DataFrame]:
    """Yield the rejected batches per round. Each round reads only its own chunk of every chain."""
    claims, metrics = materialize_measured(claims, claims=count("*"))
    if metrics["claims"] <= claims_per_task:
        yield _walk(claims.withColumn("chain", lit(0)))
        return
    claims, metrics = materialize_measured(
        _assign_rounds(claims, claims_per_task), last=F.max("turn")
    )
    read_round = materialize_partitioned(claims, "turn")
    taken = claims.select("key", "last_turn").limit(0)
    for round_index in range(metrics["last"] + 1):
        blocked_df, unblocked_df = _split_by_taken_keys(read_round(round_index), taken)
        rejected_df = materialize(_walk(unblocked_df).union(blocked_df))
        accepted_df = unblocked_df.join(rejected_df, "batch_id", "left_anti").select(
            *taken.columns
        )
        taken = materialize(
            taken.union(accepted_df).filter(col("last_turn") > round_index)
        )
        yield rejected_df


def _assign_rounds(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Add each claim's ``chain``, its round (``turn``) and its key's last round (``last_turn``)."""
    edges_df = _with_min_batch_id(claims).select("batch_id", "group_least")
    chains_df = connected_components(edges_df).toDF("batch_id", "chain")
    batches_df = claims.groupBy("batch_id").count().join(chains_df, "batch_id")
    batches_df, _ = with_prefix_sum(
        batches_df, "before", "count", ["chain", "batch_id"]
    )
    batches_df = with_group_min(
        batches_df, ["chain"], col("before"), spread_by=["batch_id"]
    )
    round_index = floor((col("before") - col("group_least")) / claims_per_task).alias(
        "turn"
    )
    claims = claims.join(
        materialize_lookup(batches_df.select("batch_id", "chain", round_index)),
        "batch_id",
    )
    return with_group_min(claims, ["key"], -col("turn"), spread_by=["batch_id"]).select(
        *claims.columns, (-col("group_least")).alias("last_turn")
    )


def _walk(claims: DataFrame) -> DataFrame:
    """Process the batches of each ``chain`` in order and return the rejected ones."""

    def apply_batch(acc: Column, batch: Column) -> Column:
        rejected_state = acc.withField(
            "losers", array_append(acc["losers"], batch["batch_id"])
        )
        accepted_state = acc.withField("taken", concat(acc["taken"], batch["keys"]))
        return when(
            arrays_overlap(acc["taken"], batch["keys"]), rejected_state
        ).otherwise(accepted_state)

    empty_array = array().cast("array<bigint>")
    sorted_batches = sort_array(collect_list(struct("batch_id", "keys")))
    final_state = aggregate(
        sorted_batches,
        struct(empty_array.alias("taken"), empty_array.alias("losers")),
        apply_batch,
    )
    return (
        claims.groupBy("chain", "batch_id")
        .agg(collect_list(col("key").cast("long")).alias("keys"))
        .groupBy("chain")
        .agg(final_state["losers"].alias("losers"))
        .select(explode("losers").alias("batch_id"))
    )


def _with_min_batch_id(claims: DataFrame) -> DataFrame:
    return with_group_min(claims, ["key"], col("batch_id"), spread_by=["batch_id"])


def _split_by_taken_keys(
    claims: DataFrame, taken: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of batches with a key in ``taken``, and the claims of all other batches."""
    blocked_df = materialize_lookup(
        claims.join(taken, "key", "left_semi").select("batch_id").distinct()
    )
    return blocked_df, claims.join(blocked_df, "batch_id", "left_anti")
