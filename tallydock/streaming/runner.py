"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallydock.scratch import scratch_scope
from tallydock.session import (
    TUNING_CONF,
    limit_listing_parallelism,
    overridden,
    preferring,
)
from tallydock.sinks.store import Store, Transaction

MAX_BYTES_PER_BATCH = 1024**4
COMPACT_AFTER_BATCHES = 16

# These streams never expire a key, so their state belongs on disk and not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stateful streams disable AQE for their own plan, but per-batch joins need it to handle skew.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], object],
    *,
    stateful: bool = False,
    commit: Callable[[Callable[[Transaction], None]], None] | None = None,
) -> None:
    """Process all available data with ``apply_batch``, one transaction per micro-batch, then stop.

    Spark replays a micro-batch if the query stopped before recording it in ``checkpoint``. To keep
    writes idempotent, the batch number is committed with the rows, and committed batches are
    skipped. A ``stateful`` stream is an aggregation whose batches contain the updated groups.
    ``commit``, if given, is called instead of :meth:`Store.commit`.
    """
    spark = stream.sparkSession

    def apply_idempotently(
        batch_df: DataFrame, batch_id: int, transaction: Transaction
    ) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        counter_name = f"batches done by stream {query_id}"
        if batch_id >= (transaction.counter(counter_name) or 0):
            with overridden(batch_df.sparkSession, _AQE_CONF):
                apply_batch(transaction, batch_df)
            transaction.set_counter(counter_name, batch_id + 1)
        elif stateful:
            # Force evaluation, because the state store is only updated if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            (commit or store.commit)(partial(apply_idempotently, batch_df, batch_id))

    conf = TUNING_CONF | (_ROCKSDB_STATE_CONF if stateful else {})
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(availableNow=True)
    with preferring(spark, conf), limit_listing_parallelism(spark):
        query = writer.start(outputMode="update", checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_changes(
    transaction: Transaction,
    table: str,
    changes: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> None:
    """Upsert into a merge-on-read table whose readers apply ``deduplicate`` to get one row per key.

    Most micro-batches only append, so their cost depends on batch size rather than table size.
    Every ``compact_after`` batches, the table is deduplicated and rewritten to keep reads cheap.
    """
    counter_name = f"unresolved batches in {table}"
    uncompacted_batches = transaction.counter(counter_name) or 0
    if uncompacted_batches >= compact_after:
        changes = deduplicate(transaction.read(table).unionByName(changes))
        uncompacted_batches = 0
        transaction.delete(table)
    transaction.append(table, changes)
    transaction.set_counter(counter_name, uncompacted_batches + 1)
