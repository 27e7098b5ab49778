"""Backfill batches of restored rows that already have primary keys and load times."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallydock.loads.raw import announce_own_keys
from tallydock.operators.admission import find_failed_batches
from tallydock.operators.shaping import project
from tallydock.schemas import RAW, RECORD_ID
from tallydock.scratch import materialize_lookup
from tallydock.sinks.store import Store

log = logging.getLogger(__name__)


def load_batches(incoming_df: DataFrame, store: Store, table: str) -> DataFrame:
    """Append batches to a raw table, rejecting an entire batch if it violates the primary key.

    ``incoming_df`` contains ``batch_id`` and the raw columns. The result is equivalent to inserting
    the batches sequentially in ascending ``batch_id`` order. Returns the ``batch_id`` and ``cause``
    of each failed batch.
    """
    store.create(table, RAW)
    with store.transaction() as transaction:
        failed_df = materialize_lookup(
            find_failed_batches(incoming_df, transaction.read(table), RECORD_ID)
        )
        if transaction.append(
            table, project(incoming_df.join(failed_df, "batch_id", "left_anti"), RAW)
        ):
            announce_own_keys(transaction, table)
    if counts_by_cause := dict(failed_df.groupBy("cause").count().collect()):
        log.error(
            "batches that stored nothing in %s, by cause: %s", table, counts_by_cause
        )
    return failed_df
