"""Incremental CSV ingestion. Files must land atomically, and each path is processed once.

``checkpoint`` is a directory on shared storage where a job records its progress between runs.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tallydock.functions.values import resolve_load_time
from tallydock.loads.raw import RawLoader, ledger_of, report_failures, with_unread_files
from tallydock.loads.staging import get_accepted_rows, append_accepted_rows
from tallydock.operators.validation import check_files
from tallydock.reports.totals import sum_counts
from tallydock.schemas import AREA_YEAR, RAW, STAGING, UNITS, TableSpec
from tallydock.scratch import materialize_measured, scratch_scope
from tallydock.sinks.store import Store, Transaction
from tallydock.sources.deliveries import LandingFolder
from tallydock.streaming.runner import (
    MAX_BYTES_PER_BATCH,
    upsert_changes,
    run_available_now,
)

_TOTAL_COLUMNS = ("geographic_total", "economic_total")
_LOAD_TOTALS_SPEC = TableSpec.of(
    area_year_combined="string",
    row_count="bigint",
    **dict.fromkeys(_TOTAL_COLUMNS, "bigint"),
)


def load_new_files(
    landing: LandingFolder,
    store: Store,
    table: str,
    checkpoint: str,
    load_time: datetime | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Run the staging load on files that previous runs have not processed."""
    load_time = resolve_load_time(load_time)
    store.create(table, STAGING)
    landing.warn_of_hidden_files()
    run_available_now(
        landing.stream_permissive(max_bytes_per_batch),
        checkpoint,
        store,
        lambda transaction, batch_df: append_accepted_rows(
            transaction.append, table, batch_df, load_time
        ),
    )


def load_new_files_raw(
    landing: LandingFolder,
    store: Store,
    table: str,
    checkpoint: str,
    load_time: datetime | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Run the raw load on files that previous runs have not processed.

    Rows also include ``file_id`` and ``record_no``. A failed file is logged and recorded in the
    ledger with its cause, without stopping the stream. Empty and hidden files, which Spark excludes
    from every batch, are recorded at the end of the run.
    """
    spec = RAW.traced(landing.id_type)
    loader = RawLoader(store, table, spec, UNITS, resolve_load_time(load_time))
    loader.create_tables(landing.id_type)

    def load_batch(transaction: Transaction, blocks: DataFrame) -> None:
        report_failures(
            loader.store_files(check_files(blocks, UNITS), ["file_id"], transaction)
        )

    # List files before streaming, so that one arriving mid-run is not mistaken for an empty file.
    available_df = _list_available_files(landing)
    stream = landing.stream_blocks(max_bytes_per_batch)
    run_available_now(stream, checkpoint, store, load_batch, commit=loader.commit)
    with scratch_scope():
        unrecorded_df = available_df.join(
            store.read(ledger_of(table)), "file_id", "left_anti"
        )
        unread_df, metrics = materialize_measured(unrecorded_df, files=count("*"))
        if metrics["files"]:
            empty_df = check_files(
                store.spark.createDataFrame([], stream.schema), UNITS
            )
            record_unread = partial(
                loader.store_files, with_unread_files(empty_df, unread_df), ["file_id"]
            )
            report_failures(loader.commit(record_unread))


def keep_load_totals(
    landing: LandingFolder,
    store: Store,
    table: str,
    checkpoint: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Update the control totals per area-year key with new rows that the staging load accepts.

    Data can arrive for any year, so there is no watermark. Read it with :func:`read_load_totals`.
    """
    store.create(table, _LOAD_TOTALS_SPEC)
    landing.warn_of_hidden_files()
    accepted_df = get_accepted_rows(landing.stream_permissive(max_bytes_per_batch))
    run_available_now(
        accepted_df.groupBy(AREA_YEAR).agg(
            count("*").alias("row_count"), *sum_counts()
        ),
        checkpoint,
        store,
        lambda transaction, totals: upsert_changes(
            transaction, table, totals, _get_latest_totals
        ),
        stateful=True,
    )


def read_load_totals(store: Store, table: str) -> DataFrame:
    """Return ``row_count`` and both count totals per area-year key. Null keys form one group."""
    return _get_latest_totals(store.read(table))


def _list_available_files(landing: LandingFolder) -> DataFrame:
    """List landing files, tolerating a missing path: a stream's glob may match nothing yet."""
    try:
        return landing.offered_files()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return landing.spark.createDataFrame(
            [], f"file_id {landing.id_type}, is_hidden boolean"
        )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    # A key's row count increases with every update, so it also serves as a version number.
    latest_exprs = [max_by(name, "row_count").alias(name) for name in _TOTAL_COLUMNS]
    return totals.groupBy(AREA_YEAR).agg(
        F.max("row_count").alias("row_count"), *latest_exprs
    )
