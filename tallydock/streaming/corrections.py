"""Streaming jobs for the corrections feed, whose records can be late, out of order or duplicated.

None of these jobs uses a watermark, because late corrections must never be dropped. Deduplication
uses a streaming aggregation instead of ``dropDuplicates``, so that partial aggregation reduces a
heavily duplicated correction to one row per task before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    floor,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tallydock.operators.cells import (
    has_complete_cell_key,
    is_withdrawal,
    latest_updates,
)
from tallydock.operators.shaping import project, with_area_year
from tallydock.schemas import AREA_YEAR, DATA_COLUMNS, UPDATES, ColumnSpec, TableSpec
from tallydock.scratch import materialize
from tallydock.sinks.store import Store, Transaction
from tallydock.sources.deliveries import stream_reader
from tallydock.streaming.runner import (
    COMPACT_AFTER_BATCHES,
    MAX_BYTES_PER_BATCH,
    upsert_changes,
    run_available_now,
)

LATENESS_THRESHOLD = timedelta(hours=24)

_ISSUED_UPDATES_SPEC = UPDATES.pick(
    ["update_id", *DATA_COLUMNS, "withdrawn", "issued_at"]
)
_HELD_UPDATES_SPEC = _ISSUED_UPDATES_SPEC.plus(ColumnSpec("hold_reason", "string"))
_DAILY_METRICS_SPEC = TableSpec.of(
    issue_day="date",
    deliveries="bigint",
    updates="bigint",
    late_updates="bigint",
    max_delay_seconds="bigint",
)


def stream_updates(
    spark: SparkSession, folder: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read the corrections feed as a stream from the Parquet files in ``folder``.

    The jobs below accept any stream with this schema, so the source can also be a message queue.
    """
    reader = stream_reader(spark, max_bytes_per_batch).schema(UPDATES.ddl)
    return reader.parquet(folder, recursiveFileLookup=True)


def keep_latest_cells(
    updates: DataFrame,
    store: Store,
    table: str,
    checkpoint: str,
    compact_after: int = COMPACT_AFTER_BATCHES,
) -> None:
    """Upsert each cell's latest correction into ``table``. Read it with :func:`read_latest_cells`.

    Withdrawals are retained as tombstones, so that an older correction cannot restore a cell.
    """
    store.create(table, _ISSUED_UPDATES_SPEC)
    run_available_now(
        updates,
        checkpoint,
        store,
        lambda transaction, batch_df: upsert_changes(
            transaction, table, latest_updates(batch_df), latest_updates, compact_after
        ),
    )


def read_latest_cells(store: Store, table: str) -> DataFrame:
    """Return the latest counts of each non-withdrawn cell and the correction that set them."""
    active_df = latest_updates(store.read(table)).filter(~is_withdrawal())
    return with_area_year(active_df).select(
        *DATA_COLUMNS, AREA_YEAR, "update_id", "issued_at"
    )


def held_table_name(table: str) -> str:
    """Return the name of the quarantine table for corrections rejected from ``table``."""
    return f"{table}_held"


def screen_updates(
    updates: DataFrame,
    industries: DataFrame,
    areas: DataFrame,
    store: Store,
    table: str,
    checkpoint: str,
) -> None:
    """Write each correction to ``table`` exactly once, or quarantine it with a ``hold_reason``.

    The reason is the first match among ``incomplete``, ``unknown_industry`` and ``unknown_area``.
    """
    store.create(table, _ISSUED_UPDATES_SPEC)
    store.create(held_table_name(table), _HELD_UPDATES_SPEC)

    def route_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        validated_df = materialize(
            with_hold_reason(batch_df.filter("is_new"), industries, areas)
        )
        is_held = col("hold_reason").isNotNull()
        transaction.append(
            table, project(validated_df.filter(~is_held), _ISSUED_UPDATES_SPEC)
        )
        transaction.append(
            held_table_name(table),
            project(validated_df.filter(is_held), _HELD_UPDATES_SPEC),
        )

    deduped_df = (
        _with_batch_time(updates)
        .groupBy(*_ISSUED_UPDATES_SPEC.names)
        .agg(_is_new_group())
    )
    run_available_now(deduped_df, checkpoint, store, route_batch, stateful=True)


def with_hold_reason(
    updates: DataFrame, industries: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add a ``hold_reason`` column with the first failed check, or null for a valid correction."""
    reason = (
        when(~has_complete_cell_key(), "incomplete")
        .when(isnull("industry_listed"), "unknown_industry")
        .when(isnull("area_listed"), "unknown_area")
    )
    industry_lookup = industries.select(
        "anzsic_code", lit(True).alias("industry_listed")
    )
    area_lookup = areas.select("area_code", lit(True).alias("area_listed"))
    return (
        updates.join(industry_lookup, "anzsic_code", "left")
        .join(area_lookup, "area_code", "left")
        .select(*updates.columns, reason.alias("hold_reason"))
    )


def keep_daily_lateness(
    updates: DataFrame,
    store: Store,
    table: str,
    checkpoint: str,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
) -> None:
    """Maintain one row of lateness metrics per ``issue_day`` in ``table``.

    The metrics are total ``deliveries``, distinct ``updates``, ``late_updates`` (distinct updates
    that took longer than ``lateness_threshold`` to arrive) and ``max_delay_seconds``.
    """
    store.create(table, _DAILY_METRICS_SPEC)
    delay = (col("received_at") - col("issued_at")).cast("decimal(18,6)")
    # State holds one row per correction for deduplication, and one per day for the delivery total.
    aggregated_df = (
        _with_batch_time(updates.filter(isnotnull("issued_at")))
        .withColumn("issue_day", to_date("issued_at"))
        .groupingSets(
            [["issue_day", "update_id"], ["issue_day"]], "issue_day", "update_id"
        )
        .agg(
            count("*").alias("deliveries"), F.max(delay).alias("delay"), _is_new_group()
        )
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        daily_df = _update_daily_metrics(
            transaction.read(table), batch_df, lateness_threshold
        )
        transaction.delete(table)
        transaction.append(table, daily_df)

    run_available_now(aggregated_df, checkpoint, store, merge_batch, stateful=True)


def _update_daily_metrics(
    daily_df: DataFrame, batch_df: DataFrame, lateness_threshold: timedelta
) -> DataFrame:
    """Merge the state rows updated by a micro-batch into the daily metrics."""
    is_first_delivery = col("is_new") & isnotnull("update_id")
    is_late = col("delay") > lateness_threshold.total_seconds()
    batch_metrics_df = batch_df.select(
        "issue_day",
        "deliveries",
        is_first_delivery.cast("long").alias("updates"),
        (is_first_delivery & is_late).cast("long").alias("late_updates"),
        floor("delay").cast("long").alias("max_delay_seconds"),
    )
    return (
        daily_df.unionByName(batch_metrics_df)
        .groupBy("issue_day")
        .agg(
            F.max("deliveries").alias("deliveries"),
            F.sum("updates").alias("updates"),
            F.sum("late_updates").alias("late_updates"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )


def _with_batch_time(updates: DataFrame) -> DataFrame:
    """Add ``batch_time``, which is constant within a micro-batch and unchanged on replay."""
    return updates.withColumn("batch_time", current_timestamp())


def _is_new_group() -> Column:
    """Return an aggregate that flags groups first seen in the current micro-batch."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")
