"""Incremental staging loads that merge incoming data with the table's existing rows."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct

from tallydock.loads.staging import get_accepted_rows
from tallydock.operators.cells import (
    has_complete_cell_key,
    is_withdrawal,
    latest_updates,
)
from tallydock.operators.shaping import project, with_area_year, with_load_time
from tallydock.schemas import (
    AREA_YEAR,
    CELL_KEY,
    DATA_COLUMNS,
    STAGING,
    UPDATES,
    ColumnSpec,
)
from tallydock.scratch import materialize_lookup, scratch_scope
from tallydock.sinks.store import Store
from tallydock.sources.deliveries import CsvSource, as_source

log = logging.getLogger(__name__)


def rejects_table_name(table: str) -> str:
    """Return the name of the rejects table for updates to ``table`` with an incomplete cell key."""
    return f"{table}_set_aside"


def merge_updates(
    updates_df: DataFrame, store: Store, table: str, load_time: datetime | None = None
) -> int:
    """Merge the latest update for each cell into a staging table with one row per cell.

    Withdrawals delete the cell and all other updates are upserted. Updates with an incomplete cell
    key are deduplicated and written to the rejects table. Returns the number of new rejects.
    """
    rejects_table = rejects_table_name(table)
    store.create(table, STAGING)
    store.create(rejects_table, UPDATES)
    with scratch_scope(), store.transaction() as transaction:
        latest_df = materialize_lookup(latest_updates(updates_df))
        upserts_df = with_area_year(
            with_load_time(latest_df.filter(~is_withdrawal()), load_time)
        )
        transaction.delete_matching(table, latest_df.select(*CELL_KEY))
        transaction.append(table, project(upserts_df, STAGING))

        rejects_df = project(
            updates_df.filter(~has_complete_cell_key()), UPDATES
        ).distinct()
        new_rejects_df = rejects_df.join(
            transaction.read(rejects_table), "update_id", "left_anti"
        )
        rejected_count = transaction.append(rejects_table, new_rejects_df)
    if rejected_count:
        log.warning(
            "%d corrections name no whole cell; see %s", rejected_count, rejects_table
        )
    return rejected_count


def append_new_rows(
    source: CsvSource | str, store: Store, table: str, load_time: datetime | None = None
) -> int:
    """Append rows not already in the staging table, deduplicating on the five data columns.

    The load is idempotent: resent files and reruns add nothing. Returns the number of rows added.
    """
    store.create(table, STAGING)
    with scratch_scope(), store.transaction() as transaction:
        incoming_df = get_accepted_rows(
            as_source(store.spark, source).read_permissive()
        )
        existing_df = transaction.read(table).select(
            *DATA_COLUMNS, lit(True).alias("is_stored")
        )
        # A single aggregation over the union both deduplicates and acts as a null-safe anti join.
        new_df = (
            incoming_df.select(*DATA_COLUMNS, AREA_YEAR, lit(False).alias("is_stored"))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*DATA_COLUMNS)
            .agg(
                F.min(AREA_YEAR).alias(AREA_YEAR),
                bool_or("is_stored").alias("is_stored"),
            )
            .filter(~col("is_stored"))
        )
        return transaction.append(
            table, project(with_load_time(new_df, load_time), STAGING)
        )


def replace_area_years(
    source: CsvSource,
    listing_df: DataFrame,
    store: Store,
    table: str,
    load_time: datetime | None = None,
) -> None:
    """Load the listed files, keeping only the latest file's rows for each area-year key.

    Files are ordered by ``arrived_at``, then ``file_id``, from ``listing_df``. Both are stored with
    the staging columns, so an older file loaded in a later run never overwrites newer data, and a
    file that is already loaded is skipped. Rows with a null key are appended and never replaced.
    """
    lineage_specs = (
        ColumnSpec("file_id", source.id_type),
        ColumnSpec("arrived_at", "timestamp_ntz"),
    )
    spec = STAGING.plus(*lineage_specs)
    store.create(table, spec)
    with scratch_scope(), store.transaction() as transaction:
        existing_df = transaction.read(table)
        lineage_cols = [column.name for column in lineage_specs]
        new_files_df = materialize_lookup(
            listing_df.select(lineage_cols).subtract(
                existing_df.select(lineage_cols).distinct()
            )
        )
        incoming_df = get_accepted_rows(
            source.only(new_files_df).read_permissive(), load_time
        )
        latest_files_df = materialize_lookup(
            _get_latest_file_per_key(incoming_df, new_files_df, existing_df)
        )
        inserts_df = (
            incoming_df.join(latest_files_df, AREA_YEAR, "left")
            .filter(isnull(AREA_YEAR) | (col("file_id") == col("winner")))
            .join(new_files_df, "file_id")
        )
        transaction.delete_matching(table, latest_files_df.select(AREA_YEAR))
        transaction.append(table, project(inserts_df, spec))


def _get_latest_file_per_key(
    incoming_df: DataFrame, new_files_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the area-year keys whose latest file is new, with that file's ID as ``winner``."""
    incoming_keys_df = incoming_df.select(AREA_YEAR, "file_id").join(
        new_files_df, "file_id"
    )
    candidates_df = incoming_keys_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.select(*incoming_keys_df.columns, lit(False).alias("is_new"))
    )
    return (
        candidates_df.filter(isnotnull(AREA_YEAR))
        .distinct()
        .groupBy(AREA_YEAR)
        .agg(F.max(struct("arrived_at", "file_id", "is_new")).alias("last"))
        .filter("last.is_new")
        .select(AREA_YEAR, col("last.file_id").alias("winner"))
    )
