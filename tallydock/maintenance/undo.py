"""Roll back loads from the raw table and restore them from its archive.

Rows move between the table and its archive atomically, so each row is always in exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallydock.loads.raw import announce_own_keys
from tallydock.operators.constraints import require_new_keys
from tallydock.schemas import RAW, TableSpec
from tallydock.sinks.store import Period, Store, Transaction

# No primary key, because a later load may reuse the keys freed by a rollback.
_ARCHIVE_SPEC = TableSpec(RAW.columns)


def archive_table_name(table: str) -> str:
    """Return the name of the archive table for rows rolled back from ``table``."""
    return f"{table}_archive"


def undo_loads(store: Store, table: str, period: Period) -> int:
    """Move the rows loaded in ``period`` to the archive, unchanged, and return the row count.

    The ledger is not modified, so a backlog run does not reload their source files.
    """
    store.create(archive_table_name(table), _ARCHIVE_SPEC)
    with store.transaction() as transaction:
        return _move_rows(transaction, table, archive_table_name(table), period)


def restore_loads(store: Store, table: str, period: Period) -> int:
    """Reverse :func:`undo_loads`. Fails without restoring any rows if a key has been reused."""
    with store.transaction() as transaction:
        archived_df = transaction.read(archive_table_name(table)).filter(
            period.covers_row()
        )
        require_new_keys(
            archived_df.withColumn("batch_id", lit(1)), transaction.read(table)
        )
        if moved_count := _move_rows(
            transaction, archive_table_name(table), table, period
        ):
            announce_own_keys(transaction, table)
        return moved_count


def read_with_archive(store: Store, table: str) -> DataFrame:
    """Union the table with its archive, setting ``kept_in`` to ``raw`` or ``archive``."""
    active_df = store.read(table).withColumn("kept_in", lit("raw"))
    return active_df.unionByName(
        store.read(archive_table_name(table)).withColumn("kept_in", lit("archive"))
    )


def _move_rows(
    transaction: Transaction, source_table: str, target_table: str, period: Period
) -> int:
    moved_count = transaction.append(
        target_table, transaction.read(source_table).filter(period.covers_row())
    )
    if moved_count:
        transaction.delete(source_table, period)
    return moved_count
