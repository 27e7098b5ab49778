"""Strict loads that store a file's valid records and quarantine the invalid ones.

The quarantine table has one row per line of an invalid record, so it supports records of any size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, make_valid_utf8, when

from tallydock.operators.validation import CheckedFiles, check_files, check_records
from tallydock.schemas import COUNT_COLUMNS, UNITS, ColumnSpec, TableSpec
from tallydock.scratch import materialize_lookup, materialize, scratch_scope
from tallydock.sinks.store import Store, Transaction
from tallydock.sources.deliveries import CsvSource, as_source
from tallydock.sources.record_texts import build_full_texts
from tallydock.sources.records import RECORD_KEY

# Placeholders that publishers use for counts suppressed for confidentiality.
SUPPRESSION_MARKS = ("..", "S")
MAX_BAD_PERCENT = 1

_QUARANTINE_SPEC = TableSpec.of(
    reason="string", line_no="bigint", continues="boolean"
).plus(ColumnSpec("text", "string", is_long_text=True))
# Reparsing the count columns cannot fix these errors.
_UNRECOVERABLE_REASONS = ("open_quote", "field_count", "bad_bytes")


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for records rejected from ``table``."""
    return f"{table}_quarantine"


def load_with_quarantine(
    source: CsvSource | str, store: Store, table: str
) -> tuple[int, int]:
    """Load valid records into ``table`` and quarantine the rest.

    Invalid UTF-8 in quarantined lines is replaced with U+FFFD. Returns the loaded and quarantined
    record counts.
    """
    source = as_source(store.spark, source)
    _create_tables(store, table, source.id_type)
    with scratch_scope(), store.transaction() as transaction:
        checked = check_files(source.blocks(), UNITS)
        (quarantined_count,) = checked.files.agg(F.sum("bad_count")).first()
        return (
            _append_valid_records(transaction, table, checked),
            quarantined_count or 0,
        )


def read_quarantine(store: Store, table: str) -> DataFrame:
    """Return one row per quarantined record, with its ``reason`` and full ``record_text``."""
    return build_full_texts(store.read(quarantine_table_name(table)), "reason")


def replay_quarantine(
    store: Store, table: str, null_values: Collection[str] = SUPPRESSION_MARKS
) -> DataFrame:
    """Revalidate quarantined records, treating ``null_values`` in the two count columns as null.

    Records that now pass are moved to ``table`` atomically and returned.
    """
    quarantine_table = quarantine_table_name(table)
    with store.transaction() as transaction:
        retryable_df = transaction.read(quarantine_table).filter(
            ~col("reason").isin(*_UNRECOVERABLE_REASONS)
        )
        null_values_by_column = dict.fromkeys(COUNT_COLUMNS, null_values)
        checked_df = check_records(
            retryable_df.withColumn("is_open", lit(False)), UNITS, null_values_by_column
        )
        recovered_df = materialize(checked_df.filter(isnull("reason")).drop("reason"))
        if transaction.append(table, recovered_df):
            transaction.delete_matching(
                quarantine_table, recovered_df.select(*RECORD_KEY)
            )
    return recovered_df


def load_within_limit(
    source: CsvSource | str,
    store: Store,
    table: str,
    max_bad_percent: float = MAX_BAD_PERCENT,
) -> DataFrame:
    """Load valid records from files whose error rate is at most ``max_bad_percent``.

    Invalid records in those files are quarantined. Files over the threshold are skipped entirely.
    Returns ``record_count``, ``bad_count`` and ``status`` (clean, tolerated or rejected) per file.
    """
    source = as_source(store.spark, source)
    _create_tables(store, table, source.id_type)
    status = (
        when(col("bad_count") == 0, "clean")
        .when(
            col("bad_count") * 100 <= col("record_count") * max_bad_percent, "tolerated"
        )
        .otherwise("rejected")
    )
    with scratch_scope() as keep, store.transaction() as transaction:
        checked = check_files(source.blocks(), UNITS)
        file_status_df = materialize_lookup(
            checked.files.select(
                "file_id", "record_count", "bad_count", status.alias("status")
            )
        )
        _append_valid_records(
            transaction,
            table,
            checked.only(file_status_df.filter("status != 'rejected'")),
        )
        return keep(file_status_df)


def _create_tables(store: Store, table: str, file_id_type: str) -> None:
    store.create(table, UNITS.traced(file_id_type))
    store.create(quarantine_table_name(table), _QUARANTINE_SPEC.traced(file_id_type))


def _append_valid_records(
    transaction: Transaction, table: str, checked: CheckedFiles
) -> int:
    bad_lines_df = checked.bad.withColumn("text", make_valid_utf8("text"))
    transaction.append(quarantine_table_name(table), bad_lines_df)
    return transaction.append(table, checked.good)
