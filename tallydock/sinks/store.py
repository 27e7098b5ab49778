"""Transactional storage interface for the tables that jobs read and write.

Spark's writers commit per task, so a failed write leaves partial output. A store lets Spark
stage data in parallel and then publishes it in one small atomic commit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydock.errors import WriteConflictError
from tallydock.functions.values import timestamp_literal
from tallydock.schemas import LOAD_TIME, TableSpec

T = TypeVar("T")


@dataclass(frozen=True)
class Period:
    """A range of load times from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def at(cls, load_time: datetime) -> Period:
        return cls(load_time, load_time + timedelta(microseconds=1))

    def covers_row(self) -> Column:
        """Return whether a row was loaded in this period. A null load time yields false."""
        load_time = col(LOAD_TIME)
        start = timestamp_literal(self.start)
        end = timestamp_literal(self.end)
        return load_time.isNotNull() & (load_time >= start) & (load_time < end)


class Store(ABC):
    """A collection of named tables backed by a directory or a database."""

    spark: SparkSession

    @abstractmethod
    def create(self, table: str, spec: TableSpec) -> None:
        """Create an empty table if it does not already exist."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return the committed rows of a table."""

    @abstractmethod
    def transaction(self) -> Transaction:
        """Begin an atomic transaction, which may span multiple tables."""

    def commit(self, operation: Callable[[Transaction], T]) -> T:
        """Run ``operation`` in its own transaction."""
        with self.transaction() as transaction:
            return operation(transaction)

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` atomically and return the number of rows written."""
        with self.transaction() as transaction:
            return transaction.append(table, df)

    def insert(self, table: str, df: DataFrame) -> int:
        """Insert ``df`` using the most direct write path. A failure may leave a partial write."""
        return self.append(table, df)

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        with self.transaction() as transaction:
            transaction.delete(table)
            return transaction.append(table, df)


class Transaction(ABC):
    """A context manager that commits on success and rolls back on error.

    The commit raises :class:`WriteConflictError` if another writer changed a table or counter
    that this transaction read, or a table that it deleted from. Appends never conflict.
    """

    def __init__(self, counters: Mapping[str, int]):
        self._counters_at_start = counters
        self._relied_on: set[str] = set()
        self._new_counters: dict[str, int] = {}
        self._changed_tables: set[str] = set()

    def counter(self, name: str) -> int | None:
        """Read a named counter that is committed with the data, such as a stream's progress."""
        self._relied_on.add(name)
        return self._counters_at_start.get(name)

    def set_counter(self, name: str, value: int) -> None:
        self._new_counters[name] = value

    def version(self, table: str) -> int:
        """Return the number of transactions that have modified a table."""
        return self.counter(_version_counter_name(table)) or 0

    def last_used_key(self, table: str, key_column: str) -> int:
        """Return the maximum stored or reserved primary key, or 0 if there is none."""
        max_keys = self.greatest_key(table, key_column), self.counter(
            reserved_key_counter_name(table)
        )
        return max((value for value in max_keys if value is not None), default=0)

    def reserve_keys(self, table: str, key_column: str, count: int) -> int:
        """Reserve the next ``count`` keys for this writer and return the key preceding them."""
        last_used = self.last_used_key(table, key_column)
        self.set_counter(reserved_key_counter_name(table), last_used + count)
        return last_used

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return the rows of a table, excluding this transaction's uncommitted changes."""

    @abstractmethod
    def greatest_key(self, table: str, key_column: str) -> int | None:
        """Return the maximum committed primary key without scanning the table."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> int:
        """Stage ``df`` immediately and return its row count. The rows become visible on commit."""

    def append_groups(self, table: str, df: DataFrame, group_column: str) -> int:
        """Like :meth:`append`, but drop the ``bigint`` column named by ``group_column``.

        The commit raises :class:`GroupsRejectedError` if rows violate the table's own constraints.
        """
        return self.append(table, df.drop(group_column))

    @abstractmethod
    def delete(self, table: str, period: Period | None = None) -> None:
        """Delete the committed rows in ``period``, or all of them if no period is given."""

    @abstractmethod
    def delete_matching(self, table: str, keys_df: DataFrame) -> None:
        """Delete the committed rows that match a row of ``keys_df`` on all of its columns.

        Nulls never match. ``keys_df`` may be read more than once, so it should be materialized.
        """

    @abstractmethod
    def _commit(self) -> None:
        """Publish the staged changes."""

    @abstractmethod
    def _clean_up(self) -> None:
        """Remove any data staged by this transaction that no table references."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None and (self._changed_tables or self._new_counters):
                self._commit()
        finally:
            self._clean_up()

    def _rely_on_table(self, table: str) -> None:
        self._relied_on.add(_version_counter_name(table))

    def _counter_updates(self, current: Mapping[str, int]) -> dict[str, int]:
        """Return the counter updates to apply to ``current``, or raise if the read set changed."""
        for name in sorted(self._relied_on):
            if current.get(name) != self._counters_at_start.get(name):
                raise WriteConflictError(
                    f"another writer changed the {name}; nothing was stored"
                )
        version_counters = map(_version_counter_name, self._changed_tables)
        return {
            name: current.get(name, 0) + 1 for name in version_counters
        } | self._new_counters


def reserved_key_counter_name(table: str) -> str:
    return f"last key reserved in {table}"


def _version_counter_name(table: str) -> str:
    return f"version of {table}"
