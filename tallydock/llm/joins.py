"""Materialization of intermediate results, and skew-tolerant joins that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallydock.scratch import materialize_measured
from tallydock.session import preferring

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 32
# Upstream shuffle files are no longer needed once a result is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, where they survive executor loss."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return a ``rows`` count and ``aggregates`` (0 if null)."""
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        result, metrics = materialize_measured(rows, rows=F.count("*"), **aggregates)
    return result, {name: value or 0 for name, value in metrics.items()}


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    result, metrics = materialize_with_metrics(rows, size=_total_bytes(rows))
    return broadcast(result) if can_broadcast(result, metrics["size"]) else result


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, preventing AQE from coalescing small, compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def find_hot_keys(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Find up to :data:`MAX_HOT_KEYS` keys that each cover at least ``1 / MAX_HOT_KEYS`` of rows.

    The keys are estimated from a sample. Use them only to route rows, never to determine results.
    """
    sample = rows.sample(
        min(MAX_HOT_KEYS * _SAMPLES_PER_HOT_KEY / max(row_count, 1), 1.0), seed=0
    )
    key_counts = (
        sample.groupBy(key).count().filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    return materialize(
        key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(key)
    )


def is_hot_key(hot_keys: DataFrame) -> Column:
    """Check whether a row's ``bigint`` key is in the small set from :func:`find_hot_keys`."""
    keys = ", ".join(f"{key}L" for (key,) in hot_keys.dropna().collect())
    return expr(f"`{hot_keys.columns[0]}` IN ({keys})") if keys else lit(False)


@dataclass(frozen=True)
class GroupStats:
    """A materialized table with one narrow row per key, including the key's ``group_size``."""

    table: DataFrame
    keys: list[str]
    count: int
    members: int
    largest: int
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> GroupStats:
        table, metrics = materialize_with_metrics(
            table,
            members=F.sum("group_size"),
            largest=F.max("group_size"),
            size=_total_bytes(table),
        )
        return cls(table, list(keys), metrics.pop("rows"), **metrics)

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the group statistics back to ``rows``, which should be cheap to scan twice.

        If the table is too large to broadcast, only the hot keys are broadcast, so their rows avoid
        the shuffle. A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all members, so there
        are fewer than :data:`MAX_HOT_KEYS` of them.
        """
        if can_broadcast(self.table, self.size):
            return rows.join(broadcast(self.table), self.keys, how)
        hot_keys = broadcast(
            self.table.filter(col("group_size") > self.members / MAX_HOT_KEYS)
        )
        non_skewed = rows.join(hot_keys, self.keys, "left_anti").join(
            self.table, self.keys, how
        )
        return rows.join(hot_keys, self.keys).unionByName(non_skewed)


def _total_bytes(rows: DataFrame) -> Column:
    def size_of(value: Column, dtype: DataType) -> Column:
        word_size = lit(8).cast("long")
        if isinstance(dtype, StructType):
            payload_size = sum(
                (size_of(value[field.name], field.dataType) for field in dtype),
                word_size,
            )
        elif isinstance(dtype, ArrayType):
            payload_size = aggregate(
                value, word_size, lambda acc, x: acc + size_of(x, dtype.elementType)
            )
        elif isinstance(dtype, StringType | BinaryType):
            payload_size = octet_length(value)
        else:
            return word_size
        return word_size + coalesce(payload_size, lit(0))

    return F.sum(
        sum((size_of(col(field.name), field.dataType) for field in rows.schema), lit(8))
    )


def can_broadcast(rows: DataFrame, size: int) -> bool:
    """Check whether the session allows broadcasts and ``size`` bytes is within the limit."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return size <= MAX_BROADCAST_BYTES and not threshold.startswith("-")
