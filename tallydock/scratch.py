"""Materialize intermediate results to shared storage so that they survive executor loss.

Scratch folders have unique names. They are deleted when the enclosing :func:`scratch_scope` exits,
or at application exit if there is no scope.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length

from tallydock.filesystem import Folder, escape_glob
from tallydock.session import TUNING_CONF, preferring

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Spark broadcasts tables this small automatically, and a hint logs a warning if there is no join.
_AUTO_BROADCAST_BYTES = 1024 * 1024
_PARQUET_OPTIONS = {
    # Small row groups let the output of a skewed task be split across many read tasks.
    "parquet.block.size": 8 * 1024 * 1024,
    # Delta encoding in Parquet v2 stores sequential numbers in almost no space.
    "parquet.writer.version": "v2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallydock-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder and return its URI."""
    root = Folder(spark, shared_folder(spark))
    name = f"tallydock-{uuid.uuid4().hex}"
    root.make(name)
    if scope := _scope.get():
        scope.callback(root.discard, name)
    else:
        root.discard_at_exit(name)
    return root.uri(name)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch folders on exit, invalidating any DataFrames that read them.

    Yields a function that materializes a result outside the scope, so it stays usable after exit.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield partial(outer_context.run, materialize)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet and read them back to truncate the lineage."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    with preferring(spark, TUNING_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_partitioned(rows: DataFrame, column: str) -> Callable[[int], DataFrame]:
    """Write ``rows`` partitioned by an integer column and return a single-partition reader."""
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    folder = Folder(spark, create_scratch_folder(spark))
    # Rebalancing keeps the file count per partition low while splitting skewed values across tasks.
    writer = rows.hint("rebalance", column).write.options(**_PARQUET_OPTIONS)
    writer.parquet(folder.location, mode="append", partitionBy=column)

    def read_partition(value: int) -> DataFrame:
        folder.make(f"{column}={value}")
        return spark.read.schema(schema).parquet(
            escape_glob(folder.uri(f"{column}={value}"))
        )

    return read_partition


def materialize_lookup(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join, to be broadcast if it fits within ``max_bytes``.

    Larger tables fall back to a shuffle join. Because the result is a plain scan, adaptive query
    execution can split skewed keys on the other side, which it cannot do against an aggregate.
    The only supported nested type is ``array<bigint>``.
    """
    return materialize_lookup_with_metrics(rows, max_bytes)[0]


def materialize_lookup_with_metrics(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_lookup`, but also collect aggregate metrics in the same pass."""
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for name, column_type in rows.dtypes:
        if column_type == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
        elif column_type == "array<bigint>":
            row_bytes += 8 * coalesce(array_size(name), lit(0))
    lookup_df, metric_values = materialize_measured(
        rows, size=F.sum(row_bytes), **metrics
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    needs_hint = _AUTO_BROADCAST_BYTES < (metric_values["size"] or 0) <= max_bytes
    return (
        broadcast(lookup_df) if broadcast_enabled and needs_hint else lookup_df
    ), metric_values
