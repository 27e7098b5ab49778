"""Transactional tables stored as Parquet folders.

Each write goes to its own folder: ``<table>/batch=<id>``, or
``<table>/<column>=<value>/batch=<id>`` for a partitioned table. The latest manifest under
``_commits`` lists the active batches. These are never modified or deleted, so a writer can safely
crash at any point, and readers see a consistent snapshot until replaced batches are retired.

Manifests are published by rename. Concurrent writers therefore need a file system with atomic
renames, such as HDFS or a POSIX mount; on a plain object store, write from one job at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import count
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallydock.errors import TableError, WriteConflictError
from tallydock.filesystem import Folder, escape_glob
from tallydock.schemas import TableSpec
from tallydock.sinks.store import Period, Store, Transaction

_Filter = Callable[[DataFrame], DataFrame]


@dataclass
class _TableMetadata:
    """``columns`` maps names to types, and ``batches`` maps batch folders to their maximum key."""

    columns: dict[str, str]
    key: str | None
    partition_by: str | None
    batches: dict[str, int | None] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)


@dataclass
class _Manifest:
    number: int = 0
    author: str = ""
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> _TableMetadata:
        if name not in self.tables:
            raise TableError(f"there is no table {name}")
        return self.tables[name]


class FolderStore(Store):
    """Parquet tables under one root folder, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("a store folder is required")
        self.spark = spark
        self.folder = Folder(spark, location)

    def create(self, table: str, spec: TableSpec) -> None:
        if not re.fullmatch(r"[^\W_][\w.-]*", table or ""):
            raise ValueError(f"not a table name: {table!r}")
        has_files = self.folder.count_children(table) > 0
        if table in self._latest().tables:
            return
        if has_files:
            raise TableError(
                f"{self.folder.uri(table)} holds files that are not a table's"
            )
        columns = {column.name: column.type for column in spec.columns}
        metadata = _TableMetadata(columns, spec.key, spec.partition_by)
        self._publish(lambda manifest: manifest.tables.setdefault(table, metadata))

    def read(self, table: str) -> DataFrame:
        return self.transaction().read(table)

    def transaction(self) -> FolderTransaction:
        return FolderTransaction(self, self._latest())

    def retire_replaced(self, table: str) -> None:
        """Move replaced batches from the table's folder to ``_retired``.

        Any Parquet reader can then read the folder directly, but reads started before the batches
        were replaced may fail. Nothing is deleted. If interrupted, call again to resume.
        """
        replaced = set(self._latest().table(table).replaced)
        for batch in filter(self.folder.exists, replaced):
            if not self.folder.rename(batch, f"_retired/{batch}"):
                raise TableError(
                    f"could not move {self.folder.uri(batch)} out of {table}"
                )

        def remove_retired_entries(manifest: _Manifest) -> None:
            metadata = manifest.table(table)
            metadata.replaced = [
                batch for batch in metadata.replaced if batch not in replaced
            ]

        if replaced:
            self._publish(remove_retired_entries)

    def unlisted_batches(self, table: str) -> list[str]:
        """List replaced or uncommitted batch folders for a retention policy to expire.

        A running job may still be reading or writing them, so the retention period must exceed
        the longest job's runtime.
        """
        metadata = self._latest().table(table)
        pattern = f"{table}/*/batch=*" if metadata.partition_by else f"{table}/batch=*"
        all_batches = self.folder.find(pattern) + self.folder.find(
            f"_retired/{pattern}"
        )
        return [
            self.folder.uri(batch)
            for batch in all_batches
            if batch not in metadata.batches
        ]

    def _latest(self) -> _Manifest:
        """Return the latest manifest.

        Commit numbers are contiguous, so an exponential search finds it without a folder listing.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(f"_commits/{version}")

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return self._manifest(version) if version else _Manifest()

    def _manifest(self, version: int) -> _Manifest:
        payload = json.loads(self.folder.read_text(f"_commits/{version}/manifest.json"))
        tables = {
            name: _TableMetadata(**entry)
            for name, entry in payload.pop("tables").items()
        }
        return _Manifest(tables=tables, **payload)

    def _publish(self, update_fn: Callable[[_Manifest], object]) -> None:
        """Apply ``update_fn`` to the latest manifest, retrying if another writer commits first."""
        while True:
            manifest = self._latest()
            update_fn(manifest)
            manifest.number += 1
            manifest.author = uuid.uuid4().hex
            draft_path = f"_drafts/{manifest.author}"
            self.folder.write_text(
                f"{draft_path}/manifest.json", json.dumps(asdict(manifest))
            )
            # If the commit folder already exists, the draft moves inside it and overwrites nothing.
            self.folder.rename(draft_path, f"_commits/{manifest.number}")
            if self._manifest(manifest.number).author == manifest.author:
                return


class FolderTransaction(Transaction):
    """A transaction that can also replace individual batches without rewriting the whole table."""

    def __init__(self, store: FolderStore, manifest: _Manifest):
        super().__init__(manifest.counters)
        self._store = store
        self._manifest = manifest
        self._added: dict[str, dict[str, int | None]] = {}
        self._withdrawn: set[str] = set()
        self._uncommitted: set[str] = set()

    def batches(self, table: str) -> list[str]:
        """Return the table's batch folders, relative to the store root."""
        self._rely_on_table(table)
        return list(self._manifest.table(table).batches)

    def read(self, table: str, batches: Collection[str] | None = None) -> DataFrame:
        return self._scan(
            table, self.batches(table) if batches is None else batches
        ).drop("batch")

    def greatest_key(self, table: str, key: str) -> int | None:
        self._rely_on_table(table)
        metadata = self._manifest.table(table)
        if metadata.key != key:
            raise TableError(f"{key} is not the primary key of {table}")
        return max(metadata.batches.values(), default=None)

    def append(self, table: str, df: DataFrame) -> int:
        metadata = self._manifest.table(table)
        if mismatched_cols := [
            column for column in df.dtypes if column not in metadata.columns.items()
        ]:
            raise TableError(f"table {table} has no such columns as {mismatched_cols}")
        observation = Observation()
        max_key = F.max(metadata.key or lit(None).cast("long")).alias("greatest_key")
        batches = self._write(
            table, df.observe(observation, F.count("*").alias("rows"), max_key)
        )
        if observation.get["rows"]:
            self._changed_tables.add(table)
            added = self._added.setdefault(table, {})
            added.update(dict.fromkeys(batches, observation.get["greatest_key"]))
        return observation.get["rows"]

    def delete(self, table: str, period: Period | None = None) -> None:
        if period is None:
            self.withdraw(table, self.batches(table))
        else:
            self._rewrite(
                table,
                removed=lambda df: df.filter(period.covers_row()),
                kept=lambda df: df.filter(~period.covers_row()),
            )

    def delete_matching(self, table: str, keys_df: DataFrame) -> None:
        self._rewrite(
            table,
            removed=lambda df: df.join(keys_df, keys_df.columns, "left_semi"),
            kept=lambda df: df.join(keys_df, keys_df.columns, "left_anti").select(
                *df.columns
            ),
        )

    def delete_partitions(self, table: str, values: Collection[int]) -> None:
        """Delete the rows whose partition column value is in ``values``."""
        partition_col = self._manifest.table(table).partition_by
        prefixes = tuple(f"{table}/{partition_col}={value}/" for value in values)
        self.withdraw(
            table,
            [batch for batch in self.batches(table) if batch.startswith(prefixes)],
        )

    def withdraw(self, table: str, batches: Collection[str]) -> None:
        """Mark a subset of :meth:`batches` for removal from the table on commit."""
        if batches:
            self._changed_tables.add(table)
            self._withdrawn.update(batches)

    def _rewrite(self, table: str, removed: _Filter, kept: _Filter) -> None:
        """Rewrite only the batches that contain rows to delete (copy-on-write)."""
        batches = self.batches(table)
        if not self._withdrawn.isdisjoint(batches):
            raise TableError(f"a transaction can delete from {table} only once")
        if not batches:
            return
        matches = (
            removed(self._scan(table, batches)).select("batch").distinct().collect()
        )
        batch_names = {f"batch={row.batch}" for row in matches}
        if affected_batches := [
            batch for batch in batches if basename(batch) in batch_names
        ]:
            self.withdraw(table, affected_batches)
            self.append(table, kept(self.read(table, affected_batches)))

    def _scan(self, table: str, batches: Collection[str]) -> DataFrame:
        spark = self._store.spark
        folder = self._store.folder
        columns = {**self._manifest.table(table).columns, "batch": "string"}
        schema = TableSpec.of(**columns).ddl
        if not batches:
            return spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob(folder.uri(batch)) for batch in batches]
        reader = spark.read.schema(schema).option("basePath", folder.uri(table))
        return reader.parquet(*paths).select(*columns)

    def _write(self, table: str, df: DataFrame) -> list[str]:
        folder = self._store.folder
        partition_col = self._manifest.table(table).partition_by
        output_path = _new_batch_path("_drafts" if partition_col else table)
        self._uncommitted.add(output_path)
        df.write.parquet(folder.uri(output_path), partitionBy=partition_col)
        if not partition_col:
            return [output_path]
        partitions = folder.find(f"{output_path}/{partition_col}=*")
        batches = [
            _new_batch_path(f"{table}/{basename(partition)}")
            for partition in partitions
        ]
        self._uncommitted.update(batches)
        for partition, batch in zip(partitions, batches):
            if not folder.rename(partition, batch):
                raise TableError(f"could not move {folder.uri(partition)} into {table}")
        return batches

    def _commit(self) -> None:
        def apply_changes(manifest: _Manifest) -> None:
            manifest.counters |= self._counter_updates(manifest.counters)
            for table in self._changed_tables:
                metadata = manifest.table(table)
                retained = {
                    b: key
                    for b, key in metadata.batches.items()
                    if b not in self._withdrawn
                }
                metadata.replaced += [
                    batch for batch in metadata.batches if batch not in retained
                ]
                metadata.batches = retained | self._added.get(table, {})

        # Only a write conflict guarantees that the manifest was not published. After any other
        # error the commit may have succeeded, so the batches must not be cleaned up.
        new_batches = {batch for added in self._added.values() for batch in added}
        self._uncommitted -= new_batches
        try:
            self._store._publish(apply_changes)
        except WriteConflictError:
            self._uncommitted |= new_batches
            raise

    def _clean_up(self) -> None:
        for batch in self._uncommitted:
            self._store.folder.discard(batch)


def _new_batch_path(parent: str) -> str:
    return f"{parent}/batch={uuid.uuid4().hex}"
