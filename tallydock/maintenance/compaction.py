"""Compact the small files that repeated appends create in a folder table."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from dataclasses import dataclass
from posixpath import dirname

from tallydock.sinks.folder import FolderStore

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int


def compact_table(
    store: FolderStore, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Compact batches whose average file size is under half the target. Rows are unchanged.

    Files are coalesced without a shuffle, and batches of large files are not read. The swap is a
    single atomic commit, so an interruption cannot lose or duplicate data. Replaced files,
    including any left by earlier jobs, are then removed from the table's folder.
    """
    with store.transaction() as transaction:
        counts_before = _count_files_per_batch(store, transaction.batches(table))
        small_batches_by_folder: dict[str, dict[str, int]] = defaultdict(dict)
        for batch, file_count in counts_before.items():
            if (size := store.folder.size(batch)) < file_count * target_file_bytes / 2:
                small_batches_by_folder[dirname(batch)][batch] = size
        for small_batches in small_batches_by_folder.values():
            target_file_count = math.ceil(
                sum(small_batches.values()) / target_file_bytes
            )
            if target_file_count < sum(counts_before[batch] for batch in small_batches):
                transaction.append(
                    table,
                    transaction.read(table, small_batches).coalesce(target_file_count),
                )
                transaction.withdraw(table, small_batches)
    store.retire_replaced(table)
    counts_after = _count_files_per_batch(store, store.transaction().batches(table))
    report = CompactionReport(sum(counts_before.values()), sum(counts_after.values()))
    log.info(
        "compacted %s from %d files to %d",
        table,
        report.files_before,
        report.files_after,
    )
    return report


def _count_files_per_batch(store: FolderStore, batches: list[str]) -> dict[str, int]:
    return {batch: store.folder.count(f"{batch}/*.parquet") for batch in batches}
