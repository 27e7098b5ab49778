"""Batch jobs that load files, updates and restored rows into tables."""

from tallydock.loads.backfill import load_batches
from tallydock.loads.merging import append_new_rows, merge_updates, replace_area_years
from tallydock.loads.quarantine import (
    load_with_quarantine,
    load_within_limit,
    read_quarantine,
    replay_quarantine,
)
from tallydock.loads.staging import (
    insert_staging,
    load_staging,
    load_staging_in_steps,
    refresh_staging,
    retry_staging,
)

__all__ = [
    "append_new_rows",
    "insert_staging",
    "load_batches",
    "load_staging",
    "load_staging_in_steps",
    "load_with_quarantine",
    "load_within_limit",
    "merge_updates",
    "read_quarantine",
    "refresh_staging",
    "replace_area_years",
    "replay_quarantine",
    "retry_staging",
]
