"""Structured Streaming jobs. Each call processes new data since the previous run, then returns."""

from tallydock.streaming.corrections import (
    keep_daily_lateness,
    keep_latest_cells,
    read_latest_cells,
    screen_updates,
    stream_updates,
)
from tallydock.streaming.files import (
    keep_load_totals,
    load_new_files,
    load_new_files_raw,
    read_load_totals,
)

__all__ = [
    "keep_daily_lateness",
    "keep_latest_cells",
    "keep_load_totals",
    "load_new_files",
    "load_new_files_raw",
    "read_latest_cells",
    "read_load_totals",
    "screen_updates",
    "stream_updates",
]
