"""Table maintenance jobs: cleaning, load rollback, compaction and publishing."""

from tallydock.maintenance.cleaning import remove_reloaded_rows, repair_codes
from tallydock.maintenance.compaction import compact_table
from tallydock.maintenance.publishing import publish_by_year
from tallydock.maintenance.undo import restore_loads, undo_loads

__all__ = [
    "compact_table",
    "publish_by_year",
    "remove_reloaded_rows",
    "repair_codes",
    "restore_loads",
    "undo_loads",
]
