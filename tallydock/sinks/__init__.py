"""Data sinks: folder-backed tables, database tables and CSV exports."""

from tallydock.sinks.folder import FolderStore
from tallydock.sinks.store import Period, Store, Transaction

__all__ = ["FolderStore", "Period", "Store", "Transaction"]
