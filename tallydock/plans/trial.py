"""Shared plan helpers: fixed timestamps for reproducible results, and temporary stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock.schemas import TableSpec
from tallydock.scratch import create_scratch_folder
from tallydock.sinks.folder import FolderStore

LOADED_AT = datetime(2025, 1, 1)
MID_YEAR = datetime(2024, 7, 1)


def create_temp_store(spark: SparkSession) -> FolderStore:
    """Create an empty store in the shared scratch folder."""
    return FolderStore(spark, create_scratch_folder(spark))


def create_seeded_store(df: DataFrame, table: str, spec: TableSpec) -> FolderStore:
    """Create a temporary store and seed ``table`` with ``df``."""
    store = create_temp_store(df.sparkSession)
    store.create(table, spec)
    store.append(table, df)
    return store
