"""Publish the current cells, enriched with descriptive labels, as a table partitioned by year."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallydock.operators.cells import get_current_cells
from tallydock.operators.shaping import project, with_area_year
from tallydock.schemas import AREA_YEAR, UNITS, ColumnSpec
from tallydock.sinks.folder import FolderStore

_LABEL_COLUMNS = (AREA_YEAR, "industry_name", "area_name", "region_code")

PUBLISHED = replace(
    UNITS.plus(*(ColumnSpec(name, "string") for name in _LABEL_COLUMNS)),
    partition_by="observation_year",
)


def enrich_current_cells(
    raw_df: DataFrame, industries_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Join industry and area names onto the current cells. Unmatched codes get null labels."""
    cells_df = with_area_year(get_current_cells(raw_df))
    enriched_df = cells_df.join(industries_df, "anzsic_code", "left").join(
        areas_df, "area_code", "left"
    )
    return project(enriched_df, PUBLISHED)


def publish_by_year(
    raw_df: DataFrame,
    industries_df: DataFrame,
    areas_df: DataFrame,
    store: FolderStore,
    table: str,
    years: Collection[int] | None = None,
) -> int:
    """Write :func:`enrich_current_cells` output partitioned by year and return the row count.

    If ``years`` is given, only those partitions are recomputed and overwritten. Replaced files are
    removed from the table's folder, so any Parquet reader can read it directly.
    """
    store.create(table, PUBLISHED)
    with store.transaction() as transaction:
        if years is None:
            transaction.delete(table)
        else:
            raw_df = raw_df.filter(col("observation_year").isin(*years))
            transaction.delete_partitions(table, years)
        # Rebalance to keep the file count per year low while splitting skewed years across tasks.
        cells_df = enrich_current_cells(raw_df, industries_df, areas_df).hint(
            "rebalance", "observation_year"
        )
        published_count = transaction.append(table, cells_df)
    store.retire_replaced(table)
    return published_count
