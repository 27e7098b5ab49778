"""Deduplicate by cell: the natural key of industry, area and year, which no table enforces.

Uses aggregation rather than a window, so that partial aggregation reduces a skewed cell to one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct

from tallydock.schemas import CELL_KEY, COUNT_COLUMNS, LOAD_TIME, RAW, RECORD_ID


def has_complete_cell_key() -> Column:
    has_industry, has_area, has_year = map(isnotnull, CELL_KEY)
    return has_industry & has_area & has_year


def is_withdrawal() -> Column:
    return col("withdrawn").eqNullSafe(True)


def get_current_cells(raw_df: DataFrame) -> DataFrame:
    """Return the row with the highest record ID per cell, with the cell's ``versions`` count."""
    latest_values = [
        max_by(name, RECORD_ID).alias(name) for name in (*COUNT_COLUMNS, LOAD_TIME)
    ]
    return (
        raw_df.filter(has_complete_cell_key())
        .groupBy(*CELL_KEY)
        .agg(
            F.max(RECORD_ID).alias(RECORD_ID),
            *latest_values,
            count("*").alias("versions"),
        )
        .select(*RAW.names, "versions")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each cell, including withdrawals.

    Updates are ordered by ``issued_at``, with nulls treated as earliest, and then by ``update_id``.
    The result can be unioned with further updates and deduplicated again.
    """
    update_struct = struct("issued_at", "update_id", *COUNT_COLUMNS, "withdrawn")
    latest_df = (
        updates.filter(has_complete_cell_key())
        .groupBy(*CELL_KEY)
        .agg(F.max(update_struct).alias("latest"))
    )
    return latest_df.select(*CELL_KEY, "latest.*")
