"""Dry-run analysis of how a delivery would change the published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull, lit, max_by, struct

from tallydock.operators.cells import get_current_cells, has_complete_cell_key
from tallydock.operators.validation import check_files
from tallydock.schemas import CELL_KEY, COUNT_COLUMNS, UNITS
from tallydock.scratch import materialize_lookup
from tallydock.sources.deliveries import CsvSource

_STORED_COUNTS = {name: f"stored_{name}" for name in COUNT_COLUMNS}


def compute_delivery_impact(source: CsvSource, raw_df: DataFrame) -> DataFrame:
    """Count new, revised and unchanged cells in each file's valid records, relative to ``raw_df``.

    Each file is compared independently with the current table, using the file's last record for
    each cell. ``loadable`` indicates whether the raw load would accept the file.
    """
    validation = check_files(source.blocks(), UNITS)
    incoming_df = (
        validation.good.filter(has_complete_cell_key())
        .groupBy("file_id", *CELL_KEY)
        .agg(*[max_by(name, "record_no").alias(name) for name in COUNT_COLUMNS])
    )
    stored_df = get_current_cells(raw_df).select(
        *CELL_KEY, *COUNT_COLUMNS, lit(True).alias("is_stored")
    )
    is_new = isnull("is_stored")
    counts_match = struct(*COUNT_COLUMNS) == struct(*_STORED_COUNTS.values())
    change_conditions = {
        "new_cells": is_new,
        "revised_cells": ~is_new & ~counts_match,
        "unchanged_cells": ~is_new & counts_match,
    }
    change_counts_df = (
        incoming_df.join(
            materialize_lookup(stored_df.withColumnsRenamed(_STORED_COUNTS)),
            list(CELL_KEY),
            "left",
        )
        .groupBy("file_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )
    files_df = validation.files.select("file_id", isnull("cause").alias("loadable"))
    return files_df.join(change_counts_df, "file_id", "left").fillna(
        0, list(change_conditions)
    )
