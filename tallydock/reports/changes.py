"""Cell-level change reports: year-over-year changes, snapshot diffs and revision history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnotnull,
    lag,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
)

from tallydock.functions.values import timestamp_literal
from tallydock.operators.cells import (
    get_current_cells,
    has_complete_cell_key,
    is_withdrawal,
)
from tallydock.operators.runs import build_state_intervals
from tallydock.schemas import (
    CELL_KEY,
    CODE_COLUMNS,
    COUNT_COLUMNS,
    DATA_COLUMNS,
    LOAD_TIME,
    RECORD_ID,
)

_TIME_BUCKET_BITS = 10


def compute_yearly_change(raw_df: DataFrame) -> DataFrame:
    """Compare each current cell with the same industry and area exactly one year earlier.

    ``economic_growth`` is a fraction, and is null unless the previous year's count is positive.
    """
    year = F.col("observation_year").cast("long")
    # Bucket the years to keep window partitions small even if arbitrary year values were loaded.
    # Copy each bucket's last year into the next bucket so that lag works across the boundary.
    year_bucket, next_year_bucket = (
        shiftright(y, _TIME_BUCKET_BITS) for y in (year, year + 1)
    )
    window = Window.partitionBy(*CODE_COLUMNS, "era").orderBy("observation_year")

    def get_prev_year_count(column: str) -> Column:
        is_consecutive = lag("observation_year").over(window) == year - 1
        return when(is_consecutive, lag(column).over(window).cast("long"))

    prev_geographic, prev_economic = map(get_prev_year_count, COUNT_COLUMNS)
    economic_change = F.col("economic_count") - prev_economic
    change_columns = {
        "geographic_change": F.col("geographic_count") - prev_geographic,
        "economic_change": economic_change,
        "economic_growth": when(prev_economic > 0, economic_change / prev_economic),
    }
    return (
        get_current_cells(raw_df)
        .withColumn("era", explode(sequence(year_bucket, next_year_bucket)))
        .withColumns(change_columns)
        .filter(F.col("era") == year_bucket)
        .select(*DATA_COLUMNS, *change_columns)
    )


def compute_snapshot_diff(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the cells ``added`` or ``revised`` since ``as_of``, with their old and new counts.

    A single aggregation computes both snapshots, so the table is scanned and shuffled once.
    """
    old_record_id = when(F.col(LOAD_TIME) <= timestamp_literal(as_of), F.col(RECORD_ID))
    old_cols = ("old_geographic", "old_economic")
    new_cols = ("new_geographic", "new_economic")
    has_changed = struct(*old_cols) != struct(*new_cols)
    return (
        raw_df.filter(has_complete_cell_key())
        .groupBy(*CELL_KEY)
        .agg(
            F.max(old_record_id).isNull().alias("is_added"),
            *[
                max_by(col, old_record_id).alias(name)
                for col, name in zip(COUNT_COLUMNS, old_cols)
            ],
            *[
                max_by(col, RECORD_ID).alias(name)
                for col, name in zip(COUNT_COLUMNS, new_cols)
            ],
        )
        .withColumn(
            "change_type", when(F.col("is_added"), "added").when(has_changed, "revised")
        )
        .filter(isnotnull("change_type"))
        .select(*CELL_KEY, "change_type", *old_cols, *new_cols)
    )


def build_revision_history(updates_df: DataFrame) -> DataFrame:
    """Build each cell's SCD Type 2 history. A version is valid until a correction changes it.

    Corrections are ordered by issue time rather than arrival time, and the highest ``update_id``
    breaks ties. A withdrawal closes the current version without opening a new one.
    """
    # A withdrawal's counts are meaningless, so null them out to make all withdrawals compare equal.
    is_withdrawn = is_withdrawal()
    fields = {
        "absent": is_withdrawn,
        **{name: when(~is_withdrawn, F.col(name)) for name in COUNT_COLUMNS},
    }
    state = struct(
        *[max_by(expr, "update_id").alias(name) for name, expr in fields.items()]
    )
    events_df = (
        updates_df.filter(has_complete_cell_key() & isnotnull("issued_at"))
        .groupBy(*CELL_KEY, F.col("issued_at").alias("valid_from"))
        .agg(F.max("update_id").alias("update_id"), state.alias("state"))
    )
    intervals_df = build_state_intervals(
        events_df, CELL_KEY, max_events=updates_df.count()
    )
    versions_df = intervals_df.select("*", "state.*").filter(~F.col("absent"))
    return versions_df.select(*DATA_COLUMNS, "valid_from", "valid_to", "update_id")
