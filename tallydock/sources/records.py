"""Split CSV files into numbered records, allowing for newlines in quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This module keeps files splittable,
since a line starts a record if and only if an even number of quotes precedes it:

1. In the first scan, each task counts lines and quotes without knowing whether its blocks start
   inside quotes. It keeps one summary per block, plus the few lines that are not plain records.
2. A running sum over the summaries resolves each block's quote state and first record number.
3. Plain records are reread in place with the same partitioning and numbered from the summary.
   They are neither copied nor shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    col,
    count,
    format_string,
    isnull,
    lit,
    min_by,
    when,
)

from tallydock.errors import VerificationError
from tallydock.functions.csv_text import (
    has_invalid_bytes,
    is_plain_record,
    cast_plain_fields,
    split_plain_record,
    has_unbalanced_quotes,
    strip_carriage_return,
)
from tallydock.functions.positions import (
    earlier_matches,
    row_index_in_partition,
    pin_partitioning,
)
from tallydock.schemas import TableSpec
from tallydock.scratch import materialize_lookup_with_metrics, materialize

RECORD_KEY = ["file_id", "record_no"]

# Covers about 200 TB of input in 128 MB blocks. Above that, the summary join shuffles the lines.
_MAX_SUMMARY_BYTES = 256 * 1024 * 1024
_BLOCK_KEY = ["file_id", "block"]


@dataclass(frozen=True)
class Records:
    """The records of a set of files, keyed by ``file_id`` and a 1-based ``record_no``.

    ``plain`` holds the trivially valid records as typed columns; evaluating it rescans the files.
    ``lines`` holds the other records, one row per line: its ``line_no`` in the file, its ``text``,
    whether it ``continues`` a record, and whether that record is unterminated at EOF (``is_open``).
    ``closed_lines`` may omit the inner lines of unterminated records, and is often cheaper.
    ``files`` holds the ``line_count`` and ``record_count`` of each non-empty file, the number of
    ``bad_lines`` containing invalid UTF-8 or a NUL, and the ``first_bad_line``.
    """

    plain: DataFrame
    lines: DataFrame
    closed_lines: DataFrame
    files: DataFrame


def split_records(blocks_df: DataFrame, layout: TableSpec) -> Records:
    """Split a source's ``blocks()`` into records, skipping headers. The input must not change."""
    lines_df = _track_quote_state(pin_partitioning(blocks_df), layout)
    line_stats_df = materialize(_aggregate_lines(lines_df))
    has_embedded_lines = col("swallowed") > 0
    summary_df, metrics = materialize_lookup_with_metrics(
        _resolve_block_offsets(_summarize_blocks(line_stats_df)),
        _MAX_SUMMARY_BYTES,
        miscounted=bool_or(~col("counted_right")),
        swallowing=bool_or(has_embedded_lines),
        swallowing_closed=bool_or(has_embedded_lines & (col("file_toggles") > 1)),
    )
    if metrics["miscounted"]:
        raise VerificationError(
            "this version of Spark miscounts lines in the strict scan"
        )

    irregular_df = _assign_record_numbers(
        line_stats_df.filter(col("text").isNotNull()).join(summary_df, _BLOCK_KEY)
    )
    candidates_df = _assign_record_numbers(
        _validate_block_bounds(
            lines_df.filter("looks_plain").join(summary_df, _BLOCK_KEY, "left")
        )
    )
    is_data_record = col("record_no") > 0
    plain_df = (
        candidates_df.filter(is_data_record & ~col("continues"))
        .withColumn("fields", split_plain_record(col("text")))
        .select(*RECORD_KEY, *cast_plain_fields(col("fields"), layout))
    )

    # A line embedded in a quoted field can look like a plain record. Only then is a rescan needed.
    materialized_df, embedded_df = (
        df.filter(is_data_record).select(
            *RECORD_KEY, "line_no", "text", "continues", "is_open"
        )
        for df in (irregular_df, candidates_df.filter("continues"))
    )
    return Records(
        plain_df,
        (
            materialized_df.union(embedded_df)
            if metrics["swallowing"]
            else materialized_df
        ),
        (
            materialized_df.union(embedded_df)
            if metrics["swallowing_closed"]
            else materialized_df
        ),
        summary_df.groupBy("file_id").agg(
            F.sum("line_count").alias("line_count"),
            (F.sum("starts") - 1).alias("record_count"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("first_bad_line").alias("first_bad_line"),
        ),
    )


def _track_quote_state(blocks_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Mark a line as ``flipped`` if its initial quote state differs from that of its task."""
    text, position = col("text"), col("position")
    return (
        blocks_df.select(
            *_BLOCK_KEY,
            row_index_in_partition().alias("position"),
            strip_carriage_return(col("line_text")).alias("text"),
        )
        .withColumn(
            "looks_plain", is_plain_record(text, layout) & ~has_invalid_bytes(text)
        )
        .withColumn("toggles", ~col("looks_plain") & has_unbalanced_quotes(text))
        .withColumn("toggles_before", earlier_matches(col("toggles"), position))
        .withColumn("flipped", col("toggles_before").bitwiseAND(1) == 1)
        .withColumn("flipped_before", earlier_matches(col("flipped"), position))
    )


def _aggregate_lines(lines_df: DataFrame) -> DataFrame:
    """Keep a row per irregular line; group plain lines, without text, by block and quote state."""
    line_keys = [when(~col("looks_plain"), col(name)) for name in ("position", "text")]
    counters = ("position", "toggles_before", "flipped_before")
    return (
        lines_df.groupBy(
            *_BLOCK_KEY,
            "flipped",
            "toggles",
            line_keys[0].alias("own"),
            line_keys[1].alias("text"),
        )
        .agg(
            count("*").alias("line_count"),
            *(F.min(name).alias(name) for name in counters),
            *(F.max(name).alias(f"last_{name}") for name in counters),
        )
        .drop("own")
    )


def _summarize_blocks(line_stats_df: DataFrame) -> DataFrame:
    """Return one row per block with its totals and its task's counter values at the block start."""
    flipped = col("flipped")
    toggles = col("toggles")
    looks_plain = isnull("text")
    is_invalid = has_invalid_bytes(col("text"))

    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("line_count")).otherwise(0))

    def matches_line_count(counter: str, condition: Column) -> Column:
        end_value = F.max(col(f"last_{counter}") + condition.cast("long"))
        return end_value - F.min(counter) == count_lines(condition)

    counters_consistent = (
        matches_line_count("position", lit(True))
        & matches_line_count("toggles_before", toggles)
        & matches_line_count("flipped_before", flipped)
    )
    return line_stats_df.groupBy(*_BLOCK_KEY).agg(
        F.sum("line_count").alias("line_count"),
        count_lines(flipped).alias("flipped_count"),
        count_lines(toggles).alias("toggle_count"),
        count_lines(looks_plain).alias("plain_count"),
        count_lines(looks_plain & flipped).alias("flipped_plain_count"),
        count_lines(is_invalid).alias("bad_lines"),
        F.min(when(is_invalid, col("position"))).alias("first_bad_position"),
        F.min("position").alias("first_position"),
        F.min("flipped_before").alias("first_flipped_before"),
        min_by("flipped", "position").alias("first_flipped"),
        counters_consistent.alias("counted_right"),
    )


def _resolve_block_offsets(summary_df: DataFrame) -> DataFrame:
    """Determine which quote state starts records in each block, and its line and record offsets."""
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def sum_prior_blocks(name: str) -> Column:
        return F.sum(name).over(running_window) - col(name)

    starts_in_quotes = sum_prior_blocks("toggle_count").bitwiseAND(1) == 1
    file_toggles = F.sum("toggle_count").over(file_window)
    last_record_no = F.sum("starts").over(file_window) - 1
    starts_in_task = _count_record_starts("first_position", "first_flipped_before")
    plain_starts = _count_record_starts("plain_count", "flipped_plain_count")
    return (
        summary_df.withColumn(
            "starts_flipped", col("first_flipped") != starts_in_quotes
        )
        .withColumn(
            "line_offset", sum_prior_blocks("line_count") - col("first_position") + 1
        )
        .withColumn("starts", _count_record_starts("line_count", "flipped_count"))
        .select(
            *_BLOCK_KEY,
            *(
                "first_position",
                "line_count",
                "line_offset",
                "starts",
                "starts_flipped",
            ),
            *("bad_lines", "counted_right"),
            (sum_prior_blocks("starts") - starts_in_task).alias("offset"),
            (col("plain_count") - plain_starts).alias("swallowed"),
            (col("first_bad_position") + col("line_offset")).alias("first_bad_line"),
            file_toggles.alias("file_toggles"),
            when(file_toggles.bitwiseAND(1) == 1, last_record_no).alias("open_record"),
        )
    )


def _count_record_starts(line_count_col: str, flipped_count_col: str) -> Column:
    """Count the lines that start a record, given the total and flipped line counts."""
    flipped = col(flipped_count_col)
    return when(col("starts_flipped"), flipped).otherwise(col(line_count_col) - flipped)


def _validate_block_bounds(lines_df: DataFrame) -> DataFrame:
    """Fail if a line falls outside the block bounds recorded by the first scan."""
    in_bounds = (col("position") - col("first_position")).between(
        0, col("line_count") - 1
    )
    message = format_string("file %s changed while it was being read", "file_id")
    return lines_df.filter(assert_true(in_bounds, message).isNull())


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add line and record numbers to lines joined to their summary. The header is record 0."""
    is_continuation = col("flipped") != col("starts_flipped")
    starts_before = col("offset") + _count_record_starts("position", "flipped_before")
    record_no = starts_before - is_continuation.cast("long")
    return lines_df.withColumns(
        {
            "record_no": record_no,
            "line_no": col("position") + col("line_offset"),
            "continues": is_continuation,
            "is_open": record_no.eqNullSafe(col("open_record")),
        }
    )
