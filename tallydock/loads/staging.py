"""Permissive staging loads: store every row that fits the table, with nulls for unparseable values.

Columns are renamed to match the table, and each row gets the run's load time and an area-year key.
Loading from a landing folder takes one scan and one write, with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from tallydock.functions.values import resolve_load_time
from tallydock.operators.constraints import limit_lengths
from tallydock.operators.numbering import with_surrogate_key
from tallydock.operators.shaping import (
    PREVIEW_ROWS,
    format_preview,
    project,
    rename_columns,
    with_area_year,
    with_load_time,
)
from tallydock.schemas import AREA_YEAR, DATA_COLUMNS, LOAD_TIME, RECORD_ID, STAGING
from tallydock.session import TUNING_CONF, preferring
from tallydock.sinks.store import Period, Store
from tallydock.sources.deliveries import CsvSource, as_source
from tallydock.sources.headers import read_by_header

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingReport:
    """Summary of a staging load.

    ``refused`` is equivalent to :func:`get_rejected_rows`; evaluating it rereads the source files.
    """

    load_time: datetime
    rows_stored: int
    rows_refused: int
    refused: DataFrame


def load_staging(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime | None = None,
    *,
    by_header: bool = False,
) -> StagingReport:
    """Append the files at ``source`` to a staging table, creating it if it does not exist.

    Fields are mapped by position, or by each file's header names if ``by_header`` is set. Rows are
    not deduplicated, so reloading the same files creates duplicates.
    """
    return _run_staging_load(
        job_name, source, store, table, load_time, by_header=by_header
    )


def insert_staging(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime | None = None,
) -> StagingReport:
    """Like :func:`load_staging`, but use :meth:`Store.insert` to support concurrent writers.

    A failed run may leave a partial write, which :func:`retry_staging` replaces.
    """
    parsed_df, load_time = _prepare_load(job_name, source, store, table, load_time)
    with preferring(store.spark, TUNING_CONF):
        return append_accepted_rows(store.insert, table, parsed_df, load_time)


def load_staging_in_steps(
    job_name: str,
    source: CsvSource,
    files_df: DataFrame,
    store: Store,
    table: str,
    load_time: datetime | None = None,
    *,
    files_per_step: int,
) -> Iterator[StagingReport]:
    """Load the files listed by ``file_id`` in ``files_df``, committing and reporting each step.

    Readers can see committed rows before a long run finishes. Use :func:`retry_staging` to rerun
    an interrupted load.
    """
    _, load_time = _prepare_load(job_name, source, store, table, load_time)
    for _, step_source in source.in_steps(files_df.select("file_id"), files_per_step):
        with preferring(store.spark, TUNING_CONF):
            report = append_accepted_rows(
                store.append, table, step_source.read_permissive(), load_time
            )
        yield report


def refresh_staging(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime | None = None,
) -> StagingReport:
    """Like :func:`load_staging`, but overwrite the table. A failed run leaves it unchanged."""
    return _run_staging_load(job_name, source, store, table, load_time, replace=True)


def retry_staging(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime,
) -> StagingReport:
    """Rerun the load identified by ``load_time``, replacing any rows it already wrote."""
    run_period = Period.at(load_time)
    return _run_staging_load(
        job_name, source, store, table, load_time, replace=True, period=run_period
    )


def preview_staging(
    source: CsvSource, load_time: datetime | None = None, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a sample of the staging rows a load would produce, before length checks."""
    return project(to_staging(source.peek(num_rows), load_time), STAGING)


def to_staging(parsed_df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Convert a permissive scan to ``file_id`` and the staging columns, without length checks."""
    staging_df = with_area_year(with_load_time(rename_columns(parsed_df), load_time))
    return staging_df.select("file_id", *STAGING.names)


def get_accepted_rows(
    parsed_df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return ``file_id`` and the staging columns for rows that pass the length checks."""
    return _filter_accepted(limit_lengths(to_staging(parsed_df, load_time), STAGING))


def get_rejected_rows(
    parsed_df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return the rows that fail the length checks, untruncated.

    ``refused_column`` names the first column that exceeds its limit.
    """
    return _filter_rejected(limit_lengths(to_staging(parsed_df, load_time), STAGING))


def append_accepted_rows(
    append: Callable[[str, DataFrame], int],
    table: str,
    parsed_df: DataFrame,
    load_time: datetime,
) -> StagingReport:
    """Append accepted rows (see :func:`get_accepted_rows`), counting rejects in the same pass."""
    checked_df = limit_lengths(to_staging(parsed_df, load_time), STAGING)
    observation = Observation()
    observed_df = checked_df.observe(
        observation, count("refused_column").alias("refused")
    )
    stored_count = append(table, project(_filter_accepted(observed_df), STAGING))
    if rejected_count := observation.get["refused"]:
        log.warning("%d rows were refused as too long for %s", rejected_count, table)
    return StagingReport(
        load_time, stored_count, rejected_count, _filter_rejected(checked_df)
    )


def rebuild_staging_from_raw(raw_df: DataFrame) -> DataFrame:
    """Rebuild staging rows from the raw table when source files are gone, preserving load times."""
    return project(with_area_year(raw_df), STAGING)


def with_staging_keys(staging_df: DataFrame) -> DataFrame:
    """Assign keyless rows a dense surrogate ``record_id`` determined only by their values."""
    return with_surrogate_key(
        staging_df, RECORD_ID, (*DATA_COLUMNS, AREA_YEAR, LOAD_TIME)
    )


def _run_staging_load(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime | None,
    *,
    by_header: bool = False,
    replace: bool = False,
    period: Period | None = None,
) -> StagingReport:
    """Load in one transaction. With ``replace``, overwrite ``period``, or all rows if unset."""
    parsed_df, load_time = _prepare_load(
        job_name, source, store, table, load_time, by_header
    )
    with preferring(store.spark, TUNING_CONF), store.transaction() as transaction:
        if replace:
            transaction.delete(table, period)
        report = append_accepted_rows(transaction.append, table, parsed_df, load_time)
    log.info(
        "%s: stored %d rows with load time %s", job_name, report.rows_stored, load_time
    )
    return report


def _prepare_load(
    job_name: str,
    source: CsvSource | str,
    store: Store,
    table: str,
    load_time: datetime | None,
    by_header: bool = False,
) -> tuple[DataFrame, datetime]:
    """Create the table and log a preview. Returns the permissive scan and the run's load time."""
    if not job_name:
        raise ValueError("a job name is required")
    source = as_source(store.spark, source)
    load_time = resolve_load_time(load_time)
    store.create(table, STAGING)
    source.warn_of_hidden_files()
    parsed_df = read_by_header(source) if by_header else source.read_permissive()
    preview = format_preview(project(to_staging(parsed_df, load_time), STAGING))
    log.info("%s: loading into %s at %s\n%s", job_name, table, load_time, preview)
    return parsed_df, load_time


def _filter_accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("refused_column").isNull()).drop("refused_column")


def _filter_rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("refused_column").isNotNull())
