"""CLI commands. Each passes its options to one library job."""

from __future__ import annotations

import logging
from collections.abc import Callable

from tallydock import loads, maintenance, streaming
from tallydock.audits import deliveries, load_modes
from tallydock.cli.options import PLAN_OPTION_GROUP, STORE_OPTION_GROUP, Run
from tallydock.loads.staging import StagingReport, preview_staging, get_rejected_rows
from tallydock.plans import discover_plans
from tallydock.sinks.csv_export import export_csv
from tallydock.sinks.folder import FolderStore

log = logging.getLogger(__name__)

Job = Callable[[Run], None]

COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def command(*options: str) -> Callable[[Job], Job]:
    """Register a function as a CLI command under its hyphenated name, with the given options."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options)
        return job

    return register


@command(
    "--job-name",
    "--input",
    STORE_OPTION_GROUP,
    "--table",
    "--load-time",
    "--by-header",
    "--output",
)
def staging_load(ctx: Run) -> None:
    """Append CSV files to a staging table, with null for values that cannot be parsed.

    Rows that exceed the table's length limits are rejected and listed.
    """
    load_args = (ctx.args.job_name, ctx.landing, ctx.store, ctx.table)
    _report_rejected_rows(
        ctx, loads.load_staging(*load_args, ctx.load_time, by_header=ctx.args.by_header)
    )


@command(
    "--job-name", "--input", STORE_OPTION_GROUP, "--table", "--load-time", "--output"
)
def staging_insert(ctx: Run) -> None:
    """Append CSV files directly to a staging table, without a work table or lock."""
    load_args = (ctx.args.job_name, ctx.landing, ctx.store, ctx.table)
    _report_rejected_rows(ctx, loads.insert_staging(*load_args, ctx.load_time))


@command(
    "--job-name", "--input", STORE_OPTION_GROUP, "--table", "--load-time", "--output"
)
def staging_refresh(ctx: Run) -> None:
    """Overwrite a staging table with the contents of CSV files."""
    load_args = (ctx.args.job_name, ctx.landing, ctx.store, ctx.table)
    _report_rejected_rows(ctx, loads.refresh_staging(*load_args, ctx.load_time))


@command(
    "--job-name", "--input", STORE_OPTION_GROUP, "--table", "--run-time", "--output"
)
def staging_retry(ctx: Run) -> None:
    """Retry a staging run, replacing any rows it previously wrote."""
    load_args = (ctx.args.job_name, ctx.landing, ctx.store, ctx.table)
    _report_rejected_rows(ctx, loads.retry_staging(*load_args, ctx.args.run_time))


@command("--input", STORE_OPTION_GROUP, "--table", "--load-time")
def append_new(ctx: Run) -> None:
    """Append only the rows that are not already in a staging table."""
    appended_count = loads.append_new_rows(
        ctx.landing, ctx.store, ctx.table, ctx.load_time
    )
    log.info("%d rows were new", appended_count)


@command("--input", STORE_OPTION_GROUP, "--table", "--load-time")
def replace_area_years(ctx: Run) -> None:
    """Load CSV files, overwriting each area and year with the rows from its latest file."""
    listing_df = ctx.landing.listing()
    loads.replace_area_years(
        ctx.landing, listing_df, ctx.store, ctx.table, ctx.load_time
    )


@command("--data", STORE_OPTION_GROUP, "--table", "--load-time")
def merge_updates(ctx: Run) -> None:
    """Merge the corrections in unit_updates into a staging table."""
    loads.merge_updates(ctx.data("unit_updates"), ctx.store, ctx.table, ctx.load_time)


@command(
    "--input", STORE_OPTION_GROUP, "--table", "--columns", "--load-time", "--shared"
)
def raw_load(ctx: Run) -> None:
    """Load CSV files into a keyed raw table in strict mode, atomically per file.

    If any file fails, the others are still stored and the command exits with status 1.
    """
    columns = ctx.args.columns
    shared = ctx.args.shared
    loads.load_raw(
        ctx.landing, ctx.store, ctx.table, columns, ctx.load_time, shared=shared
    )


@command("--input", STORE_OPTION_GROUP, "--table", "--load-time", "--files-per-step")
def raw_backlog(ctx: Run) -> None:
    """Load files not yet in a raw table's ledger, oldest first. Safe to stop and rerun."""
    listing_df = ctx.landing.listing()
    files_per_step = ctx.args.files_per_step
    processed_count = loads.load_backlog(
        ctx.landing,
        listing_df,
        ctx.store,
        ctx.table,
        ctx.load_time,
        files_per_step=files_per_step,
    )
    log.info("%d files were settled", processed_count)


@command("--data", STORE_OPTION_GROUP, "--table", "--output")
def raw_backfill(ctx: Run) -> None:
    """Load the batches in backfill_rows with their existing keys, and list those that fail."""
    ctx.deliver(loads.load_batches(ctx.data("backfill_rows"), ctx.store, ctx.table))


@command("--input", STORE_OPTION_GROUP, "--table")
def quarantine_load(ctx: Run) -> None:
    """Load valid CSV records and quarantine invalid ones with a rejection reason."""
    counts = loads.load_with_quarantine(ctx.landing, ctx.store, ctx.table)
    log.info("%d records were accepted and %d quarantined", *counts)


@command(STORE_OPTION_GROUP, "--table", "--null-marks")
def quarantine_replay(ctx: Run) -> None:
    """Recover records that were quarantined only because of a suppression marker."""
    recovered_df = loads.replay_quarantine(ctx.store, ctx.table, ctx.args.null_marks)
    log.info("%d records were recovered", recovered_df.count())


@command("--input", STORE_OPTION_GROUP, "--table", "--max-bad-percent", "--output")
def tolerant_load(ctx: Run) -> None:
    """Load valid records from files within the error threshold, and list each file's status."""
    max_bad_percent = ctx.args.max_bad_percent
    ctx.deliver(
        loads.load_within_limit(ctx.landing, ctx.store, ctx.table, max_bad_percent)
    )


@command("--input", STORE_OPTION_GROUP, "--table", "--checkpoint", "--load-time")
def stream_staging(ctx: Run) -> None:
    """Run the staging load over the files that have landed since the last run."""
    streaming.load_new_files(
        ctx.landing, ctx.store, ctx.table, ctx.checkpoint, ctx.load_time
    )


@command("--input", STORE_OPTION_GROUP, "--table", "--checkpoint", "--load-time")
def stream_raw(ctx: Run) -> None:
    """Run the raw load over the files that have landed since the last run."""
    streaming.load_new_files_raw(
        ctx.landing, ctx.store, ctx.table, ctx.checkpoint, ctx.load_time
    )


@command("--input", STORE_OPTION_GROUP, "--table", "--checkpoint", "--output")
def stream_totals(ctx: Run) -> None:
    """Add new files to the control totals per area and year, and list the totals."""
    streaming.keep_load_totals(ctx.landing, ctx.store, ctx.table, ctx.checkpoint)
    ctx.deliver(streaming.read_load_totals(ctx.store, ctx.table))


@command("--feed", STORE_OPTION_GROUP, "--table", "--checkpoint", "--output")
def stream_cells(ctx: Run) -> None:
    """Apply new corrections to the latest counts per cell, and list the cells."""
    streaming.keep_latest_cells(ctx.feed, ctx.store, ctx.table, ctx.checkpoint)
    ctx.deliver(streaming.read_latest_cells(ctx.store, ctx.table))


@command("--feed", "--data", STORE_OPTION_GROUP, "--table", "--checkpoint")
def stream_screen(ctx: Run) -> None:
    """Deduplicate and forward new corrections, withholding those with missing or unknown codes."""
    streaming.screen_updates(
        ctx.feed, *ctx.code_lists, ctx.store, ctx.table, ctx.checkpoint
    )


@command("--feed", STORE_OPTION_GROUP, "--table", "--checkpoint")
def stream_lateness(ctx: Run) -> None:
    """Add new corrections to the daily counts of deliveries, duplicates and late arrivals."""
    streaming.keep_daily_lateness(ctx.feed, ctx.store, ctx.table, ctx.checkpoint)


@command(STORE_OPTION_GROUP, "--table", "--start", "--end")
def undo(ctx: Run) -> None:
    """Move the rows loaded during a period from a raw table to its archive."""
    log.info(
        "%d rows were archived",
        maintenance.undo_loads(ctx.store, ctx.table, ctx.period),
    )


@command(STORE_OPTION_GROUP, "--table", "--start", "--end")
def restore(ctx: Run) -> None:
    """Restore a period's archived loads to a raw table."""
    log.info(
        "%d rows were restored",
        maintenance.restore_loads(ctx.store, ctx.table, ctx.period),
    )


@command(STORE_OPTION_GROUP, "--table", "--target")
def remove_reloaded(ctx: Run) -> None:
    """Write a copy of a raw table, deduplicating rows that were loaded more than once."""
    retained_count = maintenance.remove_reloaded_rows(
        ctx.store.read(ctx.table), ctx.store, ctx.args.target
    )
    log.info("%d rows were kept", retained_count)


@command("--folder", "--table", "--file-bytes")
def compact(ctx: Run) -> None:
    """Compact a table's small files into larger ones."""
    maintenance.compact_table(ctx.folder, ctx.table, ctx.args.file_bytes)


@command("--folder", "--table")
def retire(ctx: Run) -> None:
    """Move superseded files out of a table's folder so plain Parquet readers do not see them."""
    ctx.folder.retire_replaced(ctx.table)


@command(STORE_OPTION_GROUP, "--table", "--data", "--to", "--target", "--years")
def publish(ctx: Run) -> None:
    """Publish the current cells of a raw table with their labels, partitioned by year."""
    raw_df = ctx.store.read(ctx.table)
    target_store = FolderStore(ctx.spark, ctx.args.to)
    target_table = ctx.args.target
    years = ctx.args.years
    published_count = maintenance.publish_by_year(
        raw_df, *ctx.code_lists, target_store, target_table, years
    )
    log.info("%d cells were published", published_count)


@command(STORE_OPTION_GROUP, "--table", "--to")
def export(ctx: Run) -> None:
    """Export a table as CSV files and verify that they round-trip unchanged."""
    export_csv(ctx.store.read(ctx.table), ctx.args.to)


@command(STORE_OPTION_GROUP, "--table", "--output")
def show(ctx: Run) -> None:
    """Show a stored table, or copy it to a plain Parquet folder."""
    ctx.deliver(ctx.store.read(ctx.table))


@command("--input", "--load-time", "--output")
def preview(ctx: Run) -> None:
    """Preview the schema and five rows of the staging load's output."""
    ctx.deliver(preview_staging(ctx.landing, ctx.load_time))


@command("--input", "--output")
def check_files(ctx: Run) -> None:
    """List each CSV file's size, dialect and header status, and whether it is a duplicate."""
    landing = ctx.landing
    listing_df = ctx.landing.listing()
    findings_df = deliveries.build_file_inventory(landing, listing_df)
    for check in (
        deliveries.file_dialects,
        deliveries.header_check,
        deliveries.duplicate_files,
    ):
        findings_df = findings_df.join(check(landing, listing_df), "file_id")
    ctx.deliver(findings_df.drop("object_key"))


@command("--input", "--output")
def check_fields(ctx: Run) -> None:
    """List every CSV field that violates the raw table's constraints."""
    ctx.deliver(deliveries.find_invalid_fields(ctx.landing))


@command("--input", "--load-time", "--output")
def check_lengths(ctx: Run) -> None:
    """List the CSV rows that exceed the staging table's length limits."""
    ctx.deliver(get_rejected_rows(ctx.landing.read_permissive(), ctx.load_time))


@command("--input", "--output")
def reconcile(ctx: Run) -> None:
    """Compare each file's row counts and control totals between the raw and staging loads."""
    ctx.deliver(load_modes.reconcile_load_modes(ctx.landing))


@command(PLAN_OPTION_GROUP, "--data", "--output")
def report(ctx: Run) -> None:
    """Run a predefined audit, report, model or trial load over a data folder."""
    ctx.deliver(discover_plans()[ctx.args.plan](ctx.spark, ctx.args.data))


def _report_rejected_rows(ctx: Run, staging_report: StagingReport) -> None:
    if staging_report.rows_refused:
        ctx.deliver(staging_report.refused)
