"""Shared CLI options and the job context built from them."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallydock.loads.quarantine import MAX_BAD_PERCENT, SUPPRESSION_MARKS
from tallydock.loads.raw import FILES_PER_STEP
from tallydock.maintenance.compaction import TARGET_FILE_BYTES
from tallydock.plans import discover_plans
from tallydock.schemas import DATA_COLUMNS
from tallydock.sinks import DatabaseStore, FolderStore, Period, Store
from tallydock.sinks.database import MAX_CONNECTIONS
from tallydock.sources import LandingFolder
from tallydock.sources.tables import read_table
from tallydock.streaming import stream_updates

# Expands to the mutually exclusive --folder and --database options, for commands that support both.
STORE_OPTION_GROUP = "store"
PLAN_OPTION_GROUP = "plan"

_MAX_DISPLAY_ROWS = 50
_TIME_OPTION_KWARGS = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
_OPTIONS = {
    "--job-name": {
        "required": True,
        "help": "the name of the run in Spark and in the log",
    },
    "--input": {"required": True, "help": "a CSV file, a folder of them or a glob"},
    "--feed": {
        "required": True,
        "help": "the folder in which corrections land as Parquet files",
    },
    "--data": {
        "required": True,
        "help": "the folder that holds each input table as NAME.parquet",
    },
    "--folder": {"required": True, "help": "the folder that holds the Parquet tables"},
    "--table": {"required": True, "help": "the table to work on"},
    "--target": {"required": True, "help": "the table to write the result to"},
    "--to": {"required": True, "help": "the folder to write into"},
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for the progress between runs",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: show its first rows)"
    },
    "--load-time": {
        **_TIME_OPTION_KWARGS,
        "help": "the time to stamp rows with, in UTC (default: now)",
    },
    "--run-time": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "the load time of the run to repeat",
    },
    "--start": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "the first load time of the period",
    },
    "--end": {
        **_TIME_OPTION_KWARGS,
        "required": True,
        "help": "the first load time after the period",
    },
    "--columns": {
        "nargs": "+",
        "default": DATA_COLUMNS,
        "help": "the column for each CSV field",
    },
    "--by-header": {
        "action": "store_true",
        "help": "bind fields by header name, not by position",
    },
    "--shared": {
        "action": "store_true",
        "help": "allow other loads into the table meanwhile",
    },
    "--files-per-step": {
        "type": int,
        "default": FILES_PER_STEP,
        "help": "the files in one commit",
    },
    "--max-bad-percent": {
        "type": float,
        "default": MAX_BAD_PERCENT,
        "help": "the limit per file",
    },
    "--null-marks": {
        "nargs": "+",
        "default": SUPPRESSION_MARKS,
        "help": "counts to read as null",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim for",
    },
    "--years": {
        "nargs": "+",
        "type": int,
        "help": "the years to replace (default: all)",
    },
}


def add_options(parser: argparse.ArgumentParser, names: Iterable[str]) -> None:
    for name in names:
        if name == STORE_OPTION_GROUP:
            _add_store_options(parser)
        elif name == PLAN_OPTION_GROUP:
            _add_plan_options(parser)
        else:
            parser.add_argument(name, **_OPTIONS[name])


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--folder", help=_OPTIONS["--folder"]["help"])
    store_group.add_argument(
        "--database", help="the JDBC URL of the database that holds the tables"
    )
    parser.add_argument(
        "--connection", type=Path, help="a JSON file of JDBC properties"
    )
    parser.add_argument(
        "--max-connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="how many tasks may connect",
    )


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    plans = discover_plans()
    parser.add_argument(
        PLAN_OPTION_GROUP, choices=plans, metavar="PLAN", help="one of the plans below"
    )
    help_entries = [
        f"  {name}\n      {inspect.getdoc(plan)}" for name, plan in plans.items()
    ]
    parser.epilog = "\n".join(["plans:", *help_entries])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed command-line arguments for a job."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self.args.input)

    @property
    def feed(self) -> DataFrame:
        return stream_updates(self.spark, self.args.feed)

    @property
    def folder(self) -> FolderStore:
        return FolderStore(self.spark, self.args.folder)

    @property
    def store(self) -> Store:
        if self.args.database is None:
            return self.folder
        # Read properties from a file to keep the password out of process lists and scheduler logs.
        jdbc_properties = (
            json.loads(self.args.connection.read_text()) if self.args.connection else {}
        )
        return DatabaseStore(
            self.spark, self.args.database, jdbc_properties, self.args.max_connections
        )

    @property
    def table(self) -> str:
        return self.args.table

    @property
    def load_time(self) -> datetime | None:
        return self.args.load_time

    @property
    def checkpoint(self) -> str:
        return self.args.checkpoint

    @property
    def period(self) -> Period:
        return Period(self.args.start, self.args.end)

    @property
    def code_lists(self) -> tuple[DataFrame, DataFrame]:
        return self.data("industries"), self.data("areas")

    def data(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def deliver(self, result_df: DataFrame) -> None:
        """Write ``result_df`` as Parquet to ``--output`` if set, or show its schema and first rows."""
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.printSchema()
            result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
