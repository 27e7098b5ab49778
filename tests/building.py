"""Helpers for building DataFrames, CSV files and data folders from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock import LandingFolder, LineArchive
from tallydock.sources.tables import SCHEMAS

HEADER = "anzsic06,Area,year,geo_count,ec_count"
MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day) for day in (6, 7, 8))


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows), ddl)


def table(name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(SCHEMAS[name], rows)


def listing(arrival_times: Mapping[int, datetime]) -> DataFrame:
    return table(
        "csv_files",
        [(file_id, f"{file_id}.csv", ts) for file_id, ts in arrival_times.items()],
    )


def make_csv_text(*lines: str) -> str:
    """Return CSV text with the standard header followed by ``lines``."""
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def make_line_rows(files: Mapping[int, str]) -> list[tuple]:
    """Return ``csv_lines`` rows for ``files``, in reverse order with gaps in the line numbers."""
    return [
        (file_id, index * index - 3, line)
        for file_id, text in files.items()
        for index, line in enumerate(text.split("\n")[:-1])
    ][::-1]


def archive(files: Mapping[int, str]) -> LineArchive:
    return LineArchive(table("csv_lines", make_line_rows(files)))


def land(folder: Path, files: Mapping[int, str]) -> LandingFolder:
    """Write files to a landing folder, encoding each file's id in its name."""
    folder.mkdir(exist_ok=True)
    for file_id, text in files.items():
        (folder / f"units (ā+b) {file_id}.csv").write_bytes(
            text.encode(errors="surrogateescape")
        )
    return LandingFolder(
        SparkSession.active(),
        str(folder),
        identify=lambda path: regexp_extract(path, r"(-?\d+)\.csv$", 1).try_cast(
            "long"
        ),
    )


def land_in_parts(
    folder: Path, files: Mapping[int, str], lines_per_part: int
) -> LandingFolder:
    """Like :func:`land`, but split each file into numbered part files."""
    folder.mkdir(exist_ok=True)
    for file_id, text in files.items():
        lines = [f"{line}\n" for line in text.split("\n")[:-1]]
        for part, start in enumerate(range(0, len(lines), lines_per_part)):
            content = "".join(lines[start : start + lines_per_part])
            (folder / f"{file_id}.csv.{part}").write_bytes(content.encode())
    return LandingFolder(
        SparkSession.active(),
        str(folder),
        identify=lambda path: regexp_extract(path, r"(-?\d+)\.csv", 1).try_cast("long"),
        part_number=lambda path: substring_index(path, ".", -1),
    )


def write_data_folder(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
