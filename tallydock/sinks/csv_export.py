"""Export rows as CSV in the source file layout so that they can be reloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from tallydock.errors import VerificationError
from tallydock.filesystem import escape_glob
from tallydock.functions.csv_text import format_record
from tallydock.functions.keys import as_text, fingerprint_aggregates
from tallydock.schemas import CSV_HEADER, UNITS
from tallydock.scratch import scratch_scope
from tallydock.sources.deliveries import LandingFolder
from tallydock.sources.strict import read_strict

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character. Using a comma adds
    # no extra quoting, since fields containing one are quoted anyway.
    "comment": ",",
}


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write the data columns to a new folder as CSV with headers, and verify the round trip.

    Returns ``df`` with a ``record_text`` column holding the CSV record written for each row.
    """
    df.select(*UNITS.names).toDF(*CSV_HEADER).write.options(**_CSV_WRITE_OPTIONS).csv(
        folder
    )
    verify_export(df, folder)
    return df.withColumn("record_text", format_record(UNITS))


def verify_export(df: DataFrame, folder: str) -> None:
    """Raise ``VerificationError`` unless a strict read of ``folder`` matches the values in ``df``.

    The only difference allowed is CRLF becoming LF, since CSV readers treat the carriage return
    as part of the line ending.
    """
    normalized_cols = [
        replace(as_text(name), lit("\r\n"), lit("\n")) for name in UNITS.names
    ]
    fingerprint_exprs = fingerprint_aggregates(CSV_HEADER)
    expected = (
        df.select(*normalized_cols).toDF(*CSV_HEADER).agg(*fingerprint_exprs).first()
    )
    with scratch_scope():
        exported_df = read_strict(LandingFolder(df.sparkSession, escape_glob(folder)))
        actual = exported_df.agg(*fingerprint_exprs).first()
    if actual != expected:
        raise VerificationError(
            f"the {actual.row_count} records in {folder} differ from the {expected.row_count} rows"
        )
