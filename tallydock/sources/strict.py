"""Strict CSV reader: standard quoting, nulls distinct from empty strings, and no silent errors.

Spark's ``FAILFAST`` mode is not sufficient. It skips blank lines, accepts a file that ends
inside a quoted field, and only validates the columns that a query references.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    size,
    when,
)

from tallydock.errors import MalformedCsvError
from tallydock.functions.csv_text import split_fields
from tallydock.schemas import CSV_HEADER, text_layout
from tallydock.scratch import materialize_lookup, materialize, materialize_measured
from tallydock.sources.deliveries import CsvSource
from tallydock.sources.record_texts import build_validation_texts, build_full_texts
from tallydock.sources.records import RECORD_KEY, Records, split_records


def read_strict(source: CsvSource, columns: Sequence[str] = CSV_HEADER) -> DataFrame:
    """Return ``file_id``, ``record_no``, the fields and ``fault`` for every non-header record.

    Fields map to ``columns`` by position, as untrimmed strings. ``fault`` is null for a well-formed
    record, ``open_quote`` if the file ends inside a quoted field and ``field_count`` if there are
    too few or too many fields. The fields of a malformed record are null.
    """
    records = split_records(source.blocks(), text_layout(columns))
    return records.plain.unionByName(
        parse_irregular_records(records, columns), allowMissingColumns=True
    )


def parse_irregular_records(records: Records, columns: Sequence[str]) -> DataFrame:
    """Parse each irregular record into its full field values, or report its ``fault``.

    A long record is only reassembled in full once it is known to be well formed.
    """
    lines_df = records.closed_lines
    needs_full_text = col("abridged") & isnull("fault")
    parsed_df = with_fields(
        build_validation_texts(lines_df, text_layout(columns)), columns
    ).drop("record_text")
    parsed_df, metrics = materialize_measured(
        parsed_df, incomplete=bool_or(needs_full_text)
    )
    complete_df = parsed_df.filter(~needs_full_text).drop("abridged")
    if not metrics["incomplete"]:
        return complete_df
    truncated_keys_df = materialize_lookup(
        parsed_df.filter(needs_full_text).select(*RECORD_KEY, "fault")
    )
    full_texts_df = build_full_texts(
        materialize(lines_df.join(truncated_keys_df, RECORD_KEY)), "fault"
    )
    return complete_df.unionByName(
        with_fields(full_texts_df, columns).drop("record_text")
    )


def with_fields(texts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``record_text`` into string ``columns`` and flag a wrong field count in ``fault``."""
    fields, fault = col("_fields"), col("fault")
    # The generator blocks predicate pushdown, which would repeat the split for each filter.
    split_expr = explode(array(split_fields(when(fault.isNull(), col("record_text")))))
    return (
        texts_df.withColumn("_fields", split_expr)
        .withColumn(
            "fault", coalesce(fault, when(size(fields) != len(columns), "field_count"))
        )
        .withColumn("_fields", when(fault.isNull(), fields))
        .withColumns({name: fields[i] for i, name in enumerate(columns)})
        .drop("_fields")
    )


def require_well_formed(records_df: DataFrame) -> DataFrame:
    """Return the output of :func:`read_strict` without ``fault``, or raise on a malformed record.

    The check runs eagerly on all records, so no later projection, filter or limit can hide errors.
    """
    malformed_df = records_df.filter(col("fault").isNotNull())
    first_error = (
        malformed_df.select("file_id", "record_no", "fault")
        .orderBy("file_id", "record_no")
        .first()
    )
    if first_error:
        raise MalformedCsvError(
            f"file {first_error.file_id}, record {first_error.record_no}: {first_error.fault}"
        )
    return records_df.drop("fault")
