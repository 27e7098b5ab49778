"""Reassemble irregular CSV records from their lines.

A stray quote can make one record span most of a huge file. Records are therefore validated on a
bounded subset of their lines, and only concatenated in full when the text itself is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    is_valid_utf8,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tallydock.errors import MalformedCsvError
from tallydock.functions.csv_text import split_fields, has_unbalanced_quotes
from tallydock.schemas import TableSpec
from tallydock.sources.records import RECORD_KEY

# Maximum size of a single value in Spark.
MAX_VALUE_BYTES = 2**31 - 1024

# High enough that typical records are not truncated and so need no second pass.
_MIN_LINES_KEPT = 100


def build_validation_texts(lines_df: DataFrame, layout: TableSpec) -> DataFrame:
    """Build a ``record_text`` of few lines with the same errors and stored values as each record.

    The text is the full record unless ``abridged`` is true. For a record that is unterminated at
    the end of its file, the text is null and ``fault`` is ``open_quote``.

    A record's inner lines fall into a few kinds, and the first ``max_lines`` of each give the same
    result as all of them. That many lines with delimiters produce too many fields. That many with
    content overflow or invalidate a field, leaving earlier fields intact. Any number of blank lines
    may pad a numeric field, but that many in a row overflow a text field.
    """
    max_lines = max(
        sum((c.max_length or 0) + 2 for c in layout.columns), _MIN_LINES_KEPT
    )
    kind = col("kind")
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("line_no")

    def limit_per_group(df: DataFrame, *group_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*RECORD_KEY, *group_cols).orderBy("line_no")
        )
        return df.withColumn("place", row_number).filter(col("place") <= max_lines)

    truncated_df = (
        lines_df.filter(~(col("is_open") & col("continues")))
        .withColumn("kind", _classify_line(col("text")))
        .transform(limit_per_group, kind, when(kind == "blank", col("line_no")))
        .withColumn("run", count_if(kind != "blank").over(record_window))
        .transform(limit_per_group, col("run"))
    )
    return truncated_df.groupBy(*RECORD_KEY).agg(
        when(~bool_or("is_open"), _joined()).alias("record_text"),
        when(bool_or("is_open"), "open_quote").alias("fault"),
        (F.max("line_no") - F.min("line_no") >= count("*")).alias("abridged"),
    )


def build_full_texts(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build each record's full ``record_text``, keeping the ``passthrough_cols`` its lines share.

    Sizes are checked first, so a record too large for a single value raises before any text is
    concatenated.
    """
    sizes_df = lines_df.groupBy(*RECORD_KEY).agg(
        F.sum(octet_length("text") + 1).alias("size")
    )
    if oversized := sizes_df.filter(col("size") > MAX_VALUE_BYTES).first():
        raise MalformedCsvError(
            f"file {oversized.file_id}, record {oversized.record_no}: {oversized.size} bytes do not fit one value"
        )
    return lines_df.groupBy(*RECORD_KEY, *passthrough_cols).agg(
        _joined().alias("record_text")
    )


def _classify_line(text: Column) -> Column:
    # An inner line starts and ends inside a quoted field. Wrapping it in quotes reproduces that.
    fields = split_fields(concat(lit('"'), text, lit('"')))
    return (
        when(~col("continues") | has_unbalanced_quotes(text), "outer")
        .when(~is_valid_utf8(text), "invalid")
        .when(size(fields) > 1, "parting")
        .when(fields[0].rlike(r"\A\s*+\z"), "blank")
        .otherwise("content")
    )


def _joined() -> Column:
    return concat_ws("\n", sort_array(collect_list(struct("line_no", "text")))["text"])
