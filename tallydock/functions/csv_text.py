"""Column expressions for parsing and formatting CSV text.

In standard parsing, any double quote opens or closes a quoted section, and a doubled quote is a
literal. Permissive parsing only recognizes quoting at the start of a field and never spans lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallydock.schemas import ColumnSpec, TableSpec

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'
_PERMISSIVE_FIELD = r'\G((?:"[^"]*+"?+)?+[^,]*+),?+'
_PERMISSIVE_QUOTED_FIELD = r'\A"([^"]*+)"?+\z'
_ENDS_AFTER_INNER_QUOTES = r'(?<![^,])"[^",]*+"" ++[^ ",]"\z'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    # Slice bytes rather than characters to preserve any invalid UTF-8.
    stripped = line.cast("binary").substr(lit(1), octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def has_invalid_bytes(line: Column) -> Column:
    """Check whether a line contains invalid UTF-8 or a NUL, which databases reject in text."""
    return ~is_valid_utf8(line) | line.contains("\0")


def is_blank(line: Column) -> Column:
    return ltrim(line).isin("", "\r")


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, which toggles the quoting state."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return quote_count.bitwiseAND(1) == 1


def split_fields(record: Column) -> Column:
    """Split a record with balanced quotes. An empty field is null; ``""`` is an empty string."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(nullif(field, lit("")), _QUOTED_SECTION, "$1")
        return replace(unquoted, lit('""'), lit('"'))

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return transform(raw_fields, unquote)


def split_fields_permissive(line: Column) -> Column:
    """Split a line into any number of raw fields. Quoted fields may contain commas."""
    # Spark's CSV reader appends a quote to a last field like "a"" b". Match data loaded with it.
    patched_line = regexp_replace(line, _ENDS_AFTER_INNER_QUOTES, '$0"')
    raw_fields = regexp_extract_all(patched_line, lit(_PERMISSIVE_FIELD), 1)
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote_permissive_field(field: Column) -> Column:
    """Unquote a field from :func:`split_fields_permissive`, returning null if the result is empty.

    Fields with embedded quotes are left unchanged.
    """
    unquoted = when(
        field.startswith('"'), regexp_replace(field, _PERMISSIVE_QUOTED_FIELD, "$1")
    )
    return when(~field.isin("", '"', '""'), unquoted.otherwise(field))


def format_record(table_spec: TableSpec) -> Column:
    """Format a table's columns as a CSV record, quoting only where needed to round-trip."""
    return concat_ws(
        ",", *[coalesce(_format_field(c), lit("")) for c in table_spec.columns]
    )


def is_plain_record(line: Column, table_spec: TableSpec) -> Column:
    """Check with one regex whether a line is a complete, valid record that splits on every comma.

    Nearly all lines take this fast path. Only the rest need field-by-field parsing.
    """
    return line.rlike(
        r"\A" + ",".join(map(_plain_field_regex, table_spec.columns)) + r"\z"
    )


def split_plain_record(line: Column) -> Column:
    """Split a line that satisfies :func:`is_plain_record` into fields."""
    return split(replace(line, lit('"')), ",")


def cast_plain_fields(fields: Column, table_spec: TableSpec) -> list[Column]:
    """Cast the fields from :func:`split_plain_record` to the table's column types."""
    return [
        nullif(fields[i], lit("")).cast(column.type).alias(column.name)
        for i, column in enumerate(table_spec.columns)
    ]


def _format_field(column: ColumnSpec) -> Column:
    value = col(column.name)
    if column.type != "string":
        return value.cast("string")
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when((value == "") | value.rlike('[",\r\n]'), quoted).otherwise(value)


def _plain_field_regex(column: ColumnSpec) -> str:
    if column.type == "string":
        max_length = column.max_length or ""
        return rf'(?:[^",]{{0,{max_length}}}+|"[^",]{{1,{max_length}}}+")'
    return '(?:[0-9]{0,9}+|"[0-9]{1,9}+")' if column.is_integer else ""
