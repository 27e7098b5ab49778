"""Validation and casting of text under SQL's rules for INTEGER, VARCHAR(n) and TIMESTAMP."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    rtrim,
    substring,
    translate,
    when,
)

from tallydock.schemas import ColumnSpec

_PADDED_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_BARE_INTEGER = r"\A[+-]?[0-9]++\z"


def validation_error(text: Column, column: ColumnSpec) -> Column:
    """Return an error code if ``text`` is invalid for ``column``, else null. Null is valid."""
    cast_fails = text.isNotNull() & text.try_cast(column.type).isNull()
    if column.is_integer:
        return when(~text.rlike(_PADDED_INTEGER), "not_integer").when(
            cast_fails, "out_of_range"
        )
    if column.max_length is not None:
        return when(_exceeds_max_length(rtrim(text), column.max_length), "too_long")
    return when(cast_fails, "wrong_type")


def cast_to_column_type(text: Column, column: ColumnSpec) -> Column:
    """Cast validated text to the type of ``column``, truncating excess trailing spaces."""
    if column.max_length is None:
        return text.try_cast(column.type)
    truncated = substring(text, 1, column.max_length)
    return when(_exceeds_max_length(text, column.max_length), truncated).otherwise(text)


def parse_unpadded_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, returning null if it is invalid or padded."""
    return when(text.rlike(_BARE_INTEGER), text.try_cast("int"))


def ascii_upper(text: Column) -> Column:
    """Uppercase only a to z, so that non-ASCII letters never map to ASCII ones."""
    return translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def resolve_load_time(load_time: datetime | None = None) -> datetime:
    """Return the load timestamp for a whole run as naive UTC, defaulting to the current time."""
    return as_utc(load_time or datetime.now(timezone.utc))


def as_utc(instant: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        instant.astimezone(timezone.utc).replace(tzinfo=None)
        if instant.tzinfo
        else instant
    )


def timestamp_literal(instant: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of session and system time zones."""
    return lit(as_utc(instant).isoformat(sep=" ")).cast("timestamp_ntz")


def _exceeds_max_length(text: Column, max_length: int) -> Column:
    # Check the cheap byte length first to avoid counting code points in short strings.
    return (octet_length(text) > max_length) & (length(text) > max_length)
