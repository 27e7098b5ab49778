"""A pure-Python, character-by-character reference CSV parser for verifying the Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Record(NamedTuple):
    text: str
    fields: tuple
    fault: str | None


def parse_strict_records(content: str) -> list[Record]:
    """Parse CSV content into records, skipping the header."""
    return list(_split(content.replace("\r\n", "\n")))[1:]


def refusal(record: Record) -> str | None:
    """Return the reason the raw table would reject a record, or None if it is valid."""
    if record.fault:
        return record.fault
    if any(code[100:].strip(" ") for code in record.fields[:2] if code):
        return "too_long"
    for value in record.fields[2:]:
        if value is None:
            continue
        if not re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
            return "not_integer"
        if not -(2**31) <= int(value) < 2**31:
            return "out_of_range"
    return None


def stored_values(record: Record) -> tuple:
    codes = [code and code[:100] for code in record.fields[:2]]
    return *codes, *(value and int(value) for value in record.fields[2:])


def expected_raw_rows(files: Mapping[int, str]) -> list[tuple]:
    """Return sorted ``(file_id, record_no, *values)`` rows for files with no invalid records."""
    return [
        (file_id, record_no, *stored_values(record))
        for file_id, content in sorted(files.items())
        if not any(map(refusal, records := parse_strict_records(content)))
        for record_no, record in enumerate(records, start=1)
    ]


def _split(content: str) -> Iterator[Record]:
    text = ""
    fields = [None]
    in_quotes = False
    prev_char = ""
    for char in content:
        text += char
        if char == '"':
            in_quotes = not in_quotes
            fields[-1] = (fields[-1] or "") + (
                '"' if in_quotes and prev_char == '"' else ""
            )
        elif in_quotes or char not in ",\n":
            fields[-1] = (fields[-1] or "") + char
        elif char == ",":
            fields.append(None)
        else:
            is_valid = len(fields) == 5
            yield (
                Record(text[:-1], tuple(fields), None)
                if is_valid
                else _make_invalid_record(text, "field_count")
            )
            text, fields = "", [None]
        prev_char = char
    if in_quotes:
        yield _make_invalid_record(text, "open_quote")


def _make_invalid_record(text: str, reason: str) -> Record:
    return Record(text[:-1], (None,) * 5, reason)
