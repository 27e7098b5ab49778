"""Tests for strict CSV parsing and field validation. The malformed CSV data is synthetic."""

from random import Random

import pytest

from tallydock.audits.deliveries import build_file_inventory, find_invalid_fields
from tallydock.errors import MalformedCsvError, VerificationError
from tallydock.sources import read_strict, require_well_formed
from tests.building import HEADER, make_csv_text, listing
from tests.comparison import assert_rows, collect_rows
from tests.csv_model import parse_strict_records

NULL_FIELDS = (None,) * 5


def make_fuzzed_csv(rng, line_count):
    """Generate CSV text that mixes valid records with randomly quoted and delimited lines."""
    tokens = ['"', '""', ",", ",", ",", ",", "7", "é", "\\", " "]
    lines = [
        (
            "".join(rng.choices(tokens, k=rng.randrange(12)))
            + rng.choice(["", "", "\r"])
            if rng.random() < 0.4
            else f"A,X{line_index},2024,1,2"
        )
        for line_index in range(line_count)
    ]
    return "".join(f"{line}\n" for line in lines)


def test_fields_follow_standard_quoting(source):
    cases = {
        "A, X ,,1,2": ("A", " X ", None, "1", "2", None),
        '"","a,b","a""b",a"b,c"d,\\': ("", "a,b", 'a"b', "ab,cd", "\\", None),
        'A,"two\r\nlines","""",1,2\r': ("A", "two\nlines", '"', "1", "2", None),
        'A,"x\nB,Y,2024,1,2\n",1,2,3': ("A", "x\nB,Y,2024,1,2\n", "1", "2", "3", None),
        '"a\\",X,,,': ("a\\", "X", None, None, None, None),
        "": (*NULL_FIELDS, "field_count"),
        "A,X,2024,1,2,": (*NULL_FIELDS, "field_count"),
        'A,"X,2024,1,2\nB,Y,2024,1,2': (*NULL_FIELDS, "open_quote"),
    }
    expected = [
        (1, record_num, *row) for record_num, row in enumerate(cases.values(), start=1)
    ]
    assert_rows(read_strict(source({1: make_csv_text(*cases)})), expected)


def test_records_spanning_task_boundaries_match_reference_parser(source, many_tasks):
    rng = Random(1)
    files = {
        file_id: make_fuzzed_csv(rng, size)
        for file_id, size in enumerate([900, 1, 40, 70])
    }
    csv_source = source(files)
    assert (
        csv_source.blocks().filter("file_id = 0").select("block").distinct().count() > 3
    )
    expected = [
        (file_id, record_num, *record.fields, record.fault)
        for file_id, content in files.items()
        for record_num, record in enumerate(parse_strict_records(content), start=1)
    ]
    assert_rows(read_strict(csv_source), expected)


def make_long_multiline_records():
    """Return valid and invalid records up to hundreds of lines long, some embedding CSV rows."""
    blank_lines = "\n " * 400
    csv_lines = "\nA,X,2024,1,2" * 400
    return [
        f'A,"X{csv_lines}",2024,1,2',
        f'A,X,"{blank_lines}2024{blank_lines}",1,"2{blank_lines}"',
        f'A,X,"{blank_lines}\n20{blank_lines}\n24\n",1,2',
        f'A,X,"{blank_lines}\n9999999999\n","{csv_lines}",2',
        'A,"X\nA,X,2024,1,2\n",2024,1,2',
        f'A,"X{csv_lines}\n",2024,"{csv_lines}",2',
        f'A,"X{csv_lines}' + '\n"a,b"' * 400 + '\n",2024,1,2',
        "B,Y,2024,3,4",
        f'A,"stray{csv_lines}',
    ]


def test_inconsistent_match_counts_fail_verification(landing, monkeypatch):
    monkeypatch.setattr(
        "tallydock.sources.records.earlier_matches", lambda _, position: position
    )
    with pytest.raises(VerificationError):
        read_strict(
            landing({1: make_csv_text('A,"two\nlines",2024,1,2', "B,Y,2024,3,4")})
        )


def test_detects_file_modified_between_scans(landing):
    records_df = read_strict(landing({1: make_csv_text("A,X,2024,1,234")}))
    landing({1: make_csv_text(",,,,", ",,,,", ",,,,")})
    with pytest.raises(Exception, match="file 1 changed"):
        records_df.collect()


def test_parses_last_line_without_trailing_newline(landing):
    records_df = read_strict(landing({1: f"{HEADER}\nA,X,2024,1,2"}))
    assert_rows(records_df, [(1, 1, "A", "X", "2024", "1", "2", None)])


def test_long_field_is_not_truncated(source):
    area_code = 'a,"b"\n' * 40_000
    escaped_code = area_code.replace('"', '""')
    records_df = read_strict(source({1: make_csv_text(f'A,"{escaped_code}",2024,1,2')}))
    assert collect_rows(records_df, "Area") == [(area_code,)]


def test_require_well_formed_reports_first_malformed_record(landing):
    valid_df = require_well_formed(
        read_strict(landing({1: make_csv_text("A,X,2024,1,2")}))
    )
    assert_rows(valid_df, [(1, 1, "A", "X", "2024", "1", "2")])
    with pytest.raises(MalformedCsvError, match="file 2, record 2: field_count"):
        require_well_formed(
            read_strict(landing({2: make_csv_text("A,X,2024,1,2", "A,X", '"')}))
        )
