"""Tests for the permissive CSV scan and file-level checks. Malformed CSV text is synthetic."""

import gzip
import os
from datetime import datetime

from tallydock import LandingFolder
from tallydock.audits.deliveries import (
    file_dialects,
    build_file_inventory,
    header_check,
)
from tallydock.audits.load_modes import find_silent_nulls
from tests.building import HEADER, MONDAY, make_csv_text, listing
from tests.comparison import assert_rows


def test_permissive_scan_accepts_malformed_lines(source):
    cases = {
        "A,X,2024,96,130": ("A", "X", 2024, 96, 130),
        'A,"",,1,': ("A", None, None, 1, None),
        "A,X,20x4,2147483648,1.5": ("A", "X", None, None, None),
        "A, X , 2024 ,-1,+2": ("A", " X ", None, -1, 2),
        'A,"X,1","02024"': ("A", "X,1", 2024, None, None),
        'A,"X""1",2024,1,2,9': ("A", '"X""1"', 2024, 1, 2),
        'A,"X,2024,1,2': ("A", "X,2024,1,2", None, None, None),
        "# a note\r": ("# a note", None, None, None, None),
        ",,,,": (None,) * 5,
        "A,X,2024,1,2" + ",9" * 21_000: ("A", "X", 2024, 1, 2),
        '"A",X,2024,1,2' + ',"9"' * 21_000: ("A", "X", 2024, 1, 2),
        'A,"a"" b",1': ("A", '"a"" b"', 1, None, None),
        'A,"a"" b"': ("A", '"a"" b""', None, None, None),
        'a"b, "c,d"': ('a"b', ' "c', None, None, None),
        HEADER: ("anzsic06", "Area", None, None, None),
    }
    files = {1: "\n  \n" + make_csv_text(*cases, "", "  \r"), 2: "any header\n"}
    assert_rows(source(files).read_permissive(), [(1, *row) for row in cases.values()])


def test_file_selection_is_exact_above_max_named_files(landing, monkeypatch):
    monkeypatch.setattr("tallydock.sources.deliveries.MAX_NAMED_FILES", 1)
    files = landing(
        {file_id: make_csv_text(f"A,X,{file_id},1,2") for file_id in range(4)}
    )
    selected_files = files.only(listing({1: MONDAY, 3: MONDAY}))
    assert_rows(
        selected_files.read_permissive().select("file_id", "year"), [(1, 1), (3, 3)]
    )


def test_peek_skips_headers_when_most_files_are_header_only(source):
    files = {file_id: make_csv_text() for file_id in range(150)} | {
        0: make_csv_text("A,X,2024,1,2")
    }
    for limit in (1, 5):
        assert_rows(source(files).peek(limit), [(0, "A", "X", 2024, 1, 2)])


def test_header_check_classifies_headers(source):
    files = {
        1: f"\ufeff{HEADER}\r\n",
        2: ' ANZSIC06,"area",year,geo_count,ec_count\n',
        3: "\nArea,anzsic06,year,geo_count,ec_count\n",
        4: "anzsic06,year,year,geo_count,\n",
        5: " \n",
    }
    assert_rows(
        header_check(source(files), listing(dict.fromkeys(files, MONDAY))),
        [
            (1, "exact", 5, ""),
            (2, "restyled", 5, ""),
            (3, "reordered", 5, ""),
            (4, "mismatch", 5, "Area,ec_count"),
            (5, "empty", 0, HEADER),
        ],
    )


def test_detects_csv_dialects(source):
    files = {1: "a;b\r\n1,5;2\r\n", 2: '# a note\n\r\na,"b\n', 3: "a\n"}
    assert_rows(
        file_dialects(source(files), listing(dict.fromkeys([1, 2, 3, 4], MONDAY))),
        [
            (1, "semicolon", "crlf", 0, 0, False),
            (2, "comma", "mixed", 1, 1, True),
            (3, None, "lf", 0, 0, False),
            (4, None, None, 0, 0, False),
        ],
    )


def test_file_inventory_counts_every_byte(landing, many_tasks):
    files = {1: "\ufefflongest\r\nā\r\n", 2: "", 3: "\n", 4: "😀,x\n" * 2000}
    inventory_df = build_file_inventory(
        landing(files), listing(dict.fromkeys(files, MONDAY))
    )
    assert_rows(
        inventory_df.select("file_id", "line_count", "byte_count", "longest_line"),
        [(1, 2, 16, 9), (2, 0, 0, None), (3, 1, 1, 0), (4, 2000, 14000, 3)],
    )


def test_files_are_listed_recursively_from_uri_and_identified_by_path(spark, tmp_path):
    path = tmp_path / "2024-01" / "units [final] 100%+.csv.gz"
    path.parent.mkdir()
    path.write_bytes(gzip.compress(make_csv_text("A,X,2024,1,2").encode()))
    (tmp_path / "empty ā.csv").touch()
    os.utime(path, (86_400, 86_400))
    landing = LandingFolder(spark, f"file://{tmp_path}")
    assert_rows(
        landing.listing().drop("object_key"),
        [
            (f"file:{path}", datetime(1970, 1, 2)),
            (f"file:{tmp_path}/empty ā.csv", None),
        ],
    )
    for source in (landing, landing.only(landing.listing())):
        assert_rows(source.read_permissive(), [(f"file:{path}", "A", "X", 2024, 1, 2)])
