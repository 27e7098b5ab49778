"""Small edge-case input tables. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.building import HEADER, make_line_rows

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

INDUSTRIES = [
    ("A", None, "Farming"),
    ("A1", "A", None),
    ("A11", "A1", "Sheep"),
    ("B", "unlisted", "Mining"),
    ("B1", "A11", "Moved"),
    ("C1", "C2", "In a loop"),
    ("C2", "C1", "In a loop"),
    ("D", "D", "Its own parent"),
    ("", "B", "Blank"),
]
AREAS = [
    ("X1", "North", "R1"),
    ("X2", "North", "R1"),
    ("X3", None, None),
    ("X_4", "South", "R2"),
    ("Ōtaki", "Ōtaki", "R2"),
    ("unused", "Nowhere", "R3"),
]

_EDGE_CASE_CODES = [
    None,
    "",
    " ",
    " x1 ",
    "a1",
    "NULL",
    "#1",
    "a,b",
    'a"b',
    "a\nb",
    "～",
    "😀" * 100,
]
_CODE_FIELDS = [
    "",
    '""',
    " X1 ",
    '"a,b"',
    '"a""b"',
    '"X1"',
    "😀" * 100,
    "x" * 100 + " " * 200,
]
_BAD_CODE_FIELDS = ["x" * 101, "😀" * 101, "y" * 3000]
_NUMBER_FIELDS = ["", "+2", "-1", "0002024", " 7 ", '"8"', str(INT_MIN), str(INT_MAX)]
_BAD_NUMBER_FIELDS = [
    "20x4",
    "1.5",
    '"1,234"',
    '""',
    "..",
    "S",
    '"S"',
    "s",
    "2147483648",
    "9" * 30,
]
_BAD_LINES = [
    "",
    "   ",
    "# a note",
    HEADER,
    "A,X1,2024",
    "A,X1,2024,1,2,3",
    "A;X1;2024;1;2",
]
_HEADERS = [
    *[HEADER] * 4,
    f"\ufeff{HEADER}",
    f"\n  \n{HEADER}",
    ' ANZSIC06 ,"area",Year,geo_count,ec_count',
    "Area,anzsic06,year,ec_count,geo_count",
    "anzsic06,Area,year,year,note,ec_count",
    "anzsic06;Area;year;geo_count;ec_count",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    files = make_edge_case_files(seed)
    keys = rng.sample([*range(-3, 500), *range(2**40, 2**40 + 50)], 400)
    raw_rows = [(key, *rng.values(), rng.maybe(rng.instant())) for key in keys]
    raw_rows += [
        (2**41 + i, *raw_rows[i % 3][1:6], datetime(2024, 3, 1 + i // 3))
        for i in range(8)
    ]
    updates = [rng.update(update_id) for update_id in range(-2, 400)]
    backfill_keys = [None, keys[0], *range(1000, 1060)]
    area_codes = [
        None,
        *(area[0] for area in AREAS),
        *"abcdefghijklmnopqrstuvwxyz",
        "",
        "😀",
        "～",
    ]
    return {
        "csv_lines": make_line_rows(files),
        "csv_files": [
            (file_id, f"in/[{file_id}] ā.csv", rng.instant())
            for file_id in range(1, 45)
        ],
        "raw_units": raw_rows,
        "unit_updates": updates + rng.choices(updates, k=80),
        "backfill_rows": [
            (
                rng.randrange(40),
                rng.choice(backfill_keys),
                *rng.values(),
                rng.maybe(rng.instant()),
            )
            for _ in range(90)
        ],
        "areas": AREAS,
        "area_changes": [
            (
                rng.choice(area_codes),
                rng.choice(area_codes),
                rng.maybe(rng.randint(2000, 2002)),
            )
            for _ in range(28)
        ],
        "industries": INDUSTRIES,
    }


def make_edge_case_files(seed: int = 0) -> dict[int, str]:
    """Return CSV contents keyed by file ID. About half the files contain a malformed record."""
    rng = _RandomDataGenerator(seed)
    files = {file_id: rng.file(flawed=file_id % 2 == 0) for file_id in range(-1, 36)}
    return files | {
        36: files[1],
        37: "\n".join(sorted(files[3].split("\n")[:-1])) + "\n",
        38: f"{HEADER}\n",
        39: "\n \r\n",
        40: f'{HEADER}\nA,X1,2024,1,2\nA,"cut off\nin quotes\n',
    }


class _RandomDataGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def instant(self) -> datetime:
        month_start = datetime(2024, self.choice([2, 7, 8, 9]), 1)
        return month_start + timedelta(microseconds=self.choice([-1, 0, 1]))

    def usual_values(self) -> tuple:
        codes = self.choice(INDUSTRIES[:8])[0], self.choice(AREAS[:5])[0]
        return *codes, self.randint(2019, 2024), self.randrange(3), self.randrange(3)

    def values(self) -> tuple:
        edge_case_numbers = [None, None, -1, 0, 1023, 1024, 2000, INT_MIN, INT_MAX]
        edge_cases = [_EDGE_CASE_CODES] * 2 + [edge_case_numbers] * 3
        return tuple(map(self.mostly, self.usual_values(), edge_cases))

    def update(self, update_id: int) -> tuple:
        issued_at = self.instant()
        delay = timedelta(
            days=self.choice([-1, 0, 1, 40]), microseconds=self.choice([-1, 0, 1])
        )
        withdrawn = self.choice([None, False, False, True])
        return (
            update_id,
            *self.values(),
            withdrawn,
            self.maybe(issued_at),
            issued_at + delay,
        )

    def line(self, flawed: bool) -> str:
        codes = [
            *_CODE_FIELDS,
            '"two\nlines"',
            "X1" + " " * 120,
            *_BAD_CODE_FIELDS * flawed,
        ]
        numbers = _NUMBER_FIELDS + _BAD_NUMBER_FIELDS * flawed
        fields = map(
            self.mostly, map(str, self.usual_values()), [codes] * 2 + [numbers] * 3
        )
        record = ",".join(fields)
        return self.mostly(record, _BAD_LINES) if flawed else record

    def file(self, flawed: bool) -> str:
        lines = [
            self.choice(_HEADERS),
            *(self.line(flawed) for _ in range(self.randrange(25))),
        ]
        return "".join(f"{line}\n" for line in lines).replace(
            "\n", self.mostly("\n", ["\r\n"])
        )
