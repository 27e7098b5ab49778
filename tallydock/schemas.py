"""Table definitions used to derive read schemas, DDL, defaults and validation rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

RECORD_ID = "record_id"
LOAD_TIME = "ingestion_timestamp"
AREA_YEAR = "area_year_combined"

CODE_COLUMNS = ("anzsic_code", "area_code")
CELL_KEY = (*CODE_COLUMNS, "observation_year")
COUNT_COLUMNS = ("geographic_count", "economic_count")
DATA_COLUMNS = (*CELL_KEY, *COUNT_COLUMNS)

# Source file header. Field i maps to DATA_COLUMNS[i].
CSV_HEADER = ("anzsic06", "Area", "year", "geo_count", "ec_count")

# Year range covered by the statistics.
FIRST_YEAR = 2000
LAST_YEAR = 2024


@dataclass(frozen=True)
class ColumnSpec:
    """A nullable column. ``type`` is a Spark type name and ``max_length`` counts code points.

    ``is_long_text`` allows text of any size, even in databases that limit the length of comparable
    strings.
    """

    name: str
    type: str
    max_length: int | None = None
    defaults_to_load_time: bool = False
    is_long_text: bool = False

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns, with an optional generated primary key and partition column."""

    columns: tuple[ColumnSpec, ...]
    key: str | None = None
    partition_by: str | None = None

    @classmethod
    def of(cls, **types: str) -> TableSpec:
        """Build a spec from column names and types, with no key, length limits or defaults."""
        return cls(
            tuple(ColumnSpec(name, data_type) for name, data_type in types.items())
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def pick(self, names: Iterable[str]) -> TableSpec:
        """Return a spec with only the named columns, in the order given."""
        names = list(names)
        by_name = {column.name: column for column in self.columns}
        if (
            not names
            or len(set(names)) < len(names)
            or not by_name.keys() >= set(names)
        ):
            raise ValueError(
                f"expected distinct columns out of {self.names}, got {names}"
            )
        return TableSpec(tuple(by_name[name] for name in names))

    def plus(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy with ``columns`` appended."""
        return replace(self, columns=(*self.columns, *columns))

    def traced(self, file_id_type: str) -> TableSpec:
        """Return a copy with the lineage columns ``file_id`` and ``record_no`` prepended."""
        lineage_columns = (
            ColumnSpec("file_id", file_id_type),
            ColumnSpec("record_no", "bigint"),
        )
        return replace(self, columns=(*lineage_columns, *self.columns))


def text_layout(names: Iterable[str]) -> TableSpec:
    """Build a spec in which every column is a string."""
    return TableSpec(tuple(ColumnSpec(name, "string") for name in names))


UNITS = TableSpec(
    (
        ColumnSpec("anzsic_code", "string", max_length=100),
        ColumnSpec("area_code", "string", max_length=100),
        ColumnSpec("observation_year", "int"),
        ColumnSpec("geographic_count", "int"),
        ColumnSpec("economic_count", "int"),
    )
)

CSV_LAYOUT = TableSpec(
    tuple(
        ColumnSpec(name, column.type) for name, column in zip(CSV_HEADER, UNITS.columns)
    )
)

RAW = TableSpec(
    (
        ColumnSpec(RECORD_ID, "bigint"),
        *UNITS.columns,
        ColumnSpec(LOAD_TIME, "timestamp_ntz", defaults_to_load_time=True),
    ),
    key=RECORD_ID,
)

STAGING = UNITS.plus(
    ColumnSpec(LOAD_TIME, "timestamp_ntz"),
    ColumnSpec(AREA_YEAR, "string", max_length=255),
)

UPDATES = TableSpec(
    (
        ColumnSpec("update_id", "bigint"),
        *UNITS.columns,
        ColumnSpec("withdrawn", "boolean"),
        ColumnSpec("issued_at", "timestamp_ntz"),
        ColumnSpec("received_at", "timestamp_ntz"),
    )
)
