"""Composite keys, row hashes and dataset fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, xxhash64

FINGERPRINT_COLUMNS = ("row_count", "hash_sum_1", "hash_sum_2")


def as_text(name: str) -> Column:
    """Cast a column to string. Integers use plain decimal notation and nulls are preserved."""
    return col(name).cast("string")


def composite_key(
    first_column: str, *other_columns: str, separator: str = "_"
) -> Column:
    """Concatenate columns into a key. Return null if any is null, to avoid partial keys."""
    parts = [as_text(first_column)]
    for name in other_columns:
        parts += [lit(separator), as_text(name)]
    return concat(*parts)


def area_year_key(area_column: str = "area_code") -> Column:
    """Build the composite key of area and observation year, such as ``A100100_2024``."""
    return composite_key(area_column, "observation_year")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    null_mask = sum(
        isnull(name).cast("long") * (1 << i) for i, name in enumerate(columns)
    )
    return xxhash64(lit(seed), null_mask, *columns)


def fingerprint_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the ``FINGERPRINT_COLUMNS`` aggregates, which identify a multiset of rows.

    They are the row count and the exact sums of two independent 64-bit hashes. Sums are
    order-independent and partially aggregated before the shuffle, so datasets of any size can be
    compared without collecting them.
    """
    sums = [F.sum(row_hash(columns, seed).cast("decimal(28,0)")) for seed in (1, 2)]
    return [
        value.alias(name)
        for name, value in zip(FINGERPRINT_COLUMNS, [count("*"), *sums])
    ]
