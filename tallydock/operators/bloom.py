"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine's memory.

Each key sets a few bits in a single 64-bit word. Building the filter takes one ``bit_or``
aggregation, and probing it takes one join on the word index.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallydock.schemas import TableSpec

BLOOM_FILTER = TableSpec.of(word_count="bigint", word="bigint", bits="bigint")

# Three keys per word at six bits per key give a false positive rate of about 0.15%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Build a Bloom filter over the keys of ``df``, sized for ``capacity`` distinct keys."""
    word_count = capacity // _KEYS_PER_WORD + 1
    return (
        df.groupBy(_word_index(keys, word_count).alias("word"))
        .agg(bit_or(_bit_mask(keys)).alias("bits"))
        .withColumn("word_count", lit(word_count).cast("long"))
    )


def with_maybe_present(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a Bloom filter membership flag, with rare false positives and no false negatives."""
    first_row = bloom_filter.select("word_count").first()
    if first_row is None:
        return df.withColumn(output_col, lit(False))
    mask = _bit_mask(keys)
    return (
        df.withColumn("word", _word_index(keys, first_row.word_count))
        .join(bloom_filter, "word", "left")
        .select(
            *df.columns, col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
        )
    )


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(lit(1), *keys), lit(word_count))


def _bit_mask(keys: Sequence[str]) -> Column:
    key_hash = xxhash64(lit(2), *keys)
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
