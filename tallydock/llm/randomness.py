"""Statistical randomness tests for short tokens, implemented as Spark SQL expressions.

Each character of a token is mapped to its rank in the smallest matching encoding alphabet. Each
test returns a p-value under the null hypothesis that the ranks are uniform and independent.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    ceil,
    coalesce,
    create_map,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallydock.llm.spans import bind_once

# Characters used in keys, ordered by descending frequency in prose and code. This ordering skews
# ordinary text toward low ranks, which gives the tests their statistical power.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
_SYMBOLS_BY_FREQUENCY = f"{_LETTERS}-_/{_LETTERS.upper()}{digits}+"

# Common key encoding alphabets, ordered from smallest to largest.
_ALPHABETS = {
    "hex": "0-9a-f",
    "hex_upper": "0-9A-F",
    "base32": "A-Z2-7",
    "base36": "0-9a-z",
    "base36_upper": "0-9A-Z",
    "base62": "A-Za-z0-9",
    "base64": "A-Za-z0-9+/",
    "base64url": "A-Za-z0-9_-",
}
ENCODINGS = {
    name: "".join(re.findall(f"[{symbols}]", _SYMBOLS_BY_FREQUENCY))
    for name, symbols in _ALPHABETS.items()
}

_EXPECTED_PER_CELL = 4
_MAX_CELLS = 16


def infer_encoding(token: Column) -> Column:
    """Return the name of the first entry in :data:`ENCODINGS` that matches the token, or null.

    Single-case encodings require both a letter and a digit. Plain words and numbers fall through
    to a mixed-case alphabet, against which they are clearly non-random.
    """
    has_letter_and_digit = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return coalesce(
        *(
            when(
                token.rlike(f"^[{re.escape(symbols)}]++$")
                & (has_letter_and_digit | (len(symbols) > 36)),
                name,
            )
            for name, symbols in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of ``uniformity``, ``runs`` and ``serial`` p-values. Needs 2+ characters."""
    alphabets = create_map(
        *(lit(part) for entry in ENCODINGS.items() for part in entry)
    )

    def compute_p_values(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        return bind_once(
            transform(split(token, ""), lambda symbol: instr(alphabet, symbol) - 1),
            lambda ranks: struct(
                _uniformity_p_value(ranks, alphabet_size).alias("uniformity"),
                _runs_p_value(ranks, alphabet_size).alias("runs"),
                _serial_correlation_p_value(ranks, alphabet_size).alias("serial"),
            ),
        )

    return bind_once(alphabets[encoding], compute_p_values)


def combined_p_value(p_values: Column) -> Column:
    """Combine :func:`run_randomness_tests` p-values with Bonferroni, valid for dependent tests."""
    min_p_value = bind_once(
        p_values, lambda p: least(p["uniformity"], p["runs"], p["serial"])
    )
    return least(3 * min_p_value, lit(1.0))


def _uniformity_p_value(ranks: Column, alphabet_size: Column) -> Column:
    """Run Pearson's chi-squared test, binning adjacent symbols to get adequate expected counts."""
    length = size(ranks)
    bin_count = greatest(
        lit(2), least(lit(_MAX_CELLS), floor(length / _EXPECTED_PER_CELL))
    )

    def compute_p_value(num_bins: Column) -> Column:
        def chi_squared_term(low: Column, high: Column) -> Column:
            observed = size(F.filter(ranks, lambda rank: (rank >= low) & (rank < high)))
            expected = (high - low) / alphabet_size * length
            return F.pow(observed - expected, 2) / expected

        bin_edges = transform(
            sequence(lit(0), num_bins), lambda i: ceil(i * alphabet_size / num_bins)
        )
        statistic = bind_once(
            bin_edges, lambda edges: _sum_adjacent_pairs(edges, chi_squared_term)
        )
        # Wilson-Hilferty approximation: the cube root of a chi-squared variable is nearly normal.
        variance = 2 / (9 * (num_bins - 1))
        return _normal_tail(
            (cbrt(statistic / (num_bins - 1)) - 1 + variance) / sqrt(variance)
        )

    return bind_once(bin_count, compute_p_value)


def _runs_p_value(ranks: Column, alphabet_size: Column) -> Column:
    """Apply a runs test to the alphabet's two halves. Each step ends a run with probability 0.5."""
    num_steps = size(ranks) - 1
    transitions = _sum_adjacent_pairs(
        ranks,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast("int"),
    )
    return 2 * _normal_tail(F.abs(2 * transitions - num_steps) / sqrt(num_steps))


def _serial_correlation_p_value(ranks: Column, alphabet_size: Column) -> Column:
    """Test the lag-1 autocorrelation of the ranks, centered on the uniform distribution's mean."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = _sum_adjacent_pairs(ranks, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(product_sum) / variance / sqrt(size(ranks) - 1))


def _sum_adjacent_pairs(
    values: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    return aggregate(
        sequence(lit(1), size(values) - 1),
        lit(0.0),
        lambda acc, i: acc + term_fn(values[i - 1], values[i]),
    )


def _normal_tail(score: Column) -> Column:
    """Approximate P(Z > score) to 0.3% relative error (Borjesson and Sundberg, 1979).

    An approximation is needed because Spark has no erfc.
    """

    def approximate_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return bind_once(score, approximate_tail)
