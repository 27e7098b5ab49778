"""Split texts into paragraphs and compute MinHash LSH bands for near-duplicate detection.

Each line is a paragraph. Because copied passages often start and end mid-line, texts are also
covered by *floating* paragraphs with a fixed word count. Their start positions depend only on the
surrounding words (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024), so they are the same in
every copy of a passage. *Seeds* are selected the same way, but are short enough to fit between the
edits in a near-duplicate. They only identify candidate locations for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm.words import Words, mix_bits
from tallydock.llm.workers import map_batches, split_text_batches

# ``form`` and ``check`` are the two halves of a 128-bit hash of all of a paragraph's shingles.
# ``check`` is null for seeds. ``left`` and ``right`` bound the context used for comparison.
PARAGRAPH_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, left int, right int, form bigint, "
    "check bigint, bands array<bigint>"
)

_POSITION_BITS = np.uint64(32)


@dataclass(frozen=True)
class SimilarityConfig:
    """Duplicate criteria: at least ``min_words`` words and ``threshold`` shingle Jaccard similarity.

    The LSH bands are tuned so that a pair at the threshold collides with probability at least
    ``recall``, while minimizing false positives within the ``max_hashes`` budget.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 35
    recall: float = 0.999
    max_hashes: int = 96

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a paragraph of min_words must hold a shingle")

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and the number of hashes per band."""

        def required_bands(rows: int) -> int:
            return math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )

        rows = 1
        while required_bands(rows + 1) * (rows + 1) <= self.max_hashes:
            rows += 1
        return required_bands(rows), rows

    @property
    def spacing(self) -> int:
        """The maximum distance, in words, between the starts of consecutive floating paragraphs."""
        return max((self.min_words - self.shingle_words) // 2, 1)

    @property
    def certain_words(self) -> int:
        """The passage length, in words, that guarantees copies share a floating paragraph."""
        return self.min_words + self.spacing - 1

    @property
    def shared_words(self) -> int:
        """The length of the unchanged word run guaranteed in an edited but still similar passage.

        Such a run always contains a seed. Each edit changes at least ``shingle_words - 1``
        shingles in either copy, which the matching runs on both sides of it must compensate for.
        """
        changed_shingles = self.shingle_words - 1
        required_shingles = math.floor(
            changed_shingles * self.threshold / (1 - self.threshold)
        )
        return min(max(required_shingles, 1) + changed_shingles, self.min_words)


def split_paragraphs(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split rows with ``doc_id``, ``text_hash`` and ``text`` into :data:`PARAGRAPH_SCHEMA` rows.

    Offsets are in code points. Floating paragraphs and seeds have null bands: they are so short
    that one changed word usually makes them dissimilar, so they match on the ``form`` hash alone.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"])
            shingles = words.shingles(config.shingle_words)
            line_starts, line_stops = _lines(words, config.min_words)
            floating_starts = _select_floating_starts(words, shingles, config)
            seed_starts, seed_stops = _select_seed_ranges(words, config)
            starts = np.concatenate([line_starts, floating_starts, seed_starts])
            stops = np.concatenate(
                [line_stops, floating_starts + config.min_words, seed_stops]
            )
            is_seed = np.arange(len(starts)) >= len(line_starts) + len(floating_starts)
            ranges = np.column_stack([starts, stops - config.shingle_words + 1])
            bands = _compute_lsh_bands(
                shingles, ranges[: len(line_starts)], *config.banding
            )
            row_idx = words.owner[starts]
            left = np.maximum(starts - config.certain_words, words.first[row_idx])
            right = np.minimum(stops + config.certain_words, words.first[row_idx + 1])
            byte_offsets = words.starts[starts], words.ends[stops - 1]
            yield (
                batch["doc_id"].take(row_idx),
                batch["text_hash"].take(row_idx),
                *_to_code_point_offsets(
                    words,
                    row_idx,
                    *byte_offsets,
                    words.starts[left],
                    words.ends[right - 1],
                ),
                _range_sums(shingles, ranges),
                pa.array(_range_sums(mix_bits(shingles), ranges), mask=is_seed),
                pa.concat_arrays(
                    [bands, pa.nulls(len(starts) - len(bands), bands.type)]
                ),
            )

    return map_batches(docs, split_partition, PARAGRAPH_SCHEMA)


def _lines(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
    bounds = np.union1d(words.first, line_starts)
    has_min_words = np.diff(bounds) >= min_words
    return bounds[:-1][has_min_words], bounds[1:][has_min_words]


def _select_floating_starts(
    words: Words, shingles: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    width = config.shingle_words
    length = config.min_words
    return _select_window_starts(words, shingles, width, length, config.spacing)


def _select_seed_ranges(
    words: Words, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    run_length = config.shared_words
    length = min(max(run_length // 2 + 2, config.shingle_words), run_length)
    spacing = run_length - length + 1
    width = max(length - spacing, 1)
    starts = _select_window_starts(words, words.shingles(width), width, length, spacing)
    return starts, starts + length


def _select_window_starts(
    words: Words, shingles: np.ndarray, width: int, length: int, spacing: int
) -> np.ndarray:
    """Select window start positions by mod-minimizer sampling.

    In each run of ``length + spacing - 1`` words, take the offset of the minimum shingle hash
    modulo ``spacing``.
    """
    run_length = length + spacing - 1
    minima = shingles << _POSITION_BITS | np.arange(len(shingles), dtype=np.uint64)
    covered, run_shingles = 1, run_length - width + 1
    while step := min(covered, run_shingles - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    run_starts = np.arange(len(shingles))
    run_starts = run_starts[run_starts + run_length <= words.first[1:][words.owner]]
    min_positions = minima[run_starts].astype(np.uint32).astype(np.int64)
    is_selected = np.zeros(len(shingles), bool)
    is_selected[run_starts + (min_positions - run_starts) % spacing] = True
    starts = np.flatnonzero(is_selected)

    # In repetitive text, deduplicate consecutive identical windows within each spacing interval.
    window_hashes = _range_sums(
        shingles, np.column_stack([starts, starts + length - width + 1])
    )
    is_new_interval = np.diff(starts // spacing, prepend=-1) > 0
    return starts[is_new_interval | (window_hashes != np.roll(window_hashes, 1))]


def _compute_lsh_bands(
    shingles: np.ndarray, ranges: np.ndarray, num_bands: int, rows_per_band: int
) -> pa.ListArray:
    hash_seeds = np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    permutations = (mix_bits(hash_seeds).astype(np.uint32) | 1).reshape(
        num_bands, rows_per_band
    )
    values = np.append(shingles.astype(np.uint32), np.uint32(0))
    bounds = ranges.ravel()
    keys = np.tile(mix_bits(hash_seeds[:num_bands]), (len(ranges), 1))
    for band, multipliers in enumerate(permutations):
        for multiplier in multipliers:
            min_hashes = np.minimum.reduceat(values * multiplier, bounds)[::2]
            keys[:, band] = mix_bits(keys[:, band] + min_hashes)
    return pa.ListArray.from_arrays(
        np.arange(len(ranges) + 1) * num_bands, keys.view(np.int64).ravel()
    )


def _range_sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return (prefix_sums[ranges[:, 1]] - prefix_sums[ranges[:, 0]]).view(np.int64)


def _to_code_point_offsets(
    words: Words, row_idx: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    continuation_idx = np.flatnonzero(words.data & 0xC0 == 0x80)
    doc_starts, *offsets = (
        offset - np.searchsorted(continuation_idx, offset)
        for offset in (words.offsets[row_idx], *byte_offsets)
    )
    return [offset - doc_starts for offset in offsets]
