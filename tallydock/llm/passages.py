"""Extend short exact matches to near-duplicate passages, regardless of line boundaries.

The contexts of a match and of its first occurrence are aligned word by word into matching *runs*.
Nearby runs are chained into a passage, which must meet a minimum length and an exact Jaccard check.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from tallydock.llm.paragraphs import SimilarityConfig
from tallydock.llm.workers import sizes_to_offsets

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

_PrefixCounts = tuple[np.ndarray, np.ndarray]


class _MatchRun(NamedTuple):
    """An exact match of target words ``[start, stop)`` to source words starting at ``origin``."""

    start: int
    stop: int
    origin: int


class Excerpt:
    """A word-tokenized ``text`` that starts ``offset`` code points into its document."""

    def __init__(self, text: str, offset: int, width: int):
        self.text = text
        self.offset = offset
        self.width = width
        self.words = text.encode().lower().split()

    @cached_property
    def shingles(self) -> list[tuple[bytes, ...]]:
        return list(zip(*(self.words[shift:] for shift in range(self.width))))

    @cached_property
    def places(self) -> list[tuple[int, int]]:
        return [word.span() for word in _WORD_PATTERN.finditer(self.text)]

    @cached_property
    def _joined(self) -> tuple[bytes, list[int]]:
        offsets = accumulate((len(word) + 1 for word in self.words), initial=0)
        return b" %b " % b" ".join(self.words), list(offsets)

    def find(self, words: list[bytes], start: int, stop: int) -> int | None:
        """Return the first word index in ``[start, stop)`` where ``words`` begins, or ``None``."""
        (joined, offsets), pattern = self._joined, b" %b " % b" ".join(words)
        match_offset = joined.find(
            pattern, offsets[start], offsets[stop] + len(pattern) - 1
        )
        return None if match_offset < 0 else bisect_left(offsets, match_offset)

    def shingle_set(self, start: int, stop: int) -> set[tuple[bytes, ...]]:
        return set(self.shingles[start : stop - self.width + 1])

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a word range to code point offsets in the document."""
        return (
            self.offset + self.places[start][0],
            self.offset + self.places[stop - 1][1],
        )

    def breaks_before(self, word_idx: int) -> bool:
        if not 0 < word_idx < len(self.words):
            return True
        return (
            "\n" in self.text[self.places[word_idx - 1][1] : self.places[word_idx][0]]
        )


def find_copied_spans(
    target: Excerpt,
    source: Excerpt,
    matched_spans: list[tuple[int, int]],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield spans of ``target`` that duplicate a passage of ``source`` (possibly the same excerpt).

    The paragraph spans in ``matched_spans`` are extended until the words differ.
    """
    runs = list(_find_match_runs(target, source, config))
    chains = _chain_runs(runs, config)
    get_singleton_counts = cache(lambda: _count_singleton_shingles(target, source))
    passages = [
        span
        for chain in chains
        for span in _find_similar_passages(
            chain, target, source, get_singleton_counts, config
        )
    ]
    for start, stop in {*passages, *_extend_matched_spans(runs, target, matched_spans)}:
        # Unrelated lines often share a first or last word, so trim one-word overlaps with them.
        start += target.breaks_before(start + 1) and not target.breaks_before(start)
        stop -= target.breaks_before(stop - 1) and not target.breaks_before(stop)
        if start < stop:
            yield target.span(start, stop)


def _find_match_runs(
    target: Excerpt, source: Excerpt, config: SimilarityConfig
) -> Iterator[_MatchRun]:
    """Scan left to right, yielding the longest run at each shared shingle not already covered."""
    target_words = target.words
    source_words = source.words
    width = config.shingle_words
    if target is not source and target_words == source_words:
        yield _MatchRun(0, len(target_words), 0)
        return
    source_shingles = set() if target is source else set(source.shingles)
    source_start = stop = 0
    for start, shingle in enumerate(target.shingles):
        if start + width > stop and shingle in source_shingles:
            search_stop = start if target is source else len(source_words)
            stop = start + width - 1
            # On a length tie, prefer the run following the previous match: it is the likeliest copy.
            for search_start in (source_start, 0):
                while stop < len(target_words):
                    if (
                        match_idx := source.find(
                            target_words[start : stop + 1], search_start, search_stop
                        )
                    ) is None:
                        break
                    source_start, shift = match_idx, match_idx - start
                    max_stop = min(len(target_words), len(source_words) - shift)
                    while (
                        stop < max_stop
                        and target_words[stop] == source_words[stop + shift]
                    ):
                        stop += 1
            while (
                start
                and source_start
                and target_words[start - 1] == source_words[source_start - 1]
            ):
                start, source_start = start - 1, source_start - 1
            # Repetitive text overlaps its own first occurrence, so preserve one paragraph of it.
            overlaps = target is source and stop - start > start - source_start
            skip_words = (
                max(source_start + config.min_words - start, 0) if overlaps else 0
            )
            if start + skip_words + width <= stop:
                yield _MatchRun(start + skip_words, stop, source_start + skip_words)
        if target is source:
            source_shingles.add(shingle)


def _extend_matched_spans(
    runs: list[_MatchRun], target: Excerpt, matched_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the word ranges of runs that overlap one of ``matched_spans`` by a full shingle."""
    if not matched_spans:
        return
    starts, ends = map(sorted, zip(*matched_spans))
    for start, stop, _ in runs:
        last_shingle_start, first_shingle_end = target.span(
            stop - target.width, start + target.width
        )
        if bisect_right(starts, last_shingle_start) > bisect_left(
            ends, first_shingle_end
        ):
            yield start, stop


def _chain_runs(
    runs: list[_MatchRun], config: SimilarityConfig
) -> Iterator[list[_MatchRun]]:
    """Group runs into chains, splitting at gaps long enough to be new text rather than an edit."""
    chain: list[_MatchRun] = []
    for run in runs:
        if chain and run.start - chain[-1].stop >= config.shared_words:
            yield chain
            chain = []
        chain.append(run)
    if chain:
        yield chain


def _count_singleton_shingles(target: Excerpt, source: Excerpt) -> _PrefixCounts:
    """Return each excerpt's prefix counts of shingles that occur exactly once across both.

    A hash collision can only lower a count, which does not affect the final result.
    """
    shingles = (
        target.shingles if target is source else target.shingles + source.shingles
    )
    hashes = np.fromiter(map(hash, shingles), np.int64, len(shingles))
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    prefix_counts = sizes_to_offsets(counts[inverse] == 1)
    return prefix_counts, prefix_counts[len(shingles) - len(source.shingles) :]


def _find_candidate_passages(
    chain: list[_MatchRun],
    get_singleton_counts: Callable[[], _PrefixCounts],
    config: SimilarityConfig,
) -> Iterator[list[_MatchRun]]:
    """For each starting run, yield the longest subchain that could meet the similarity threshold.

    Singleton shingles count toward the union of two passages but never the intersection, which
    gives an upper bound on Jaccard similarity.
    """
    starts, stops, source_starts = np.array(chain).T
    stops = stops - config.shingle_words + 1
    source_stops = source_starts + stops - starts
    for i, start in enumerate(starts[:-1]):
        (target_counts, source_counts), ends = get_singleton_counts(), stops[i:]
        low = np.minimum.accumulate(source_starts[i:])
        high = np.maximum.accumulate(source_stops[i:])
        max_shared = ends - start - (target_counts[ends] - target_counts[start])
        max_jaccard = max_shared / (
            ends - start + source_counts[high] - source_counts[low]
        )
        yield chain[i : i + np.flatnonzero(max_jaccard >= config.threshold)[-1] + 1]
    yield chain[-1:]


def _find_similar_passages(
    chain: list[_MatchRun],
    target: Excerpt,
    source: Excerpt,
    get_singleton_counts: Callable[[], _PrefixCounts],
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """For each starting run, yield the longest passage similar to its counterpart in the source."""
    covered_stop = 0
    for runs in _find_candidate_passages(chain, get_singleton_counts, config):
        min_stop = max(covered_stop + 1, runs[0].start + config.certain_words)
        if (
            runs[-1].stop >= min_stop
            and (stop := _find_passage_end(runs, target, source, config)) >= min_stop
        ):
            covered_stop = stop
            yield runs[0].start, stop
        if covered_stop == chain[-1].stop:
            return


def _find_passage_end(
    runs: list[_MatchRun], target: Excerpt, source: Excerpt, config: SimilarityConfig
) -> int:
    """Return the end of the longest passage from ``runs[0]`` that passes the exact Jaccard check."""
    (start, best_stop, low), overlap = runs[0], config.shingle_words - 1
    if len(runs) == 1:
        return best_stop
    target_shingles = set()
    source_shingles = set()
    union = set()
    stop, high = start + overlap, low + overlap
    for run in runs:
        source_stop = run.origin + run.stop - run.start
        if target is source and source_stop > start and run is not runs[0]:
            break
        target_added = target.shingle_set(stop - overlap, run.stop)
        source_added = source.shingle_set(run.origin, low + overlap)
        source_added |= source.shingle_set(high - overlap, source_stop)
        target_shingles |= target_added
        source_shingles |= source_added
        union.update(target_added, source_added)
        stop = run.stop
        low = min(low, run.origin)
        high = max(high, source_stop)
        if (len(target_shingles) + len(source_shingles) - len(union)) / len(
            union
        ) >= config.threshold:
            best_stop = stop
    return best_stop
