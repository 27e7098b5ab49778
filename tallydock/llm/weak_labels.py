"""Weak supervision for text quality: heuristic labelling functions and a label model.

No ground-truth labels are used. The labelling functions overlap, so their accuracies can be
estimated from their agreement (Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm", 1979).
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tallydock.llm.words import Words
from tallydock.llm.workers import translate_bytes

GOOD, ABSTAIN, JUNK = 1, 0, -1
SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, NON_ASCII = range(7)

_CLASSES = {
    SPACE: string.whitespace,
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    PUNCTUATION: ".,;:?!'\"()-",
    NON_ASCII: "".join(map(chr, range(0x80, 0x100))),
}
BYTE_CLASSES = bytes(
    next(
        (byte_class for byte_class, chars in _CLASSES.items() if chr(byte) in chars),
        SYMBOL,
    )
    for byte in range(256)
)

# Accuracy prior as pseudo-counts: 4 correct votes out of 5 per labelling function and class.
_PRIOR_RIGHT, _PRIOR_VOTES = 4, 5


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule on one metric from :func:`compute_text_metrics`.

    Votes ``GOOD`` at or beyond the ``good`` threshold and ``JUNK`` at or beyond the ``junk``
    threshold; either may be the larger. Abstains between the thresholds, and on texts with fewer
    than ``min_words`` words.
    """

    measure: str
    good: float
    junk: float
    min_words: int = 1

    def vote(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        junk_score = (metrics[self.measure] - self.good) / (self.junk - self.good)
        votes = np.select([junk_score <= 0, junk_score >= 1], [GOOD, JUNK], ABSTAIN)
        return np.where(metrics["words"] >= self.min_words, votes, ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("alphanumerics", good=0.88, junk=0.75, min_words=10),
    LabellingFunction("symbols", good=0.02, junk=0.06),
    LabellingFunction("capitals", good=0.2, junk=0.5, min_words=5),
    LabellingFunction("plain_words", good=0.85, junk=0.65, min_words=5),
    LabellingFunction("uncapitalized_words", good=0.6, junk=0.45, min_words=20),
    LabellingFunction("commonest_word", good=0.2, junk=0.3, min_words=20),
    LabellingFunction("vocabulary", good=0.85, junk=0.7, min_words=20),
    LabellingFunction("echoed_words", good=0.1, junk=0.25, min_words=10),
    LabellingFunction("repeated_phrases", good=0.3, junk=0.6, min_words=20),
)


def compute_text_metrics(words: Words) -> dict[str, np.ndarray]:
    """Return each text's word count (``words``) and language-independent metrics in [0, 1]."""
    classes = translate_bytes(words.data, BYTE_CLASSES)
    is_letter = (classes == LOWER) | (classes == UPPER) | (classes == NON_ASCII)
    word_counts = np.diff(words.first)

    def byte_ratio(mask: np.ndarray, base_mask: np.ndarray) -> np.ndarray:
        return _count_by_segment(mask, words.offsets) / np.maximum(
            _count_by_segment(base_mask, words.offsets), 1
        )

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return _count_by_segment(mask, words.first) / np.maximum(word_counts, 1)

    first_pos, last_pos = words.starts, words.ends - 1
    trimmed_first_pos = np.minimum(
        first_pos + (classes[first_pos] == PUNCTUATION), last_pos
    )
    trimmed_last_pos = np.maximum(
        last_pos - (classes[last_pos] == PUNCTUATION), first_pos
    )
    is_alnum = is_letter | (classes == DIGIT)
    word_index = np.arange(len(first_pos)) - words.first[words.owner]
    repeats = [
        (words.hashes == np.roll(words.hashes, lag)) & (word_index >= lag)
        for lag in (1, 2)
    ]
    distinct_words, max_word_freq = _hash_frequency_stats(words.hashes, words)
    distinct_shingles, _ = _hash_frequency_stats(
        np.where(word_index >= 2, np.roll(words.shingles(3), 2), words.hashes), words
    )
    return {
        "words": word_counts,
        "alphanumerics": byte_ratio(is_alnum, classes != SPACE),
        "symbols": byte_ratio(classes == SYMBOL, classes != SPACE),
        "capitals": byte_ratio(classes == UPPER, is_letter),
        "plain_words": word_ratio(
            is_alnum[trimmed_first_pos] & is_alnum[trimmed_last_pos]
        ),
        "uncapitalized_words": word_ratio(
            is_alnum[first_pos] & (classes[first_pos] != UPPER)
        ),
        "commonest_word": max_word_freq / np.maximum(word_counts, 1),
        "vocabulary": np.log1p(distinct_words) / np.log1p(np.maximum(word_counts, 1)),
        "echoed_words": word_ratio(repeats[0] | repeats[1]),
        "repeated_phrases": (word_counts - distinct_shingles)
        / np.maximum(word_counts, 1),
    }


def apply_labelling_functions(
    words: Words, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    metrics = compute_text_metrics(words)
    return np.column_stack([labeller.vote(metrics) for labeller in labellers]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation over distinct vote patterns, weighted by ``counts``."""

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            correct = weights @ (votes == label)
            total = weights @ (votes != ABSTAIN)
            return (correct + _PRIOR_RIGHT) / (total + _PRIOR_VOTES)

        # Initialize from the junk vote count: one may be noise, but several are strong evidence.
        posterior = 0.5 ** (votes == JUNK).sum(axis=1) ** 2
        for _ in range(max_iter):
            good_weights = counts * posterior
            junk_weights = counts * (1 - posterior)
            prior = (good_weights.sum() + 1) / (counts.sum() + 2)
            model = cls(
                prior,
                estimate_accuracy(good_weights, GOOD),
                estimate_accuracy(junk_weights, JUNK),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous, posterior, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good | votes) for each row of votes. Abstentions are ignored."""
        good_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_llr = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds + (votes == GOOD) @ good_llr - (votes == JUNK) @ junk_llr
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _count_by_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(np.append(mask, False), offsets[:-1], dtype=np.int32)
    return np.where(np.diff(offsets) > 0, sums, 0)


def _hash_frequency_stats(
    hashes: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash count and the highest hash frequency for each text."""
    keys = np.sort(
        words.owner.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    max_freq = np.zeros(len(words.first) - 1, np.int64)
    np.maximum.at(
        max_freq, words.owner[run_starts], np.diff(run_starts, append=len(keys))
    )
    return _count_by_segment(is_run_start, words.first), max_freq
