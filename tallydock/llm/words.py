"""Tokenize a batch of texts into flat arrays of word offsets and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallydock.llm.workers import from_utf8_buffers, sizes_to_offsets, to_utf8_buffers

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Words are split on ASCII whitespace and ASCII-lowercased before hashing.

    ``offsets``, ``starts`` and ``ends`` index into ``data``, the concatenated bytes of all texts.
    The words of text ``i`` span ``first[i]:first[i + 1]``, and their ``owner`` is ``i``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_utf8_buffers(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        first = np.searchsorted(starts, offsets)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))

        words = pc.ascii_lower(
            from_utf8_buffers(data[is_word_byte], sizes_to_offsets(ends - starts))
        )
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return cls(
            data,
            offsets,
            starts,
            ends,
            first,
            owner,
            hashes[encoded.indices.to_numpy()],
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, ignoring text boundaries."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        combined = np.zeros(len(self.hashes), np.uint64)
        for shift in range(width):
            combined = (
                combined * _HASH_MULTIPLIER + padded[shift : shift + len(combined)]
            )
        return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
