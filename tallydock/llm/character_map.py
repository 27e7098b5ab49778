"""SentencePiece normalization rules, such as NFKC, applied as a byte-level transducer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.workers import from_utf8_buffers, sizes_to_offsets, to_utf8_buffers

# Bit fields of a unit in the model file's double-array trie.
_IS_VALUE = 1 << 31
_LABEL = 0xFF
_HAS_VALUE = 1 << 8
_LONG_OFFSET = 1 << 9
_OFFSET_SHIFT = 10

_NO_OUTPUT = -1


class CharacterMap:
    """Applies character replacement rules using leftmost-longest matching."""

    def __init__(self, charsmap: bytes):
        """Parse a precompiled ``charsmap``: the trie size, the trie and NUL-terminated outputs."""
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        outputs = charsmap[trie_end:].split(b"\0")
        offsets = (units >> _OFFSET_SHIFT) * np.where(units & _LONG_OFFSET, 256, 1)
        self._outputs = pa.array(outputs, pa.string())
        self._labels = units & (_IS_VALUE | _LABEL)
        self._bases = np.arange(len(units)) ^ offsets
        accepting = units & (_IS_VALUE | _HAS_VALUE) == _HAS_VALUE
        output_offsets = units[self._bases[accepting]] & ~_IS_VALUE
        self._emits = np.full(len(units), _NO_OUTPUT, np.int32)
        self._emits[accepting] = sizes_to_offsets(
            [len(x) + 1 for x in outputs]
        ).searchsorted(output_offsets)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        starts, ends, outputs = self._longest_matches(data, offsets)
        selected = _select_leftmost_matches(starts, ends)
        bounds = np.unique(np.concatenate([offsets, starts[selected], ends[selected]]))
        indices = len(self._outputs) + np.arange(len(bounds) - 1)
        indices[bounds.searchsorted(starts[selected])] = outputs[selected]
        parts = pa.concat_arrays([self._outputs, from_utf8_buffers(data, bounds)]).take(
            indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds.searchsorted(offsets), parts), ""
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and output index of the longest match at each matching position."""
        ends, outputs = np.zeros((2, len(data)), np.int32)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        states = np.zeros(len(starts), np.int32)
        length = 1
        while len(starts):
            byte = data[starts + length - 1]
            states = self._bases[states] ^ byte
            has_transition = self._labels[states] == byte
            accepted = has_transition & (self._emits[states] != _NO_OUTPUT)
            ends[starts[accepted]] = starts[accepted] + length
            outputs[starts[accepted]] = self._emits[states[accepted]]
            active = has_transition & ~is_text_boundary[starts + length]
            starts = starts[active]
            states = states[active]
            length = length + 1
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping matches, selected left to right. Overlaps are rare."""
    overlapping = np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    selected, last_end = np.ones(len(starts), bool), 0
    for match in np.union1d(overlapping - 1, overlapping):
        if starts[match] < last_end:
            selected[match] = False
        else:
            last_end = ends[match]
    return selected
