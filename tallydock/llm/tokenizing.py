"""Tokenize texts with a per-worker cache, so that only uncached words reach the tokenizer."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallydock.llm.workers import (
    from_utf8_buffers,
    slice_by_size,
    translate_bytes,
    to_utf8_buffers,
)

# Each slice scans the entire cache once, so slices are larger here than elsewhere.
TOKENIZER_SLICE_BYTES = 4 * 1024 * 1024
SEGMENT_CACHE_BYTES = 16 * 1024 * 1024

_ENCODE_BYTES = 64 * 1024
_BATCH_SIZE = 200
_OTHER, _LINE_FEED, _SPACE, _SIGN, _MARK, _LETTER = range(6)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentCache:
    """Encodes texts by segment, caching the most frequent segments up to ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = SEGMENT_CACHE_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` flags the segment starts in ``data[1:]``."""
        is_segment_start = np.zeros(len(data) + 1, bool)
        is_segment_start[1:-1] = split_mask
        is_segment_start[offsets] = True
        segment_offsets = np.flatnonzero(is_segment_start)

        num_cached = len(self._segments)
        dict_array = pa.concat_arrays(
            [self._segments, from_utf8_buffers(data, segment_offsets)]
        ).dictionary_encode()
        segments = dict_array.dictionary
        indices = dict_array.indices.to_numpy()[num_cached:]
        uncached = segments[num_cached:]
        chunks = slice_by_size(np.diff(to_utf8_buffers(uncached)[1]), _ENCODE_BYTES)
        ids = pa.concat_arrays(
            [self._ids, *(self._encode(uncached[chunk]) for chunk in chunks)]
        )
        counts = np.bincount(indices, minlength=len(segments))
        counts[:num_cached] += self._uses
        self._remember(segments, ids, counts)

        encoded = ids.take(indices)
        # Otherwise the allocator retains the hash table's memory, which accumulates across calls.
        pa.default_memory_pool().release_unused()
        text_offsets = encoded.offsets.take(np.searchsorted(segment_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def _remember(
        self, segments: pa.Array, ids: pa.ListArray, counts: np.ndarray
    ) -> None:
        while segments.nbytes + ids.nbytes > self._max_bytes:
            most_frequent = np.argsort(-counts, kind="stable")[: len(counts) * 2 // 3]
            segments = segments.take(most_frequent)
            ids = ids.take(most_frequent)
            counts = counts[most_frequent]
        self._segments, self._ids, self._uses = segments, ids, counts


class TextEncoder:
    """Produces the same ids as a ``tokenizers`` tokenizer, without adding special tokens.

    Texts are split at common pre-tokenization boundaries: before a space adjacent to a visible
    ASCII character, before a line feed that follows one, and between an ASCII letter and a
    punctuation mark. If splitting changes the ids of the probe texts, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = SegmentCache(self._encode_segments)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_texts = [token.content for token in added_tokens.values()]
        self._separators = [
            (token_id, token.content)
            for token_id, token in added_tokens.items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        ]
        self._classes = _build_byte_class_table(unbreakable="'" + "".join(added_texts))
        fragments = ["a", "The", "é", "7", ".", ",", "'s", " ", "  ", "\n", "\u00a0"]
        probe_texts = pa.array(
            ["x".join(map("".join, product(fragments, repeat=3))), *added_texts]
        )
        self._allows_cuts = self._encode_cut(probe_texts).equals(
            self._encode_whole(probe_texts)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_cut(texts) if self._allows_cuts else self._encode_whole(texts)
        )

    def _encode_cut(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        classes = translate_bytes(data, self._classes)
        previous, current = classes[:-1], classes[1:]
        split_mask = (previous >= _SIGN) & (
            (current == _SPACE) | (current == _LINE_FEED)
        )
        split_mask |= (previous == _LETTER) & (current == _MARK)
        precedes_visible = np.append(current >= _SIGN, [False, False])
        precedes_visible[offsets - 1] = False
        split_mask |= (current == _SPACE) & precedes_visible[1:-1]
        return self._memo.encode(data, offsets, split_mask)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Batch segments for speed, joined by an added token so each is tokenized independently."""
        if not self._separators:
            return self._encode_whole(segments)
        separator_id, separator = self._separators[0]
        terminated = [segment + separator for segment in segments.to_pylist()]
        batches = [
            "".join(terminated[i : i + _BATCH_SIZE])
            for i in range(0, len(terminated), _BATCH_SIZE)
        ]
        ids = self._encode_whole(pa.array(batches)).flatten().to_numpy()
        separator_indices = np.flatnonzero(ids == separator_id)
        if len(separator_indices) != len(segments):
            return self._encode_whole(segments)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the encoder for a tokenizer file's contents, cached per worker across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def _build_byte_class_table(unbreakable: str) -> bytes:
    classes = {"\n": _LINE_FEED, " ": _SPACE}
    classes |= dict.fromkeys(string.digits, _SIGN) | dict.fromkeys(
        string.ascii_letters, _LETTER
    )
    classes |= {
        char: _SIGN if char in unbreakable else _MARK for char in string.punctuation
    }
    return bytes(classes.get(chr(byte), _OTHER) for byte in range(256))
