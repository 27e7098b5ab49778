"""A SentencePiece model as a weighted finite-state transducer from text to piece ids.

The normalizer applies the model's character map, then a series of whitespace rewrites. The lexicon
is a trie whose accepting states emit a piece and return to the root, with byte-fallback arcs for
out-of-vocabulary characters. Composing it with an input gives a lattice, whose shortest path in the
tropical semiring (min, +) is the encoding.

A unigram model weights a piece by its negative log probability. BPE scores are merge priorities,
which cannot be expressed as additive weights. However, a sequence of pieces is a valid BPE encoding
if and only if every adjacent pair is (Berglund et al., "Constructing a BPE Tokenization DFA",
2024). For BPE, the state therefore tracks the previous piece and invalid transitions have infinite
weight, which leaves one finite-weight path to each input position.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallydock.llm.character_map import CharacterMap
from tallydock.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from tallydock.llm.tokenizing import SegmentCache
from tallydock.llm.workers import sizes_to_offsets, to_utf8_buffers

UNKNOWN_TEXT = " ⁇ "

_NUM_CODE_POINTS = 0x110000
_NO_PIECE = -1
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_TRANSITIONS = 300_000
_SHARED_DEPTH = 64
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class Transducer:
    """Encodes and decodes arrays of texts, vectorized across all inputs in an array."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.type == NORMAL
        }
        self._may_follow = lru_cache(_MAX_CACHED_TRANSITIONS)(self._allows_step)
        self._memo = SegmentCache(self._shortest_paths)
        has_multiword_pieces = any(" " in text.lstrip(" ") for text in self._scores)
        can_encode_space = model.has_byte_fallback or " " in self._scores
        self._rests_between_words = can_encode_space and not has_multiword_pieces
        self._compile_normalizer()
        self._compile_lexicon()
        self._compile_outputs()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(self._normalized(texts))
        # If no piece crosses a word boundary, every path is at the root there, so splitting is safe.
        split_mask = (
            (data[1:] == 0x20) & (data[:-1] != 0x20) & self._rests_between_words
        )
        return self._memo.encode(data, offsets, split_mask)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode piece ids to text. Null and out-of-range ids are treated as the unknown piece."""
        ids = encoded.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        id_offsets = sizes_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        surfaces = self._surfaces.take(ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_offsets, surfaces), b""
        ).to_pylist()
        # Strip the normalizer's dummy prefix space, and any leading spaces it would have removed.
        content_indices = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        start_indices = content_indices[
            np.searchsorted(content_indices, id_offsets[:-1])
        ]
        byte_offsets = sizes_to_offsets(pc.binary_length(surfaces).to_numpy())
        prefix_lengths = self._prefix_length[
            np.append(ids, self._unknown_id)[start_indices]
        ]
        skip_bytes = (
            byte_offsets[start_indices] - byte_offsets[id_offsets[:-1]] + prefix_lengths
        )
        return pa.array(
            (_decode_utf8(text[skip:]) for text, skip in zip(joined, skip_bytes)),
            pa.string(),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        normalized = (
            self._character_map.rewrite(texts) if self._character_map else texts
        )
        if self._model.adds_prefix:
            prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            normalized = pc.binary_join_element_wise(
                prefix, normalized.cast(pa.string()), ""
            )
        for pattern, replacement in self._rewrites:
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        return normalized

    def _compile_normalizer(self) -> None:
        model = self._model
        trim_spaces = self._model.removes_extra_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        rules = [
            ("^ +", "", trim_spaces and not model.adds_prefix),
            ("  +", " ", trim_spaces),
            (SPACE_MARK, " ", True),
            (" +$", "", trim_spaces),
        ]
        self._rewrites = [
            (pattern, replacement) for pattern, replacement, enabled in rules if enabled
        ]

    def _compile_lexicon(self) -> None:
        """Build the trie. State 0 is the root, and state ``n + 1`` is the target of ``_arcs[n]``."""
        arcs: dict[int, int] = {}
        accepting = {}
        for piece_id, piece in enumerate(self._model.pieces):
            if (
                piece.type != NORMAL
                or self._model.is_bpe
                and len(self._merged(piece.text)) > 1
            ):
                continue
            state = 0
            for char in piece.text:
                state = arcs.setdefault(
                    state * _NUM_CODE_POINTS + ord(char), len(arcs) + 1
                )
            accepting[state] = piece_id
        self._arcs = pd.Index(list(arcs), np.int64)
        self._emits = np.array(
            [accepting.get(state, _NO_PIECE) for state in range(len(arcs) + 1)]
        )
        # The byte-fallback weight goes last, so that _NO_PIECE (-1) indexes it.
        scores = [piece.score for piece in self._model.pieces]
        scores.append(min(self._scores.values(), default=0) - _FALLBACK_PENALTY)
        self._weights = (
            np.ones(len(scores)) if self._model.is_bpe else -np.array(scores)
        )

    def _compile_outputs(self) -> None:
        pieces = self._model.pieces
        self._byte_ids = np.zeros(256, np.int32)
        surfaces = [
            piece.text.encode() if piece.type == NORMAL else b"" for piece in pieces
        ]
        strip_prefix = self._model.adds_prefix or self._model.removes_extra_spaces
        self._prefix_length = np.array(
            [strip_prefix and text[:1] == b" " for text in surfaces], int
        )
        for piece_id, piece in enumerate(pieces):
            if piece.type == BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.text[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.type == UNKNOWN:
                surfaces[piece_id], self._unknown_id = UNKNOWN_TEXT.encode(), piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        lengths = pc.binary_length(self._surfaces).to_numpy()
        self._opens_text = (
            lengths > self._prefix_length * self._model.removes_extra_spaces
        )

    def _compose(self, symbols: np.ndarray, input_end: np.ndarray) -> np.ndarray:
        """Build the lattice for concatenated inputs, as rows of arc starts, ends and pieces."""
        starts = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        arcs, length = [np.zeros((3, 0), np.int64)], 1
        while len(starts):
            arc_keys = states * _NUM_CODE_POINTS + symbols[starts + length - 1]
            states = self._arcs.get_indexer(arc_keys) + 1
            pieces = self._emits[states]
            emitting = (pieces != _NO_PIECE) | (length == 1)
            arcs.append([starts[emitting], starts[emitting] + length, pieces[emitting]])
            active = (states > 0) & (starts + length < input_end[starts])
            starts = starts[active]
            states = states[active]
            length = length + 1
        return np.concatenate(arcs, axis=1)

    def _shortest_paths(self, inputs: pa.Array) -> pa.ListArray:
        text = to_utf8_buffers(inputs)[0].tobytes().decode()
        symbols = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(inputs).to_numpy()
        input_offsets = sizes_to_offsets(lengths)
        starts, ends, pieces = self._compose(
            symbols, np.repeat(input_offsets[1:], lengths)
        )
        path_ends, path = self._shortest_path(starts, ends, pieces, len(symbols))

        is_unknown = path == _NO_PIECE
        id_counts = np.ones(len(path), np.int64)
        if self._model.has_byte_fallback:
            unknown_symbols = symbols[path_ends[is_unknown] - 1]
            id_counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_symbols, "right"
            )
            utf8_bytes = unknown_symbols.tobytes().decode("utf-32-le").encode()
            fallback = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        else:
            # Collapse consecutive unknown characters into a single piece.
            id_counts[
                is_unknown
                & np.roll(is_unknown, 1)
                & ~np.isin(path_ends - 1, input_offsets)
            ] = 0
            fallback = self._unknown_id
        ids = np.repeat(path, id_counts).astype(np.int32)
        ids[ids == _NO_PIECE] = fallback
        id_offsets = sizes_to_offsets(id_counts)[
            np.searchsorted(path_ends, input_offsets, "right")
        ]
        return pa.ListArray.from_arrays(id_offsets, ids)

    def _shortest_path(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, num_symbols: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and pieces of the arcs on the lattice's shortest path.

        Every path visits the positions that no arc spans, so the sections between them are relaxed
        in parallel, ordered by ``depth`` within the section. The few arcs at ``_SHARED_DEPTH`` or
        deeper are relaxed sequentially.
        """
        positions = np.arange(num_symbols + 1)
        max_end = np.zeros(num_symbols + 1, np.int64)
        np.maximum.at(max_end, starts + 1, ends)
        depth = positions - np.maximum.accumulate(
            positions * (np.maximum.accumulate(max_end) == positions)
        )
        distance = np.full(num_symbols + 1, math.inf)
        last_piece = np.full(num_symbols + 1, _NO_PIECE)
        backpointers = np.zeros(num_symbols + 1, np.int64)

        order = np.argsort(depth[starts], kind="stable")
        level_ends = np.searchsorted(
            depth[starts[order]], range(_SHARED_DEPTH), "right"
        )
        *levels, deep_arcs = np.split(order, level_ends)
        for level, arcs in enumerate(filter(len, levels)):
            weights = self._weights[pieces[arcs]]
            if level:
                weights += distance[starts[arcs]]
                weights += self._step_weights(last_piece[starts[arcs]], pieces[arcs])
            is_shorter = weights < distance[ends[arcs]]
            arcs = arcs[is_shorter]
            distance[ends[arcs]] = weights[is_shorter]
            last_piece[ends[arcs]], backpointers[ends[arcs]] = (
                pieces[arcs],
                starts[arcs],
            )
        for start, end, piece in zip(
            *(map(int, values[deep_arcs]) for values in (starts, ends, pieces))
        ):
            weight = distance[start] + self._weights[piece]
            if weight < distance[end] and self._may_follow(
                _transition_key(int(last_piece[start]), piece)
            ):
                distance[end], last_piece[end], backpointers[end] = weight, piece, start

        on_path = np.zeros(num_symbols + 1, bool)
        frontier = np.flatnonzero(depth == 0)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = backpointers[frontier][depth[backpointers[frontier]] > 0]
        return np.flatnonzero(on_path), last_piece[on_path]

    def _step_weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        codes, transitions = pd.factorize(_transition_key(prev_ids, next_ids))
        allowed = np.fromiter(map(self._may_follow, transitions.tolist()), bool)
        return np.where(allowed, 0.0, math.inf)[codes]

    def _allows_step(self, transition: int) -> bool:
        """Check whether a transition is valid. Evaluated lazily, as there is one per piece pair."""
        ids = [shifted_id - 1 for shifted_id in divmod(transition, _NUM_CODE_POINTS)]
        texts = [self._model.pieces[piece_id].text for piece_id in ids]
        return (
            not self._model.is_bpe
            or _NO_PIECE in ids
            or self._merged("".join(texts)) == texts
        )

    def _merged(self, text: str) -> list[str]:
        pieces = list(text)
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores, default=-math.inf)) == -math.inf:
                return pieces
            merge_index = scores.index(best_score)
            pieces[merge_index] += pieces.pop(merge_index + 1)


def _transition_key(
    prev_id: int | np.ndarray, next_id: int | np.ndarray
) -> int | np.ndarray:
    return (prev_id + 1) * _NUM_CODE_POINTS + next_id + 1


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
