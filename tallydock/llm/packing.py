"""Pack tokenized documents into fixed-length training sequences.

Uses Sum-of-Squares (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
Each task packs its documents in arrival order, so the job needs a single scan and no shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
)

from tallydock.llm.corpus import select_doc_texts
from tallydock.llm.tokenizing import TOKENIZER_SLICE_BYTES, text_encoder
from tallydock.llm.workers import map_batches, split_text_batches

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

_ID_BYTES = 4
_SEQUENCES_PER_TASK = 2**32
_INFINITY = 2**40


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, stored as little-endian uint32 values."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, ids, self.doc_tokens)


Window = list[Piece]


class OpenWindows:
    """Partially filled windows (bins) and a histogram of their fill levels."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level where adding an item minimizes the sum of squared counts.

        Ties go to the highest level. Level 0 is a new window. New and full windows are not counted.
        """
        level_counts = self.counts[: self.capacity - length + 1]
        cost_delta = np.where(level_counts > 0, 1 - 2 * level_counts, _INFINITY)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[length:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level. Return the window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        return self.put_back(window, level + piece.length)

    def put_back(self, window: Window, level: int) -> Window | None:
        """Return the window if it is full; otherwise keep it open and return ``None``."""
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        return None

    def drain(self) -> list[Window]:
        """Remove and return all open windows in descending order of fill level."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts)
        return [self._take(level) for level in levels[::-1]]

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    capacity: int = 2048,
    eos_id: int = 1,
    top_up: bool = True,
    max_open_windows: int = 4096,
) -> DataFrame:
    """Split documents into pieces (:data:`PIECE_SCHEMA`) and assign each a sequence and offset.

    Each document is tokenized and terminated with ``eos_id``. It fills as many complete sequences
    as possible, and the remainder is placed as one piece. At the end of a task, or when
    ``max_open_windows`` is exceeded, open windows are topped up with tokens from the least full
    ones, leaving at most one partial window per task. Without ``top_up`` they are left to be
    padded. Sequence ids are unique but not consecutive.

    Null or empty text produces only ``eos_id``. All rows are packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_open_windows < 1:
        raise ValueError("capacity and max_open_windows must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        windows = OpenWindows(capacity)
        sequence_ids = None

        def flush_windows() -> Iterable[Window]:
            return (
                _top_up_windows(windows.drain(), capacity)
                if top_up
                else windows.drain()
            )

        for batch in split_text_batches(batches, TOKENIZER_SLICE_BYTES):
            sequence_ids = sequence_ids or count(
                batch["task"][0].as_py() * _SEQUENCES_PER_TASK
            )
            closed = []
            encoded = text_encoder(tokenizer_json).encode(batch["text"])
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded.to_numpy(False)
            ):
                document = Piece(
                    doc_id, 0, ids.astype("<u4").tobytes() + eos_bytes, len(ids) + 1
                )
                for start in range(0, document.length, capacity):
                    if full_window := windows.place(
                        document.part(start, start + capacity)
                    ):
                        closed.append(full_window)
                if windows.counts.sum() > max_open_windows:
                    *flushed, least_full = flush_windows()
                    closed += filter(
                        None,
                        [
                            *flushed,
                            windows.put_back(least_full, _fill_level(least_full)),
                        ],
                    )
            yield zip(*_iter_piece_rows(closed, sequence_ids))
        if sequence_ids:
            yield zip(*_iter_piece_rows(flush_windows(), sequence_ids))

    return map_batches(
        select_doc_texts(docs).withColumn("task", spark_partition_id()),
        pack_partition,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``capacity``, and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, capacity * _ID_BYTES, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _fill_level(window: Window) -> int:
    return sum(piece.length for piece in window)


def _top_up_windows(
    windows_by_fill_desc: list[Window], capacity: int
) -> Iterator[Window]:
    pending = deque(windows_by_fill_desc)
    while pending:
        window = pending.popleft()
        free_slots = capacity - _fill_level(window)
        while free_slots and pending:
            piece = pending[-1].pop()
            if piece.length > free_slots:
                pending[-1].append(piece.part(free_slots, piece.length))
            elif not pending[-1]:
                pending.pop()
            window.append(piece.part(0, free_slots))
            free_slots -= window[-1].length
        yield window


def _iter_piece_rows(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            doc_id, start, ids, doc_tokens = piece
            yield doc_id, start, piece.length, ids, doc_tokens, sequence_id, offset
            offset += piece.length
