"""Tests that packing preserves all tokens, leaves no gaps and uses the sum-of-squares heuristic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallydock.llm.packing import OpenWindows, Piece, assemble_sequences, pack_documents
from tallydock.llm.queries import WORD_TOKENIZER, packed_pieces
from tallydock.llm.tokenizing import tokenizer_path
from tests.comparison import collect_rows
from tests.failures import fail_first_task_attempts
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def fill_levels(pieces) -> list[int]:
    levels = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == levels[sequence_id] and length > 0
        levels[sequence_id] += length
    return list(levels.values())


@pytest.mark.parametrize("options", [{}, {"max_open_windows": 3}, {"top_up": False}])
def test_packs_each_token_exactly_once(spark, vocabulary, ids_of, options):
    rows = [
        *make_edge_case_rows(),
        *((100 + seed, make_prose(3 + seed, seed)) for seed in range(60)),
    ]
    docs = fail_first_task_attempts(make_documents_df(rows).repartition(3))
    pieces = pack_documents(docs, vocabulary, capacity=128, **options)
    actual = Counter(
        (doc_id, doc_tokens, start + index, int(token))
        for doc_id, doc_tokens, start, ids in collect_rows(
            pieces, "doc_id", "doc_tokens", "start", "ids"
        )
        for index, token in enumerate(np.frombuffer(ids, "<u4"))
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    levels = fill_levels(pieces)
    assert max(levels) == 128
    if options.get("top_up", True):
        assert sum(level < 128 for level in levels) <= 3
    else:
        assert all(start % 128 == 0 for (start,) in collect_rows(pieces, "start"))


def test_placement_minimizes_sum_of_squares():
    windows, rng = OpenWindows(20), random.Random(1)
    for length in (rng.randint(1, 20) for _ in range(2000)):

        def sum_of_squares(level: int) -> int:
            counts = windows.counts.copy()
            counts[[level, level + length]] += [-1, 1]
            return (counts[1:-1] ** 2).sum()

        levels = [
            level for level in range(21 - length) if level == 0 or windows.counts[level]
        ]
        assert windows.best_level(length) == min(reversed(levels), key=sum_of_squares)
        windows.place(Piece(0, 0, bytes(4 * length), length))


def test_assemble_sequences_concatenates_and_pads_pieces(spark, vocabulary, ids_of):
    pieces = pack_documents(
        make_documents_df([(1, "a b"), (2, None)]).coalesce(1), vocabulary, capacity=6
    )
    ((_, ids, lengths),) = collect_rows(
        assemble_sequences(pieces, capacity=6, pad_id=7)
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *ids_of("a b"),
        1,
        7,
        7,
    ] and lengths == [3, 1]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df([]), vocabulary).count() == 0


def test_packs_sample_data_densely_without_shuffle(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(pieces)
        and np.mean(fill_levels(pieces)) > 0.99 * 2048
    )
    texts = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    for doc_id, start, length, crc in collect_rows(
        pieces, "doc_id", "start", "length", "ids_crc32"
    ):
        assert crc == zlib.crc32(ids_by_doc[doc_id][start : start + length].tobytes())
