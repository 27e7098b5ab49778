"""Tests that splitting texts into cached segments does not change their token IDs."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydock.llm.tokenizing import SegmentCache, TextEncoder, tokenizer_path
from tallydock.llm.workers import to_utf8_buffers
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose

TEXT_FRAGMENTS = [*"aB7é'.,!<|s \n\t  \u0301\x1c", "'ll", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_unsegmented_encoding(name):
    definition = tokenizer_path(name).read_text(encoding="utf-8")
    encoder = TextEncoder(definition)
    reference = Tokenizer.from_str(definition)

    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_ids_match([*EDGE_CASE_TEXTS[1:], make_prose(500, seed=1)])
    settings(max_examples=500, deadline=None, database=None)(
        given(TEXTS)(assert_ids_match)
    )()


def test_skips_segmentation_for_split_sensitive_tokenizer():
    definition = json.loads(
        tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    definition = json.dumps(
        definition | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    )
    expected = Tokenizer.from_str(definition).encode("one two, three").ids
    assert TextEncoder(definition).encode(pa.array(["one two, three"])).to_pylist() == [
        expected
    ]


def test_full_cache_retains_most_frequent_segments():
    cache_misses = []

    def encode(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [[len(text)] for text in segments.to_pylist()], pa.list_(pa.int32())
        )

    cache = SegmentCache(encode, max_bytes=200)
    for batch in range(5):
        data, offsets = to_utf8_buffers(
            pa.array(["".join(f" the {batch}x{n:02}" for n in range(50))])
        )
        assert cache.encode(data, offsets, data[1:] == 0x20).to_pylist() == [
            [4, 5] * 50
        ]
    assert cache_misses.count(" the") == 1
