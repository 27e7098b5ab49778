"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallydock.llm.character_map import CharacterMap
from tallydock.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tallydock.llm.pieces import decode_pieces, encode_pieces
from tallydock.llm.queries import PIECE_MODEL, encoded_pieces
from tallydock.llm.tokenizing import tokenizer_path
from tallydock.llm.transducer import Transducer
from tests.building import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, get_physical_plan

TEXTS = st.lists(st.text("abthe  \n▁é.-0\U00020bb7") | st.text(), max_size=6)
# Characters that normalization composes, decomposes, case-folds, removes or maps to spaces.
NORMALIZATION_CHARS = (
    "aeAT ▁\t\x01\u00a0\u00a8\u0301\u0302\u0323\u1100\u1161\u11a8\u200b\ufb01\uff41"
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def make_toy_model(
    model_type: int,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    fallback: bool = True,
    byte_pieces: bool = True,
    charsmap: bytes = b"",
) -> bytes:
    """Serialize a small model with synthetic scores, including a piece that spans two words."""
    texts = "▁ a b t h e ab ba aa th he the ▁a ▁t ▁the ▁▁ aab e▁ e▁a".split()
    scores = random.Random(model_type).sample(range(64, 512), len(texts))
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_pieces]
    pieces += [(text, -score / 64, NORMAL) for text, score in zip(texts, scores)]
    entries = (
        field(1, text.encode()) + field(2, float(score)) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer = field(3, model_type) + field(35, fallback)
    normalizer = (
        field(2, charsmap)
        + field(3, add_dummy_prefix)
        + field(4, remove_extra_whitespaces)
    )
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer)
        + field(3, normalizer)
    )


@pytest.mark.parametrize(
    "options", [None, (1, True, True), (1, False, False), (2, True, False)]
)
def test_encode_and_decode_match_sentencepiece(model_file, options):
    model_proto = make_toy_model(*options) if options else model_file.read_bytes()
    transducer = Transducer(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    @example(["a" * 501, "ab" * 300 + "aab" * 99, " " * 333 + "the" * 200])
    def assert_matches_reference(texts):
        ids = transducer.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert transducer.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def character_map(rule_name: str) -> bytes:
    normalizer = SentencePieceNormalizer(rule_name=rule_name)
    return PieceModel.parse(normalizer.serialized_model_proto()).character_map


@pytest.mark.parametrize("rule_name", ["nmt_nfkc", "nfkc_cf"])
def test_character_normalization_matches_sentencepiece(rule_name):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = [characters[i : i + 999] for i in range(0, len(characters), 999)]
    actual = CharacterMap(character_map(rule_name)).rewrite(pa.array(texts))
    whitespace_options = (
        "add_dummy_prefix",
        "escape_whitespaces",
        "remove_extra_whitespaces",
    )
    reference = SentencePieceNormalizer(
        rule_name=rule_name, **dict.fromkeys(whitespace_options, False)
    )
    assert actual.to_pylist() == reference.normalize(texts)


@pytest.mark.parametrize("model_type", [1, 2])
@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("tidy", [True, False])
@pytest.mark.parametrize("fallback", [True, False])
def test_models_with_character_map_match_sentencepiece(
    model_type, prefix, tidy, fallback
):
    charsmap = character_map("nmt_nfkc_cf")
    model_proto = make_toy_model(model_type, prefix, tidy, fallback, fallback, charsmap)
    transducer = Transducer(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)

    @settings(max_examples=100, deadline=None, database=None)
    @given(st.lists(st.text(NORMALIZATION_CHARS), max_size=6) | TEXTS)
    @example(["\x01", "", "a", "\u0301", "xy", "z", "e\u0323\u0302\u0301 \u00a8"])
    def assert_matches_reference(texts):
        ids = transducer.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert transducer.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(make_toy_model(1, True, True, fallback=False))
    with pytest.raises(ValueError, match="rules for decoding"):
        PieceModel.parse(
            make_toy_model(1, True, True) + field(5, field(2, character_map("nfkc")))
        )


def test_edge_case_documents_round_trip(spark, model_file, library):
    encoded_df = encode_pieces(
        make_documents_df(make_edge_case_rows()), model_file, verify=True
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert sorted(collect_rows(encoded_df), key=str) == sorted(
        ((doc_id, library.encode(text), "▁" not in text) for doc_id, text in texts),
        key=str,
    )
    expected = [(doc_id, text.replace("▁", " ")) for doc_id, text in texts]
    assert_rows(decode_pieces(encoded_df, model_file), expected)
    assert (
        decode_pieces(
            encode_pieces(make_documents_df([]), model_file), model_file
        ).count()
        == 0
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([0, 1, 2, 35, 28705, *range(160, 300)], k=n % 9) for n in range(400)
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 10**6])]
    expected = [
        *enumerate(map(library.decode, id_lists)),
        (-1, ""),
        (-2, library.decode([0] * 3)),
    ]
    assert_rows(
        decode_pieces(make_df("doc_id bigint, ids array<int>", rows), model_file),
        expected,
    )


def test_encodes_sample_data_without_shuffle(spark, sample_dir, library):
    encoded_df = encoded_pieces(spark, sample_dir)
    texts = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert sorted(collect_rows(encoded_df)) == sorted(expected)
    assert "Exchange" not in get_physical_plan(encoded_df)
