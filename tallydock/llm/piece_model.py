"""Parse the pieces, scores and normalizer settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class ModelPiece:
    """A vocabulary entry, with :data:`SPACE_MARK` replaced by a space in ``text``."""

    text: str
    score: float
    type: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: tuple[ModelPiece, ...]
    is_bpe: bool
    has_byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    removes_extra_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a model, raising ``ValueError`` if the transducer cannot reproduce its ids."""
        fields = list(_iter_protobuf_fields(model_bytes))
        pieces = tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for tag, value in fields
            if tag == _PIECES
        )
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(tag, b"")))
            for tag in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        byte_fallback = bool(trainer.get(_BYTE_FALLBACK))
        piece_types = {piece.type for piece in pieces}
        unsupported = {
            "a word or character model": model_type not in (_UNIGRAM, _BPE),
            "byte pieces but no byte fallback": BYTE in piece_types
            and not byte_fallback,
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "rules for decoding": denormalizer.get(_CHARACTER_MAP),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & piece_types,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"unsupported SentencePiece model: {', '.join(reasons)}")
        flags = (
            bool(normalizer.get(tag, True))
            for tag in (_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES)
        )
        character_map = normalizer.get(_CHARACTER_MAP, b"")
        return cls(pieces, model_type == _BPE, byte_fallback, character_map, *flags)


def _parse_piece(fields: dict) -> ModelPiece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return ModelPiece(text, score, fields.get(_TYPE, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        tag, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield tag, (
            read_varint()
            if wire_type == 0
            else stream.read(fixed_size or read_varint())
        )
