"""Serialize and parse WARC 1.1 records, and read Zstandard archives with one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Zstandard magic numbers for data frames, the skippable dictionary frame, and all skippable frames.
DATA_FRAME_MAGIC = 0xFD2FB528
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)

BLANK_LINE = b"\r\n\r\n"

_DATA_FRAME_MAGIC_BYTES = struct.pack("<I", DATA_FRAME_MAGIC)
_RLE_BLOCK_TYPE = 1
_MAX_FRAME_HEADER = 18
_SEARCH_BYTES = 64 * 1024
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELD_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}[-\d]*(T[\d:.]+Z)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


class RecordFormatError(ValueError):
    """A frame or record is malformed. The message is a short error code."""


def build_skippable_header(magic: int, size: int) -> bytes:
    return struct.pack("<II", magic, size)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    headers = {**fields, "Content-Length": len(block)}
    lines = [_VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its header fields (with lowercase names) and payload."""
    header, separator, body = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    field_parts = [line.partition(":") for line in lines]
    if (
        not separator
        or version not in _VERSIONS
        or not all(colon for _, colon, _ in field_parts)
    ):
        raise RecordFormatError("bad_header")
    fields = {name.lower(): value.strip() for name, _, value in field_parts}
    if not all(
        pattern.fullmatch(fields.get(name, ""))
        for name, pattern in _MANDATORY_FIELD_PATTERNS.items()
    ):
        raise RecordFormatError("bad_field")
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise RecordFormatError("bad_length")
    payload = block = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    _check_digest(fields.get("warc-block-digest"), block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return fields, payload


def read_frames(
    archive: BinaryIO,
) -> Iterator[tuple[int, int, bytes | RecordFormatError]]:
    """Yield the offset, length and decompressed content of each data frame in a seekable file.

    Only one frame is held in memory at a time. A corrupt frame yields an error in place of its
    content, and reading resumes at the next frame.
    """
    size = archive.seek(0, io.SEEK_END)
    try:
        decompressor, start = _load_decompressor(archive, size)
    except zstandard.ZstdError:
        yield 0, size, RecordFormatError("bad_dictionary")
        return
    while start < size:
        try:
            end = _find_frame_end(archive, start, size)
            if _read_uint_at(archive, start, 4) == DATA_FRAME_MAGIC:
                frame = _read_bytes_at(archive, start, end - start)
                yield start, end - start, _decompress_frame(decompressor, frame)
        except zstandard.ZstdError:
            end = _find_next_data_frame(archive, start + 1, size)
            yield start, end - start, RecordFormatError("bad_frame")
        start = end


def _load_decompressor(
    archive: BinaryIO, size: int
) -> tuple[zstandard.ZstdDecompressor, int]:
    if _read_uint_at(archive, 0, 4) != DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    end = _find_frame_end(archive, 0, size)
    content = _read_bytes_at(archive, 8, end - 8)
    if content.startswith(_DATA_FRAME_MAGIC_BYTES):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dictionary), end


def _find_frame_end(archive: BinaryIO, start: int, size: int) -> int:
    if _read_uint_at(archive, start, 4) in SKIPPABLE_FRAME_MAGICS:
        end = start + 8 + _read_uint_at(archive, start + 4, 4)
    else:
        header = _read_bytes_at(archive, start, _MAX_FRAME_HEADER)
        checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        end = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= size:
            block_size, flags = divmod(_read_uint_at(archive, end, 3), 8)
            block_type, is_last = divmod(flags, 2)
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        end += checksum_bytes
    if end > size:
        raise zstandard.ZstdError("the frame is cut off")
    return end


def _find_next_data_frame(archive: BinaryIO, start: int, size: int) -> int:
    """Return the offset of the next data frame magic number, or ``size`` if there is none."""
    for offset in range(start, size, _SEARCH_BYTES):
        index = _read_bytes_at(
            archive, offset, _SEARCH_BYTES + len(_DATA_FRAME_MAGIC_BYTES) - 1
        ).find(_DATA_FRAME_MAGIC_BYTES)
        if index >= 0:
            return offset + index
    return size


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    stream = decompressor.decompressobj()
    content = stream.decompress(frame)
    if not stream.eof:
        raise zstandard.ZstdError("the frame is incomplete")
    return content


def _read_bytes_at(archive: BinaryIO, start: int, length: int) -> bytes:
    archive.seek(start)
    return archive.read(length)


def _read_uint_at(archive: BinaryIO, start: int, length: int) -> int:
    return int.from_bytes(_read_bytes_at(archive, start, length), "little")


def _check_digest(digest_header: str | None, content: bytes) -> None:
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.upper().rstrip("=") != _base32(digest):
            raise RecordFormatError("bad_digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")
