"""SentencePiece encoding and decoding of a corpus, in one scan and without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallydock.llm.corpus import select_doc_texts
from tallydock.llm.piece_model import PieceModel
from tallydock.llm.tokenizing import TOKENIZER_SLICE_BYTES
from tallydock.llm.transducer import Transducer
from tallydock.llm.workers import (
    SLICE_BYTES,
    map_batches,
    slice_by_size,
    split_text_batches,
)


def encode_pieces(
    docs: DataFrame, model_file: str | Path, *, verify: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without BOS or EOS tokens.

    With ``verify``, the ids are decoded again and ``restored`` indicates whether the text
    round-trips. This fails only if normalization is lossy, e.g. when the text contains U+2581.

    Null or empty text produces no ids. All rows are encoded, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    model_bytes = _read_model(model_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_text_batches(batches, TOKENIZER_SLICE_BYTES):
            ids = _load_transducer(model_bytes).encode(batch["text"])
            for row_slice in slice_by_size(ids.value_lengths().to_numpy(), SLICE_BYTES):
                columns = [batch["doc_id"][row_slice], ids[row_slice]]
                if verify:
                    decoded = _load_transducer(model_bytes).decode(ids[row_slice])
                    columns.append(pc.equal(decoded, batch["text"][row_slice]))
                yield columns

    schema = "doc_id bigint, ids array<int>" + (", restored boolean" if verify else "")
    return map_batches(select_doc_texts(docs), encode_partition, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Control ids and null lists decode to an empty string. Unknown, null or out-of-range ids decode
    to U+2047 surrounded by spaces, and invalid UTF-8 bytes decode to U+FFFD.
    """
    model_bytes = _read_model(model_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield batch["doc_id"][row_slice], _load_transducer(model_bytes).decode(
                    batch["ids"][row_slice]
                )

    typed_df = encoded_df.select(
        encoded_df["doc_id"].cast("long"), encoded_df["ids"].cast("array<bigint>")
    )
    return map_batches(typed_df, decode_partition, "doc_id bigint, text string")


def _read_model(model_file: str | Path) -> bytes:
    """Read the model bytes for the task closure, validating them on the driver to fail fast."""
    model_bytes = Path(model_file).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


@lru_cache(maxsize=1)
def _load_transducer(model_bytes: bytes) -> Transducer:
    return Transducer(PieceModel.parse(model_bytes))
