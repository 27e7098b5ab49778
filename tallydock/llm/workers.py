"""Helpers for running vectorized code on size-bounded slices in Spark's Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.filesystem import Folder
from tallydock.scratch import shared_folder

SLICE_BYTES = 1024 * 1024

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields array-like columns in ``ddl`` order."""
    ship_package_to_executors(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, dtype) for values, dtype in zip(columns, schema.types)
            ]
            if arrays:
                yield pa.record_batch(arrays, schema=schema)

    return df.mapInArrow(run, ddl)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function over an array of texts. Texts must not be null."""
    ship_package_to_executors(spark)

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays(
            [pa.array(func(texts[row_slice])) for row_slice in slices]
        )

    return arrow_udf(run, return_type)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``text``. Longer texts stay intact."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices that each total less than ``limit``, excluding their last item."""
    bucket_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the text boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_utf8_buffers`. Offsets must fall on character boundaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on executors, even if it is only installed on the driver."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    shared_dir = Folder(spark, shared_folder(spark))
    zip_name = f"tallydock-{uuid.uuid4().hex}.zip"
    shared_dir.write_bytes(zip_name, buffer.getvalue())
    shared_dir.discard_at_exit(zip_name)
    spark.sparkContext.addPyFile(shared_dir.uri(zip_name))
    _initialized_contexts.add(spark.sparkContext)
