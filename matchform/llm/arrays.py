"""Arrow and NumPy helpers for vectorized processing of text batches as flat arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Temporary arrays use tens of bytes per byte of text, so batches are processed in chunks.
CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches the session sends to Python workers to about ``2 * CHUNK_BYTES``.

    Spark's default batches hold up to 64 MB of text, and each task keeps several off-heap copies.
    The setting is read at execution time, so it must remain set until the results are written.
    """
    spark.conf.set(BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and character offsets of a string array, like ``to_byte_buffer``."""
    utf32 = to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<i4"), sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and offsets. Inverse of ``to_code_points``."""
    data = np.frombuffer(
        code_points.astype("<i4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return from_byte_buffer(data, byte_offsets[offsets]).view(pa.string())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(offsets: np.ndarray, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Split values into contiguous slices of at most ``chunk_size``, excluding each first value."""
    chunk_starts = np.flatnonzero(
        np.diff(offsets[1:] // chunk_size, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(offsets) - 1])]


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each one's ``text`` column holds about ``CHUNK_BYTES``."""
    for batch in batches:
        for row_slice in chunk_slices(to_byte_buffer(batch["text"])[1]):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF that returns ``return_type``."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(to_byte_buffer(texts)[1]):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for record-oriented file formats.

    Rows are transferred in Arrow batches, which are flushed early if they hold large binary values.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                yield from batch.slice(start, CHUNK_ROWS).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= CHUNK_BYTES or len(buffer) >= CHUNK_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
