"""Read and write token ids as binary files of Zstandard-compressed byte or bit planes.

The high bits of token ids have much lower entropy than the low bits, so they compress better
separately. A file consists of blocks with a fixed number of ids. Each block is transposed into 4
byte planes or 32 bit planes, least significant first, and each plane is one checksummed Zstandard
frame. The footer stores the chunk index (frame offsets) and the document ids and lengths. The
Parquet table ``manifest`` lists each file with its offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    chunk_slices,
    from_byte_buffer,
    rebatch_by_text_size,
)
from matchform.llm.files import (
    ContentAddressedWriter,
    open_file,
    read_footer,
    resolve_folder_uri,
)
from matchform.llm.tokens import ID_BYTES, ID_TYPE, Encoder
from matchform.scaling.groups import repartition_by_keys
from matchform.scaling.lineage import temporary_tables

MAGIC = b"PLANES01"

_FILE_SCHEMA = (
    "file string, task int, start long, n_tokens long, n_bytes long, "
    "first_doc_id long, last_doc_id long"
)


@dataclass(frozen=True)
class BlockLayout:
    """Block size in token ids, and plane width in bits per id (1 or 8)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A block needs at least one id, and a plane has 1 or 8 bits"
            )

    @property
    def planes(self) -> int:
        return 8 * ID_BYTES // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ID_BYTES).T)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(np.stack(planes), axis=1, count=count)
            planes = list(np.packbits(bits, axis=0, bitorder="little"))
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def write_token_files(
    documents: DataFrame,
    encode: Encoder,
    folder: str,
    layout: BlockLayout = BlockLayout(),
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize ``documents`` and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Texts are range-partitioned and sorted first, then encoded once during the write. The writer
    rolls over to a new file shortly after ``file_ids`` tokens and never splits a document across
    files. Null or empty text produces only the end-of-document token. Rows that share a ``doc_id``
    are all written, ordered by text hash, and rows with a null ``doc_id`` come last. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    uri = resolve_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        batch_iter = rebatch_by_text_size(batches)
        for file_index, first_batch in enumerate(batch_iter):
            writer = _TokenFileWriter(uri, layout)
            for batch in chain([first_batch], batch_iter):
                writer.add(batch["doc_id"], encode(batch["text"]))
                if writer.n_tokens >= file_ids:
                    break
            yield writer.finish(partition_id, file_index, tokens_written)
            tokens_written += writer.n_tokens

    sorted_documents = documents.selectExpr("bigint(doc_id) AS doc_id", "text").orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    with temporary_tables(spark) as materialize:
        files = materialize(sorted_documents.mapInArrow(write_partition, _FILE_SCHEMA))
        _with_global_offsets(files).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``doc_ids`` is an optional inclusive (first, last) range. If set, only the blocks containing
    those documents are read.
    """
    uri = resolve_folder_uri(spark, folder)
    files = spark.read.parquet(f"{folder}/manifest")
    if doc_ids:
        files = files.filter(
            (files.last_doc_id >= doc_ids[0]) & (files.first_doc_id <= doc_ids[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, entry["file"]) as file:
                yield from _read_documents(file, entry["start"], doc_ids)

    partitioned = repartition_by_keys(
        files.select("file", "start"), tasks=files.count()
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_global_offsets(files: DataFrame) -> DataFrame:
    """Convert each file's task-local ``start`` to a global offset using per-task token totals."""
    totals = dict(files.groupBy("task").sum("n_tokens").collect())
    offsets = sizes_to_offsets(
        [totals.get(task, 0) for task in range(max(totals, default=0))]
    )
    return files.withColumn("start", files.start + F.lit(offsets)[files.task]).drop(
        "task"
    )


class _TokenFileWriter:
    """Incremental writer for one token file. Buffers less than one block of ids between calls."""

    def __init__(self, folder_uri: str, layout: BlockLayout):
        self._file = ContentAddressedWriter(folder_uri)
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._frame_bounds = [0]
        self._doc_ids = []
        self._lengths = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, encoded: pa.Array) -> None:
        data, offsets = to_byte_buffer(encoded)
        self._doc_ids += doc_ids.to_pylist()
        self._lengths.append(np.diff(offsets) // ID_BYTES)
        self.n_tokens += len(data) // ID_BYTES
        ids = np.concatenate([self._waiting, data.view(ID_TYPE)])
        size = self._layout.block_ids
        *blocks, self._waiting = np.split(ids, range(size, len(ids) + 1, size))
        for block in blocks:
            self._write_block(block)

    def finish(self, partition_id: int, file_index: int, start: int) -> pa.RecordBatch:
        """Flush buffered ids, write the footer, publish the file and return its manifest row."""
        if len(self._waiting):
            self._write_block(self._waiting)
        doc_ids = pa.array(self._doc_ids, pa.int64())
        self._file.append_footer(
            MAGIC,
            layout=pa.array([self._layout.block_ids, self._layout.plane_bits]),
            frame_bounds=pa.array(self._frame_bounds),
            doc_id=doc_ids,
            n_tokens=pa.array(np.concatenate(self._lengths)),
        )
        return pa.record_batch(
            {
                "file": [
                    self._file.publish(
                        f"tokens-{partition_id:06}-{file_index:04}", ".planes"
                    )
                ],
                "task": pa.array([partition_id], pa.int32()),
                "start": [start],
                "n_tokens": [self.n_tokens],
                "n_bytes": [self._file.size],
                "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
                "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            }
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            self._file.append(self._compressor.compress(plane))
            self._frame_bounds.append(self._file.size)


def _read_documents(
    file: pa.NativeFile, file_start: int, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    footer = read_footer(file, MAGIC)
    layout = BlockLayout(*footer["layout"].to_pylist())
    frame_bounds = footer["frame_bounds"].to_numpy()
    doc_ids = footer["doc_id"]
    doc_offsets = sizes_to_offsets(footer["n_tokens"].to_numpy())
    block_size = layout.block_ids
    total_tokens = doc_offsets[-1]
    decompress = zstandard.ZstdDecompressor().decompress

    @lru_cache(maxsize=1)
    def read_block(block_index: int) -> np.ndarray:
        offsets = frame_bounds[block_index * layout.planes :][: layout.planes + 1]
        compressed = np.frombuffer(
            file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(compressed, offsets[1:-1] - offsets[0])
        planes = [np.frombuffer(decompress(frame), np.uint8) for frame in frames]
        return layout.from_planes(
            planes, min(block_size, total_tokens - block_index * block_size)
        )

    if id_range:
        valid_ids = doc_ids.drop_null().to_numpy()
        low = valid_ids.searchsorted(id_range[0])
        high = valid_ids.searchsorted(id_range[1], side="right")
        doc_ids = doc_ids[low:high]
        doc_offsets = doc_offsets[low : high + 1]
    for chunk in chunk_slices(doc_offsets):
        offsets = doc_offsets[chunk.start : chunk.stop + 1]
        block_indices = range(
            offsets[0] // block_size, (offsets[-1] - 1) // block_size + 1
        )
        ids = np.concatenate([read_block(i) for i in block_indices])[
            offsets[0] % block_size :
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[chunk],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_byte_buffer(ids, (offsets - offsets[0]) * ID_BYTES),
            }
        )
