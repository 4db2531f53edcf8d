"""Write whole binary files to shared storage from tasks, and read them by byte range.

A file is valid only once a table committed by Spark references it, so readers never use the output
of a failed task.
"""

import hashlib
import struct
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# The trailer that follows a footer: the footer length and the format's magic bytes.
_TRAILER_FORMAT = "<Q8s"


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the Spark path ``folder`` to a fully qualified URI that tasks can open."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    scheme, _, rest = qualified.toUri().toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


class ContentAddressedWriter:
    """Writes to a hidden temporary file, then renames it using its content hash.

    Two attempts of the same task therefore produce either identical files or distinct file names.
    """

    def __init__(self, folder_uri: str):
        self._storage, self._folder = FileSystem.from_uri(folder_uri)
        self._storage.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._storage.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Write ``data`` and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def append_footer(self, magic: bytes, **arrays: pa.Array) -> None:
        """Write the named arrays as a single-row Arrow IPC stream, followed by the trailer."""
        table = pa.table(
            {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()}
        )
        buffer = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(buffer, table.schema, options=options) as writer:
            writer.write_table(table)
        footer = buffer.getvalue().to_pybytes()
        self.append(footer + struct.pack(_TRAILER_FORMAT, len(footer), magic))

    def publish(self, stem: str, suffix: str) -> str:
        """Close the file, move it to its final path and return its name."""
        self._stream.close()
        filename = f"{stem}-{self._digest.hexdigest()[:16]}{suffix}"
        self._storage.move(self._draft, f"{self._folder}/{filename}")
        return filename


def open_file(folder_uri: str, filename: str) -> pa.NativeFile:
    """Open a file for range reads."""
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{filename}")


def read_footer(file: pa.NativeFile, magic: bytes) -> dict[str, pa.Array]:
    """Read the arrays written by ``ContentAddressedWriter.append_footer``."""
    footer_end = file.size() - struct.calcsize(_TRAILER_FORMAT)
    length, actual_magic = struct.unpack(
        _TRAILER_FORMAT, file.read_at(file.size() - footer_end, footer_end)
    )
    if actual_magic != magic:
        raise ValueError(
            f"Expected a file that ends in {magic!r}, but found {actual_magic!r}"
        )
    batch = pa.ipc.open_stream(
        file.read_at(length, footer_end - length)
    ).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}
