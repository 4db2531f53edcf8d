"""Best-fit packing of documents into training sequences using the sum-of-squares heuristic.

Follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): balance the number
of open sequences across gap sizes (remaining capacity) so that later pieces find an exact fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from matchform.llm.arrays import map_texts
from matchform.llm.tokens import ID_BYTES, Encoder

SEQUENCE_TOKENS = 4096

_NO_SEQUENCE = np.iinfo(np.int32).max


def split_into_pieces(
    documents: DataFrame, encode: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``documents`` and split each into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Null or empty text produces one piece containing the end token id. Rows with a null
    or duplicate ``doc_id`` are kept. Other columns are ignored.
    """
    encoded = documents.select(
        "doc_id", map_texts(encode, "text", "binary").alias("all_ids")
    )
    piece_bytes = capacity * ID_BYTES
    last_piece_expr = f"int((length(all_ids) - 1) DIV {piece_bytes})"
    return encoded.selectExpr(
        "*", f"explode(sequence(0, {last_piece_expr})) AS piece"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"least(length(all_ids) - piece * {piece_bytes}, {piece_bytes}) DIV {ID_BYTES} AS length",
        f"substring(all_ids, piece * {piece_bytes} + 1, {piece_bytes}) AS ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are rebalanced across partitions regardless of key, and each partition is packed in a
    streaming pass, longest first. This leaves about one partially filled sequence per partition.
    Ties on length are broken by the other columns, so task retries are deterministic.

    All columns are kept, but existing ``sequence_id`` and ``offset`` columns are replaced. Both are
    null if ``length`` is null or not between 1 and ``capacity``. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = pieces.select("length", F.struct("*").alias("piece"))
    schema = (
        StructType(list(wrapped.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    tiebreak_cols = [
        F.col("piece")[field.name]
        for field in pieces.schema
        if isinstance(field.dataType, AtomicType)
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(
            capacity, first_id=TaskContext.get().partitionId() << 32
        )
        for batch in batches:
            assignments = [
                sequences.place(length) for length in batch["length"].to_pylist()
            ]
            for index, name in enumerate(("sequence_id", "offset")):
                batch = batch.append_column(
                    name, pa.array([a[index] for a in assignments], pa.int64())
                )
            yield batch

    sorted_pieces = wrapped.hint("rebalance").sortWithinPartitions(
        F.desc("length"), *tiebreak_cols
    )
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


class OpenSequences:
    """Partially filled sequences, indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int32)

    def place(self, length: int | None) -> tuple[int | None, int | None]:
        """Place a piece to minimize the sum of squared gap counts; return its sequence id and offset.

        To keep the sequence count low, a new sequence is opened only if no open one has room.
        """
        if length is None or not 0 < length <= self._capacity:
            return None, None
        if gap := self._best_gap(length):
            sequence_id = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        else:
            sequence_id, gap = self._next_id, self._capacity
            self._next_id += 1
        if gap > length:
            self._with_gap[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimizes the sum of squared counts, or None if no sequence has room.

        Moving a sequence from a gap with count a to one with count b changes the sum by
        2 (b - a) + 2. A full sequence is no longer counted, which lowers the sum by one more. Gaps
        can therefore be ranked by b - a, provided ties are broken by the smallest gap.
        """
        source_counts = self._counts[length:]
        target_counts = self._counts[: self._capacity - length]
        if not source_counts.any():
            return None
        return length + int(
            np.where(
                source_counts > 0, target_counts - source_counts, _NO_SEQUENCE
            ).argmin()
        )
