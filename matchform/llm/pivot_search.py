"""Exact top-k inner products of quantized vectors, by elimination with a table of pivots.

By the triangle inequality |d(q, p) - d(x, p)| is a lower bound on d(q, x) for every pivot p, and
the largest of them is the best (Micó, Oncina and Vidal's LAESA, 1994). Since twice the inner
product is |q|² + |x|² - d(q, x)², that bounds the score from above. Candidates are scored in the
order of their bounds until no bound reaches the k-th best score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.vectors import (
    BLOCK_ROWS,
    SAMPLE_ROWS,
    Neighbours,
    as_matrix,
    best_of,
    map_vectors,
    sample_vectors,
    search_blocks,
    usable_vectors,
)
from matchform.scaling.lineage import materialize_as_table, temporary_tables

SCALE = 256
PIVOTS = 32

# Stored distances are rounded to single precision, so bounds are loosened by this share of them.
_ROUNDING = 1e-5
_FIRST_BATCH = 32


@dataclass(frozen=True)
class PivotIndex:
    """A stored ``table`` of quantized vectors, each with its distances to the ``pivots``."""

    table: DataFrame
    pivots: dict[int, np.ndarray]
    scale: int


def build_pivot_index(
    vectors: DataFrame,
    scale: int = SCALE,
    pivots: int = PIVOTS,
    sample_rows: int = SAMPLE_ROWS,
) -> PivotIndex:
    """Index every ``embedding`` as floor(``scale`` * x), with pivots from ``sample_rows`` of them.

    The sample affects only how early a search stops. Rows take no part if their ``vec_id`` or
    vector is null, if a component is null or not finite, or if their scores could overflow 64 bits.
    Of rows that share an id, the smallest vector counts, once. Other columns are ignored.
    """
    with temporary_tables(vectors.sparkSession) as store:
        quantized = store(_quantize(vectors, scale))
        samples = sample_vectors(quantized, sample_rows)
        chosen = {
            size: farthest_first(sample, pivots) for size, sample in samples.items()
        }
        return PivotIndex(_with_distances(quantized, chosen), chosen, scale)


def top_inner_products(
    queries: DataFrame, index: PivotIndex, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's ``k`` highest integer scores, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are read like indexed vectors. Their candidates are all indexed vectors of the same
    dimension and another id; if there are fewer than ``k``, all are returned. Ties go to the
    smaller ``vec_id``. No queries or no candidates give no rows.
    """

    def search(asking: pa.Table, holding: pa.Table) -> list[Neighbours]:
        block = PivotBlock(*_columns(holding))
        return [block.search(*query, k) for query in zip(*_columns(asking))]

    prepared = _with_distances(_quantize(queries, index.scale), index.pivots)
    return search_blocks(prepared, index.table, search, k, "long", block_rows)


class PivotBlock:
    """A block of the pivot table. ``scored`` counts the inner products that searches needed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = float(distances.max())
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self.scored = 0

    def search(
        self, own_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> Neighbours:
        """Score growing batches of candidates in bound order, until the rest cannot even tie."""
        bounds = self._score_bounds(query, distances)
        waiting = np.argsort(-bounds)
        waiting = waiting[self._ids[waiting] != own_id]
        ids = scores = np.empty(0, np.int64)
        size = _FIRST_BATCH
        while len(waiting) and (len(ids) < k or bounds[waiting[0]] >= scores[-1]):
            rows = waiting[:size]
            waiting = waiting[size:]
            size = 2 * size
            products = self._vectors[rows] @ query
            ids, scores = best_of(
                np.append(ids, self._ids[rows]), np.append(scores, products), k
            )
            self.scored += len(rows)
        return ids, scores

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        slack = _ROUNDING * (self._farthest + float(distances.max()))
        apart = np.abs(self._by_pivot - distances[:, None]).max(axis=0).astype(float)
        squares = self._squares + np.square(query, dtype=float).sum()
        return (squares - np.square(np.maximum(apart - slack, 0)) + slack**2) / 2


def farthest_first(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` pivots: the origin, then always the vector farthest from all before it."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.square(sample).sum(axis=1)
    while len(pivots) < count and nearest.any():
        pivots.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, np.square(sample - pivots[-1]).sum(axis=1))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The Euclidean distance from every vector to every pivot, in single precision."""
    squares = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * vectors @ pivots.T, 0)).astype(np.float32)


def _quantize(vectors: DataFrame, scale: int) -> DataFrame:
    squared_length = (
        f"aggregate(embedding, 0D, (sum, x) -> sum + pow({scale}D * abs(x) + 1, 2))"
    )
    return usable_vectors(vectors, f"{squared_length} < pow(2, 63)").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * double(x))) AS embedding"
    )


def _with_distances(quantized: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    def measure(vectors: np.ndarray) -> pa.Array:
        size = vectors.shape[1]
        table = pivot_distances(vectors, pivots.get(size, np.zeros((1, size))))
        bounds = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, table.ravel())

    distances = map_vectors(measure, "array<float>")
    return materialize_as_table(quantized.withColumn("distances", distances))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = as_matrix(rows["embedding"], np.int64)
    return rows["vec_id"].to_numpy(), vectors, as_matrix(rows["distances"], np.float32)
