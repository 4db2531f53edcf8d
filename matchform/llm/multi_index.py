"""Approximate nearest neighbours by cosine, through multi-index hashing of learned binary codes.

A rotation learned by iterative quantization (Gong and Lazebnik, 2011) turns each vector into 64
sign bits. Codes are cut into substrings, each with its own table. Two codes within a Hamming radius
must be within a share of it on some substring, so probing each table that far finds them all
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Only
those are scored on their floats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import bounds_of, ranges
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

CODE_BITS = 64
# About the logarithm of a block's rows each, so that a table has one code per bucket.
SUBSTRING_BITS = (13, 13, 13, 13, 12)
TARGET_RECALL = 0.97

_ROTATION_PASSES = 30
_CALIBRATION_QUERIES = 400


@dataclass(frozen=True)
class CodeIndex:
    """A stored ``table`` of vectors with their ``code``, and by dimension what was learned."""

    table: DataFrame
    coders: dict[int, "Coder"]
    samples: dict[int, np.ndarray]


def build_code_index(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CodeIndex:
    """Learn the rotation from at most ``sample_rows`` vectors, and give every vector its code.

    Rows take no part if their ``vec_id`` is null or their ``embedding`` is null, zero or has a null
    or non-finite component. Of rows that share an id, the smallest vector counts, once. Other
    columns are ignored.
    """
    with temporary_tables(vectors.sparkSession) as store:
        usable = store(_nonzero(vectors))
        samples = {
            size: _unit(rows)
            for size, rows in sample_vectors(usable, sample_rows).items()
        }
        coders = {size: Coder(sample) for size, sample in samples.items()}
        return CodeIndex(_with_codes(usable, coders), coders, samples)


def nearest_neighbours(
    queries: DataFrame,
    index: CodeIndex,
    k: int,
    target_recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Each query's ``k`` nearest found, as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    The Hamming radius is the one that holds ``target_recall`` of the true neighbours within the
    index's sample; among all vectors neighbours are nearer still. A target of 1 searches exactly.
    One block widens the radius until it has ``k`` candidates, so a remote query gets answers too.

    Queries are read like indexed vectors. Their candidates are the indexed vectors of the same
    dimension and another id; if there are fewer than ``k``, all are returned. Ties go to the
    smaller ``vec_id``. No queries or no candidates give no rows.
    """
    radii = {
        size: _radius_for(sample, index.coders[size], k, target_recall)
        for size, sample in index.samples.items()
    }

    def search(asking: pa.Table, holding: pa.Table) -> list[Neighbours]:
        ids, (vectors, lengths) = holding["vec_id"].to_numpy(), _with_lengths(holding)
        tables = SubstringTables(holding["code"].to_numpy())
        radius = radii.get(vectors.shape[1], CODE_BITS)
        widest = CODE_BITS if holding["member_block"][0].as_py() == 0 else radius
        found = []
        for own_id, code, query, length in zip(
            asking["vec_id"].to_numpy(),
            asking["code"].to_numpy(),
            *_with_lengths(asking)
        ):
            for reach in range(radius, widest + 1):
                rows = tables.within(code, reach)
                rows = rows[ids[rows] != own_id]
                if len(rows) >= k:
                    break
            # Summed row by row, so that equal vectors get the same score in any block.
            cosines = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * length)
            found.append(best_of(ids[rows], cosines, k))
        return found

    prepared = _with_codes(_nonzero(queries), index.coders)
    return search_blocks(
        prepared, index.table, search, k, "double", max(block_rows, 16 * k)
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``; 1 if there are none."""
    hits = found.selectExpr("query_id", "vec_id", "1 AS hit")
    marked = exact.join(hits, ["query_id", "vec_id"], "left")
    return marked.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


class Coder:
    """Centres unit vectors and rotates them so that their signs lose as little as possible."""

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        start = np.random.default_rng(0).normal(size=(sample.shape[1], CODE_BITS))
        self.rotation = _nearest_rotation(start)
        for _ in range(_ROTATION_PASSES):
            self.rotation = _nearest_rotation(
                centred.T @ np.sign(centred @ self.rotation)
            )

    def codes(self, units: np.ndarray) -> np.ndarray:
        signs = (units - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view("<i8").ravel()


class SubstringTables:
    """One table per substring, from its value to the rows whose codes have it."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = []
        for shift, bits in zip(bounds_of(SUBSTRING_BITS), SUBSTRING_BITS):
            mask = (1 << bits) - 1
            keys = (codes >> shift) & mask
            sizes = np.bincount(keys, minlength=mask + 1)
            self._tables.append(
                (shift, mask, bounds_of(sizes), sizes, np.argsort(keys))
            )
        self._flips: dict[int, list[np.ndarray]] = {}

    def within(self, code: np.int64, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        if radius not in self._flips:
            self._flips[radius] = _probe_patterns(radius)
        hits = []
        for (shift, mask, starts, sizes, rows), flips in zip(
            self._tables, self._flips[radius]
        ):
            probes = ((code >> shift) & mask) ^ flips
            hits.append(rows[ranges(starts[probes], sizes[probes])])
        hits = np.concatenate(hits)
        return np.unique(hits[hamming(self._codes[hits], code) <= radius])


def hamming(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The numbers of bits in which signed 64-bit codes differ."""
    return np.bitwise_count((codes ^ others).view(np.uint64))


def _probe_patterns(radius: int) -> list[np.ndarray]:
    """The bits to flip in each substring.

    A code that is out of reach in every table differs by more than ``radius`` bits in all.
    """
    tables = len(SUBSTRING_BITS)
    return [
        np.flatnonzero(
            np.bitwise_count(np.arange(1 << bits)) <= (radius - number) // tables
        )
        for number, bits in enumerate(SUBSTRING_BITS)
    ]


def _radius_for(sample: np.ndarray, coder: Coder, k: int, target_recall: float) -> int:
    if target_recall >= 1 or len(sample) <= max(k, _CALIBRATION_QUERIES):
        return CODE_BITS
    cosines = sample[:_CALIBRATION_QUERIES] @ sample.T
    np.fill_diagonal(cosines, -np.inf)
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    codes = coder.codes(sample)
    distances = hamming(codes[nearest], codes[:_CALIBRATION_QUERIES, None])
    return int(np.quantile(distances, target_recall, method="higher"))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _nonzero(vectors: DataFrame) -> DataFrame:
    return usable_vectors(vectors, "exists(embedding, x -> x <> 0)")


def _with_codes(vectors: DataFrame, coders: dict[int, Coder]) -> DataFrame:
    def encode(rows: np.ndarray) -> pa.Array:
        """A dimension too rare for the sample has one code for all, and so is searched exactly."""
        coder = coders.get(rows.shape[1])
        return pa.array(
            coder.codes(_unit(rows)) if coder else np.zeros(len(rows), np.int64)
        )

    return materialize_as_table(vectors.withColumn("code", map_vectors(encode, "long")))


def _rescaled(vectors: np.ndarray) -> np.ndarray:
    """Scaling by a power of two changes no cosine, and keeps the squares from overflowing."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_lengths(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = _rescaled(as_matrix(rows["embedding"], float))
    return vectors, np.linalg.norm(vectors, axis=1)
