"""Near-duplicate detection using SimHash, with candidates pruned by the pigeonring principle.

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
2018). With m = d + 1, the chain's first segment must match exactly and can serve as a shuffle key.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    map_texts,
    concat_ranges,
)
from matchform.llm.words import WordBatch
from matchform.scaling.graphs import connected_components
from matchform.scaling.groups import Transform
from matchform.scaling.joins import broadcast_if_small, join_lookup
from matchform.scaling.lineage import materialize_as_table, temporary_tables

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Blocking keys are sized so that at most about this many unrelated fingerprints share a bucket.
RANDOM_COLLISION_BUCKET_ROWS = 256
# A bucket with more rows than this is salted into tiles of about this size.
TILE_ROWS = 2048

_BATCH_ROWS = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    A bit is 1 if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Words are split on ASCII whitespace and only A-Z is lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "long"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Blank texts are matched like any other, and
    duplicate rows are preserved. Rows with a null ``doc_id`` are also clustered; ``component_id``
    is null only if every ``doc_id`` in the component is null. Other columns are ignored, and empty
    input returns no rows.
    """
    clustered = _cluster_documents(
        documents, [F.col("doc_id")], shingle_words, max_distance
    )
    labels = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(clustered, labels, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then by a hash of the remaining columns.
    """
    key = {
        "unnamed": "doc_id IS NULL",
        "id": "coalesce(doc_id, 0)",
        "version": "xxhash64(text)",
    }
    key_columns = [F.expr(expr).alias(name) for name, expr in key.items()]
    clustered = _cluster_documents(documents, key_columns, shingle_words, max_distance)
    min_keys = (
        clustered.groupBy("root")
        .agg(F.min(F.struct(*key)).alias("key"))
        .select("key.*")
    )
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    # Duplicate rows are pruned map-side, and the join reuses the window's partitioning.
    return (
        documents.select(*key_columns, F.struct("*").alias("row"))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy(*key).orderBy(tiebreaker))
        )
        .filter("copy = 1")
        .join(min_keys, list(key))
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Map each linked ``fingerprint`` to ``root``, the smallest fingerprint in its cluster.

    Roots themselves are omitted. Fingerprints are deduplicated before the search. Blocking keys
    cover the first ``key_segments`` segments of a chain, by default the fewest that keep buckets
    small for the input size. Neither ``key_segments`` nor ``tile_rows`` affects the result.
    """
    ring = Ring(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["members"].offsets.to_numpy(), _BATCH_ROWS):
                yield _spanning_edges(batch[chunk], ring)

    with temporary_tables(fingerprints.sparkSession) as materialize:
        distinct_fingerprints = materialize(
            fingerprints.select("fingerprint").dropna().distinct()
        )
        keys = ring.keys(
            key_segments or ring.key_segments_for(distinct_fingerprints.count())
        )
        cells = _build_candidate_cells(
            distinct_fingerprints, keys, tile_rows, materialize
        )
        components = connected_components(
            cells.mapInArrow(find_edges, "one long, other long")
        )
        return components.toDF("fingerprint", "root")


class Ring:
    """Bit masks for a fingerprint's segments and for the chains starting at each segment."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be between 0 and {FINGERPRINT_BITS // 2 - 1}"
            )
        self.size = max_distance + 1
        bounds = [
            FINGERPRINT_BITS * half // (2 * self.size)
            for half in range(2 * self.size + 1)
        ]
        self._halves = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        chains = [
            list(accumulate(self._halves_from(start)))[1::2]
            for start in range(self.size)
        ]
        self._chains = np.array(chains, np.uint64).T
        self._budgets = [
            length * max_distance // self.size for length in range(1, self.size + 1)
        ]

    def keys(self, n_segments: int) -> list[tuple[int, int]]:
        """Return (start, mask) blocking keys such that near-duplicates match on at least one.

        A chain within its distance thresholds can differ in only a few half-segments. Each mask
        covers the first ``n_segments`` of a chain, excluding one possible set of differing halves.
        """
        thresholds = self._budgets[:n_segments]
        combos = [
            combo
            for combo in combinations(range(2 * len(thresholds)), thresholds[-1])
            if all(
                n_diffs <= thresholds[half // 2]
                for n_diffs, half in enumerate(combo, 1)
            )
        ]
        keys = []
        for start in range(self.size):
            halves = self._halves_from(start)[: 2 * n_segments]
            keys += [
                (start, sum(halves) - sum(halves[i] for i in combo)) for combo in combos
            ]
        return keys

    def key_segments_for(self, n_fingerprints: int) -> int:
        """Return the fewest key segments that keep buckets small, assuming random fingerprints."""
        for n_segments in range(1, self.size):
            key_bits = min(mask.bit_count() for _, mask in self.keys(n_segments))
            if n_fingerprints >> key_bits <= RANDOM_COLLISION_BUCKET_ROWS:
                return n_segments
        return self.size

    def within_budgets(self, diffs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of ``diffs`` whose chains from ``starts`` meet every distance limit.

        Each chain prunes the candidates for the next. The last covers the whole ring, so it is the
        full Hamming distance check.
        """
        indices = np.arange(len(diffs))
        for masks, limit in zip(self._chains[1:], self._budgets[1:]):
            indices = indices[
                np.bitwise_count(diffs[indices] & masks[starts[indices]]) <= limit
            ]
        return indices

    def _halves_from(self, start: int) -> list[int]:
        return self._halves[2 * start :] + self._halves[: 2 * start]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    has_words = words.counts > 0
    lengths = np.minimum(words.counts[has_words], shingle_words)
    n_shingles = words.counts[has_words] - lengths + 1
    starts = concat_ranges(words.bounds[:-1][has_words], n_shingles)
    spans = words.spans(starts, starts + np.repeat(lengths, n_shingles))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(SEED)), np.uint64, len(starts)
    )
    offsets = sizes_to_offsets(n_shingles)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _cluster_documents(
    documents: DataFrame,
    key_columns: list[Column],
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key_columns`` with its ``fingerprint`` and cluster ``root``."""
    fingerprints = materialize_as_table(
        documents.select(
            *key_columns, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    clusters = cluster_fingerprints(fingerprints, max_distance)
    clustered = join_lookup(fingerprints, clusters, ["fingerprint"], "left")
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def _build_candidate_cells(
    fingerprints: DataFrame,
    keys: list[tuple[int, int]],
    tile_rows: int,
    materialize: Transform,
) -> DataFrame:
    """Group distinct fingerprints into cells, each a ``members`` list of bounded size.

    Any two fingerprints that share a blocking key appear together in at least one cell. A cell is
    either a whole bucket or a pair of salted tiles from a skewed bucket.
    """
    key_exprs = [
        f"struct({start} AS start, {mask_id} AS mask, fingerprint & {_to_signed_int64(mask)}L AS bits)"
        for mask_id, (start, mask) in enumerate(keys)
    ]
    bucket_key = ["start", "mask", "bits"]
    keyed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(key_exprs)}))"
    )
    n_tiles = F.expr(f"ceil(count(1) / {tile_rows}) AS tiles")
    skewed_buckets = materialize(
        keyed.groupBy(*bucket_key).agg(n_tiles).filter("tiles > 1")
    )
    return (
        keyed.join(broadcast_if_small(skewed_buckets), bucket_key, "left")
        .fillna(1, "tiles")
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .filter("own <> other OR tiles = 1")
        .groupBy(*bucket_key, F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("start", "members")
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _spanning_edges(cells: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Return the edges of a spanning forest connecting the near-duplicates within each cell."""
    sizes = cells["members"].value_lengths().to_numpy()
    members = cells["members"].flatten().to_numpy()
    starts = np.repeat(cells["start"].to_numpy(), sizes)
    cell_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    rows = np.arange(len(members))
    for step in range(1, sizes.max()):
        rows = rows[rows + step < cell_ends[rows]]
        matches = rows[
            ring.within_budgets(bits[rows] ^ bits[rows + step], starts[rows])
        ]
        roots = _union_find(roots, node_ids[matches], node_ids[matches + step])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges and return the smallest node in each node's set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
