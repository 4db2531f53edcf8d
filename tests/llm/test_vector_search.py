"""Test exact and approximate nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchform.llm import multi_index, pivot_search, queries
from tests.helpers import create_df
from tests.llm.helpers import to_multiset, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [NAN, 1.0]),
    (903, [1.0, -INFINITY]),
]
INVALID_VECTORS += [(None, [1.0, 1.0])]


def create_vector_df(spark, rows: list[tuple]):
    vectors_df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    return with_conflicting_columns(
        vectors_df, "dimension", "code", "distances", "score", "rank", "x"
    )


def read_vectors(data_dir) -> dict[int, np.ndarray]:
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    return {row["vec_id"]: np.array(row["embedding"]) for row in rows}


def generate_edge_case_vectors() -> dict[int, np.ndarray]:
    """Generate 3-D vectors with many ties (a third are identical), plus 2-, 7- and 100-D vectors."""
    rng = np.random.default_rng(1)
    rows = [*rng.choice([-1.5, -1, -0.5, 0.5, 1, 1.5], (200, 3)), *np.ones((100, 3))]
    rows += [*rng.normal(size=(3, 2)), np.ones(7), *rng.normal(size=(20, 100)) * 1e5]
    return dict(enumerate(rows, -50))


def inner_products(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.floor(256 * others).astype(np.int64) @ np.floor(256 * query).astype(
        np.int64
    )


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    norm_products = np.sqrt(np.square(others).sum(axis=1)) * np.sqrt(
        np.square(query).sum()
    )
    return (others * query).sum(axis=1) / norm_products


def brute_force_top_five(
    vectors: dict[int, np.ndarray], query_stride: int, score_fn
) -> list[tuple]:
    neighbours = []
    for query_id, query in vectors.items():
        if query_id % query_stride:
            continue
        ids = [
            i
            for i, candidate in vectors.items()
            if i != query_id and len(candidate) == len(query)
        ]
        scores = (
            score_fn(query, np.array([vectors[i] for i in ids])).tolist() if ids else []
        )
        ranked = sorted(zip(ids, scores), key=lambda pair: (-pair[1], pair[0]))
        neighbours += [
            (query_id, rank, *pair) for rank, pair in enumerate(ranked[:5], 1)
        ]
    return neighbours


def test_exact_search_matches_brute_force_on_sample(spark, corpus_dir):
    expected = brute_force_top_five(read_vectors(corpus_dir), 50, inner_products)
    assert to_multiset(queries.exact_neighbours(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_exact_search_handles_edge_case_vectors_across_blocks(spark):
    vectors = generate_edge_case_vectors() | {
        500: np.zeros(3),
        501: np.zeros(0),
        502: np.zeros(0),
    }
    rows = [(i, vector.tolist()) for i, vector in vectors.items()]
    vectors_df = create_vector_df(
        spark, rows + rows[:9] + INVALID_VECTORS + [(0, [9.0] * 3), (904, [1e300, 0.0])]
    )
    index = pivot_search.build_pivot_index(vectors_df, sample_rows=30)
    neighbours_df = pivot_search.top_inner_products(vectors_df, index, 5, block_rows=70)
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_top_five(vectors, 1, inner_products)
    )


def test_pivots_prune_most_candidates_in_clustered_data():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    points += rng.normal(size=points.shape) / 20
    vectors = np.floor(256 * points)
    distances = pivot_search.pivot_distances(
        vectors, pivot_search.farthest_first(vectors, 32)
    )
    block = pivot_search.PivotBlock(
        np.arange(4000), vectors.astype(np.int64), distances
    )
    neighbours = []
    for query_id in range(0, 4000, 200):
        ids, scores = block.search(
            query_id, vectors[query_id].astype(np.int64), distances[query_id], 5
        )
        neighbours += [
            (query_id, rank, *pair) for rank, pair in enumerate(zip(ids, scores), 1)
        ]
    assert neighbours == brute_force_top_five(
        dict(enumerate(points)), 200, inner_products
    )
    assert block.scored < 0.1 * 20 * 4000


@pytest.mark.parametrize("radius", [0, 3, 4, 5, 14, 27, 64])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flip_mask = rng.random((5000, 64)) < rng.random((5000, 1))
    code = np.int64(-0x123456789ABCDEF)
    tables = multi_index.SubstringTables(
        np.packbits(flip_mask, axis=1).view("<i8").ravel() ^ code
    )
    expected = np.flatnonzero(flip_mask.sum(axis=1) <= radius).tolist()
    assert expected and tables.within(code, radius).tolist() == expected


def test_learned_rotation_has_lower_quantisation_error_than_random():
    rng = np.random.default_rng(3)
    sample = rng.normal(size=(20, 64))[rng.integers(20, size=1000)] + rng.normal(
        size=(1000, 64)
    )
    coder = multi_index.Coder(sample)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert np.allclose(coder.rotation.T @ coder.rotation, np.eye(64))
    l1_norms = [
        np.abs((sample - coder.centre) @ r).sum()
        for r in (coder.rotation, random_rotation)
    ]
    assert l1_norms[0] > 1.03 * l1_norms[1]


def test_approximate_search_recall_on_larger_sample(spark, data_root):
    vectors = read_vectors(data_root / "sf0.1")
    exact_rows = brute_force_top_five(vectors, 50, cosines)
    neighbours_df = queries.approximate_neighbours(spark, str(data_root / "sf0.1"))
    rows = neighbours_df.collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [row[:2] for row in exact_rows]
    )
    for query_id, _, vec_id, score in rows:
        assert score == cosines(vectors[query_id], vectors[vec_id][None])[0]
    hits = {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in exact_rows}
    recall = multi_index.recall(
        neighbours_df, spark.createDataFrame(exact_rows, neighbours_df.schema)
    )
    assert recall == len(hits) / len(exact_rows) >= 0.9


def test_approximate_search_handles_edge_case_vectors_across_blocks(spark):
    vectors = generate_edge_case_vectors()
    rows = [(i, vector.tolist()) for i, vector in vectors.items()]
    vectors_df = create_vector_df(
        spark, rows + rows[:9] + INVALID_VECTORS + [(500, [0.0] * 3), (501, [])]
    )
    index = multi_index.build_code_index(vectors_df, sample_rows=30)
    neighbours_df = multi_index.nearest_neighbours(
        vectors_df, index, 5, target_recall=1, block_rows=80
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_top_five(vectors, 1, cosines)
    )


def test_outlier_query_returns_k_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(6, 64))[rng.integers(6, size=900)]
    points += rng.normal(size=points.shape) / 99
    index = multi_index.build_code_index(
        create_vector_df(spark, list(enumerate(points.tolist())))
    )
    outlier_df = create_vector_df(spark, [(-1, (rng.normal(size=64) * 1e200).tolist())])
    neighbours = multi_index.nearest_neighbours(
        outlier_df, index, 5, block_rows=200
    ).collect()
    assert sorted(row.rank for row in neighbours) == [1, 2, 3, 4, 5]
    assert all(0 < abs(row.score) < 1 for row in neighbours)


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vector_df(spark, [])
    pivot_index = pivot_search.build_pivot_index(vectors_df)
    code_index = multi_index.build_code_index(vectors_df)
    assert pivot_search.top_inner_products(vectors_df, pivot_index, 5).collect() == []
    assert multi_index.nearest_neighbours(vectors_df, code_index, 5).collect() == []
