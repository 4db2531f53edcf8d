"""Shared vector search helpers: input validation, bounded sampling and blockwise top-k search."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matchform.llm.bounded import sample_by_key
from matchform.scaling.groups import repartition_by_keys
from matchform.scaling.joins import broadcast_if_small
from matchform.scaling.lineage import materialize_as_table

BLOCK_ROWS = 8192
SAMPLE_ROWS = 8192

_TILE_KEY = ["dimension", "query_block", "member_block"]

# The ids and scores of one query's nearest neighbours, in descending score order.
Neighbours = tuple[np.ndarray, np.ndarray]


def filter_valid_vectors(vectors: DataFrame, condition: str) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of finite vectors that meet a SQL ``condition``.

    Valid rows are deduplicated by id, keeping the smallest embedding.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_vectors = vectors.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND {condition}"
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors)).astype(dtype)


def sample_vectors(vectors: DataFrame, max_rows: int) -> dict[int, np.ndarray]:
    """Sample up to ``max_rows`` materialized ``vectors`` by id hash into a matrix per dimension."""
    sample = (
        sample_by_key(vectors, "vec_id", max_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dims = sample.value_lengths().to_numpy()
    return {
        int(dim): as_matrix(sample.filter(dims == dim), float)
        for dim in np.unique(dims)
    }


def map_vectors(func: Callable[[np.ndarray], pa.Array], return_type: str) -> Column:
    """Return a column that applies ``func`` to embeddings, batched into a matrix per dimension."""

    def apply_by_dimension(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        results = [
            func(as_matrix(vectors.filter(dims == dim), float))
            for dim in np.unique(dims)
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    return F.arrow_udf(apply_by_dimension, return_type)("embedding")


def select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> Neighbours:
    """Return the top ``k`` ids and scores, breaking ties by the smaller id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], list[Neighbours]],
    k: int,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` neighbours.

    Both materialized inputs are hash-partitioned by id into blocks of about ``block_rows``, so
    duplicate vectors cause no skew. ``search_fn`` is called for each pair of query and corpus
    blocks of the same dimension and returns at most ``k`` neighbours per query. The results are
    reduced to the top ``k`` again before and after the final shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dimension_expr = "size(embedding) AS dimension"
    tagged_dims = queries.selectExpr(dimension_expr, "true AS asks").union(
        corpus.selectExpr(dimension_expr, "false")
    )
    block_counts = materialize_as_table(
        tagged_dims.groupBy("dimension")
        .agg(
            F.expr(f"ceil(count_if(asks) / {block_rows}) AS query_blocks"),
            F.expr(f"ceil(count_if(NOT asks) / {block_rows}) AS member_blocks"),
        )
        .filter("query_blocks > 0 AND member_blocks > 0")
    )
    [num_tiles] = block_counts.selectExpr(
        "coalesce(sum(query_blocks * member_blocks), 0)"
    ).first()
    block_counts = broadcast_if_small(block_counts)

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled = (
            df.selectExpr("*", dimension_expr)
            .join(block_counts, "dimension")
            .selectExpr(
                *df.columns,
                "dimension",
                f"pmod(hash(vec_id), {side}_blocks) AS {side}_block",
                f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
            )
        )
        # New column ids prevent Spark from treating the two sides as an ambiguous self-join.
        return repartition_by_keys(
            tiled.toDF(*tiled.columns), *_TILE_KEY, tasks=4 * num_tiles
        ).groupBy(*_TILE_KEY)

    def search_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        neighbours = (
            search_fn(query_block, corpus_block)
            if len(query_block) and len(corpus_block)
            else []
        )
        counts = [len(ids) for ids, _ in neighbours]
        return pa.table(
            {
                "query_id": np.repeat(
                    query_block["vec_id"].to_numpy()[: len(neighbours)], counts
                ),
                "vec_id": np.concatenate(
                    [np.empty(0, np.int64), *(ids for ids, _ in neighbours)]
                ),
                "score": np.concatenate(
                    [np.empty(0, score_type), *(scores for _, scores in neighbours)]
                ),
            }
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(queries, "query", "member")
        .cogroup(group_by_tile(corpus, "member", "query"))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
