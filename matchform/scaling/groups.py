"""Partition sizing and handling of skewed groups that are too large for a single task."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.scaling.counts import with_packed_counts
from matchform.scaling.joins import broadcast_if_small
from matchform.scaling.lineage import materialize

GROUP_ROWS_SETTING = "spark.matchform.maxGroupRows"
DEFAULT_GROUP_ROWS = 20_000
# Vectorized arithmetic on a few narrow columns costs far less per row than sorting full rows.
ARRAY_ROWS_FACTOR = 50
BYTES_PER_TASK = 1 << 20
BYTES_PER_SPLIT = 32 << 20
# Parquet bytes per sort task. Rows take about 20 times their Parquet size in memory.
BYTES_PER_SORT = 12 << 20
# Up to this input size, an extra pass costs more than the shuffle or sort it would avoid.
SMALL_INPUT_BYTES = 8 << 20

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may sort."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify scanning its keys before a shuffle."""
    return _estimate_input_bytes(df) > SMALL_INPUT_BYTES


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` so that a compute-intensive step uses every core.

    Adaptive execution sizes partitions by bytes and would coalesce such work into a few tasks. By
    default, ``tasks`` scales with the input size. It is capped at the session's shuffle partitions.
    """
    return df.repartition(partition_count(df, tasks), *keys)


def partition_count(df: DataFrame, tasks: int | None = None) -> int:
    """Return the number of partitions that ``repartition_by_keys`` uses for ``df``."""
    spark = df.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, max_partitions)
    if tasks is None and min_partitions < max_partitions:
        tasks = _estimate_input_bytes(df) // BYTES_PER_TASK
    return min(max(tasks or 0, min_partitions), max_partitions)


def sort_partition_count(df: DataFrame) -> int:
    """Return the partition count needed to sort ``df`` in memory, at least ``partition_count``.

    With a fixed count, partitions would grow with the input until they spill. Only file sources
    are counted here, since size estimates for other inputs can be arbitrarily high.
    """
    return max(
        partition_count(df),
        _estimate_input_bytes(df, files_only=True) // BYTES_PER_SORT,
    )


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` only if the input is too small to give every core a file split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_keys(df, *keys)
        if _estimate_input_bytes(df) < cores * BYTES_PER_SPLIT
        else df
    )


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    crowded: Transform,
    limit: int | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups of at most ``limit`` rows and ``crowded`` to larger groups.

    The transforms must be equivalent: ``ordinary`` may process a group in one task, while
    ``crowded`` must distribute it. Group sizes are computed eagerly, so ``df`` should be a scan or
    already materialized. Skewed groups are identified by key hash; a collision only routes a small
    group through the slower distributed path.
    """
    key_hash = F.xxhash64(*keys)
    group_sizes = df.groupBy(key_hash.alias("_crowded")).count()
    skewed_groups = group_sizes.where(
        F.col("count") > (limit or max_group_rows(df.sparkSession))
    )
    if skewed_groups.isEmpty():
        return ordinary(df)
    skewed_groups = broadcast_if_small(materialize(skewed_groups.select("_crowded")))
    is_skewed = key_hash == F.col("_crowded")
    return ordinary(df.join(skewed_groups, is_skewed, "left_anti")).unionByName(
        crowded(df.join(skewed_groups, is_skewed, "left_semi"))
    )


def reduce_groups(df: DataFrame, keys: Sequence[str], reduce: Transform) -> DataFrame:
    """Apply ``reduce``, which starts with a top-N per ``keys``, to a scan of any size.

    A top-N makes each map task sort its entire file split, which spills on large tables. For those,
    normal-sized groups are shuffled unsorted into many small partitions, and only skewed groups
    are reduced map-side before the shuffle.
    """
    if not is_large_input(df):
        return reduce(df)

    def reduce_after_shuffle(subset: DataFrame) -> DataFrame:
        num_partitions = sort_partition_count(df)
        return reduce(
            with_packed_counts(
                subset, lambda x: x.repartition(num_partitions, *keys), keys
            )
        )

    return transform_by_group_size(df, keys, reduce_after_shuffle, reduce)


def solve_by_group(
    df: DataFrame,
    keys: Sequence[str],
    pandas_solver: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    crowded: Transform,
) -> DataFrame:
    """Run an iterative solver per group: ``pandas_solver`` if it fits in memory, else ``crowded``.

    ``pandas_solver`` receives a batch of complete groups, so each iteration can be vectorized
    across all of them.
    """
    df = materialize(df)
    batch_size = max_group_rows(df.sparkSession)
    num_batches = df.count() // batch_size + 1

    def solve_in_batches(subset: DataFrame) -> DataFrame:
        batched = subset.withColumn(
            "_batch", F.pmod(F.xxhash64(*keys), F.lit(num_batches))
        )
        grouped = repartition_by_keys(batched, "_batch", tasks=num_batches).groupBy(
            "_batch"
        )
        return grouped.applyInPandas(pandas_solver, schema)

    return transform_by_group_size(
        df, keys, solve_in_batches, crowded, limit=batch_size * ARRAY_ROWS_FACTOR
    )


def _estimate_input_bytes(df: DataFrame, files_only: bool = False) -> int:
    """Sum the size estimates of the plan's leaf nodes, since Spark greatly overestimates joins."""
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [java_leaves.apply(index) for index in range(java_leaves.size())]
    sources = [
        leaf
        for leaf in leaves
        if not files_only or leaf.nodeName() == "LogicalRelation"
    ]
    return sum(leaf.stats().sizeInBytes() for leaf in sources)
