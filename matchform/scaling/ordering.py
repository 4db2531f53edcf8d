"""Row number, lag and rank operations for groups of any size.

A window sorts each group in a single task. ``add_row_number_distributed`` and ``rank_across_tasks``
give the same results while distributing each group across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.scaling.groups import transform_by_group_size
from matchform.scaling.joins import broadcast_if_small, join_null_safe
from matchform.scaling.lineage import materialize

Order = Sequence[Column | str]


def add_global_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_rows.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row["_slice"] for row in partition_stats), default=0))
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = F.expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return sorted_rows.withColumn(name, row_number).drop("_slice", "_serial")


def add_row_number_windowed(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group using a window. Each group must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(window).cast("bigint"))


def add_row_number_distributed(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group by subtracting group offsets from global row numbers."""
    numbered = add_global_row_number(rows, [*keys, *order], name)
    group_starts = materialize(numbered.groupBy(*keys).agg(F.min(name).alias("_start")))
    return (
        join_null_safe(numbered, broadcast_if_small(group_starts), keys)
        .withColumn(name, F.expr(f"{name} - _start + 1"))
        .drop("_start")
    )


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order``, which must have no ties."""
    return transform_by_group_size(
        rows,
        keys,
        ordinary=lambda subset: add_row_number_windowed(subset, keys, order, name),
        crowded=lambda subset: add_row_number_distributed(subset, keys, order, name),
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: Order, column: str, name: str
) -> DataFrame:
    """Add the previous row's ``column`` value as ``name``, or null for a group's first row."""

    def lag_windowed(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            name, F.lag(column).over(Window.partitionBy(*keys).orderBy(*order))
        )

    def lag_distributed(subset: DataFrame) -> DataFrame:
        numbered = add_global_row_number(subset, [*keys, *order], "_number")
        lagged = numbered.selectExpr(
            *keys, "_number + 1 AS _number", f"{column} AS {name}"
        )
        return join_null_safe(numbered, lagged, [*keys, "_number"], "left").drop(
            "_number"
        )

    return transform_by_group_size(rows, keys, lag_windowed, lag_distributed)


def rank_in_windows(
    rows: DataFrame, keys: Sequence[str], row_id: str, scores: Sequence[str], size: str
) -> DataFrame:
    """Replace each ``scores`` column with its rank in the group. Each group must fit in one task.

    Scores must be non-null and of the same type, and are ranked in ascending order. Ties get their
    truncated average rank: 1, 5, 5, 5 rank as 1, 3, 3, 3. ``row_id`` must be unique within a group.
    The group's row count is added as ``size``. Scores are unpivoted and ranked in a single sort of
    narrow rows, which is about twice as fast as sorting the full rows once per score.
    """
    window = f"PARTITION BY {', '.join(keys)}, _index ORDER BY _score"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked = _unpivot_scores(rows, [row_id, *keys], scores).selectExpr(
        "*",
        f"int((rank() OVER ({window}) + count(1) OVER ({window})) DIV 2) AS _rank",
        f"count(1) OVER ({unbounded_window}) AS _size",
    )
    return _pivot_ranks(ranked, [row_id, *keys], scores, size)


def rank_in_arrays(
    rows: DataFrame, keys: Sequence[str], scores: Sequence[str], size: str
) -> DataFrame:
    """Compute the same ranks as ``rank_in_windows`` for very small groups, without unpivoting.

    A score's rank is the midpoint of its first and last positions in the group's sorted array.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    collect_expr = f"collect_list(struct({', '.join(value_cols)}))"
    aggregates = [f"{collect_expr} AS _rows", f"count(1) AS {size}"]
    rank_exprs = {}
    for score in scores:
        aggregates.append(f"sort_array({collect_expr}.{score}) AS _up_{score}")
        aggregates.append(f"sort_array({collect_expr}.{score}, false) AS _down_{score}")
        position_sum = f"array_position(_up_{score}, {score}) + {size} + 1 - array_position(_down_{score}, {score})"
        rank_exprs[score] = f"int(({position_sum}) DIV 2) AS {score}"
    exploded = (
        rows.groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .selectExpr("*", "inline(_rows)")
    )
    return exploded.selectExpr(
        *[rank_exprs.get(column, column) for column in rows.columns], size
    )


def rank_across_tasks(
    rows: DataFrame, keys: Sequence[str], row_id: str, scores: Sequence[str], size: str
) -> DataFrame:
    """Rank low-cardinality scores like ``rank_in_windows``, but for groups of any size.

    A rank depends only on the number of lower and equal scores, so ranks are computed on one
    histogram per group and score column, then joined back to the rows.
    """
    bin_keys = [*keys, "_index", "_score"]
    unpivoted = _unpivot_scores(rows, [row_id, *keys], scores)
    window = f"PARTITION BY {', '.join(keys)}, _index"
    cumulative_count = f"sum(count) OVER ({window} ORDER BY _score)"
    histograms = unpivoted.groupBy(*bin_keys).count()
    rank_lookup = histograms.selectExpr(
        *bin_keys,
        f"int((2 * {cumulative_count} - count + 1) DIV 2) AS _rank",
        f"sum(count) OVER ({window}) AS _size",
    )
    ranked = join_null_safe(
        unpivoted, broadcast_if_small(materialize(rank_lookup)), bin_keys
    )
    return _pivot_ranks(ranked, [row_id, *keys], scores, size)


def _unpivot_scores(
    rows: DataFrame, id_cols: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per score, storing the remaining columns only on the first score's row."""
    other_cols = [
        column for column in rows.columns if column not in {*id_cols, *scores}
    ]
    explode_expr = f"posexplode(array({', '.join(scores)})) AS (_index, _score)"
    others_expr = f"if(_index = 0, struct({', '.join(other_cols)}), NULL) AS _others"
    return rows.selectExpr("*", explode_expr).selectExpr(
        *id_cols, "_index", "_score", others_expr
    )


def _pivot_ranks(
    ranked: DataFrame, id_cols: Sequence[str], scores: Sequence[str], size: str
) -> DataFrame:
    rank_exprs = [
        f"max(if(_index = {index}, _rank, 0)) AS {name}"
        for index, name in enumerate(scores)
    ]
    aggregates = [
        "first(_others, true) AS _others",
        *rank_exprs,
        f"max(_size) AS {size}",
    ]
    pivoted = ranked.groupBy(*id_cols).agg(*map(F.expr, aggregates))
    return pivoted.selectExpr(*id_cols, "_others.*", *scores, size)
