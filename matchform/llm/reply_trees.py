"""Enumerate the root-to-leaf paths of reply trees with self-joins and rank them by score."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.scaling.groups import Transform
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize_as_table, temporary_tables
from matchform.scaling.ordering import with_lag

# The struct makes the join key null-safe, so rows with a null conv_id form one conversation.
TREE_KEY_EXPR = "struct(conv_id) AS tree"

_MAX_TURN = (1 << 63) - 1


def turns_to_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert linear conversations to (links, messages), with each turn replying to the previous one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers may have gaps. Rows with
    the same turn number are all kept and share a message id. Null turn numbers sort last.
    """
    message_id_expr = f"coalesce(bigint(turn), {_MAX_TURN}L) AS message_id"
    messages = turns.selectExpr("conv_id", message_id_expr, "role", "text")
    nodes = materialize_as_table(messages.select("conv_id", "message_id").distinct())
    links = with_lag(nodes, ["conv_id"], ["message_id"], "message_id", "parent_id")
    return links.withColumn("score", F.lit(None).cast("double")), messages


def select_best_branches(links: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the top ``max_branches`` paths of each tree, or on all paths if None.

    ``links`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``; other columns are
    ignored. The result has ``conv_id``, ``branch`` (one-based rank), the branch's ``score``,
    ``depth`` (zero-based) and ``message_id``.

    A branch's score is the mean of its messages' finite scores; branches with none rank last. Ties
    are broken by the longer branch, then the smaller leaf id. A message whose parent is null or
    missing is a root. Rows are deduplicated by id, taking the minimum parent id and maximum score.
    Messages with a null id, or that cannot reach a root because of a cycle, are dropped.
    """
    with temporary_tables(links.sparkSession) as materialize:
        nodes = materialize(
            links.filter("message_id IS NOT NULL").groupBy(
                F.expr(TREE_KEY_EXPR), F.col("message_id").alias("node")
            )
            # Decimal sums are order-independent, so ties between branches are deterministic.
            .agg(
                F.min("parent_id").alias("parent"),
                F.expr("max(try_cast(score AS decimal(27, 12))) AS score"),
            )
        )
        path_nodes = materialize(
            _leaf_to_root_paths(nodes, materialize).join(
                nodes.drop("parent"), ["tree", "node"]
            )
        )
        rank_window = Window.partitionBy("tree").orderBy(
            F.desc("score"), F.desc("size"), "leaf"
        )
        ranked = (
            path_nodes.groupBy("tree", "leaf")
            .agg(F.avg("score").alias("score"), F.count("*").alias("size"))
            .withColumn("branch", F.row_number().over(rank_window))
        )
        top_branches = (
            ranked
            if max_branches is None
            else ranked.filter(F.col("branch") <= max_branches)
        )
        return materialize_as_table(
            join_lookup(
                path_nodes.drop("score"), top_branches, ["tree", "leaf"]
            ).selectExpr(
                "tree.conv_id",
                "branch",
                "double(score) AS score",
                "size - 1 - height AS depth",
                "node AS message_id",
            )
        )


def _leaf_to_root_paths(nodes: DataFrame, materialize: Transform) -> DataFrame:
    """Return every ``node`` from each ``leaf`` to its root, with its ``height`` above the leaf.

    Uses pointer jumping: each jump links a node to its ancestor ``stride`` levels up. One self-join
    per iteration extends the paths and doubles the stride, so it takes O(log depth) iterations. The
    number of jumps shrinks each iteration until none remain or all remaining ones lead into cycles.
    """
    jumps = nodes.filter("parent IS NOT NULL").selectExpr(
        "tree", "node", "parent AS above"
    )
    parents = jumps.selectExpr("tree", "above AS node").distinct()
    leaves = nodes.join(parents, ["tree", "node"], "left_anti")
    path_nodes = leaves.selectExpr("tree", "node AS origin", "node", "0L AS height")
    stride = 1
    prev_jump_count = None
    jump_count = jumps.count()
    while jump_count and jump_count != prev_jump_count:
        jump_targets = jumps.selectExpr(
            "tree", "node AS origin", "above AS node", "NULL AS height"
        )
        joined = path_nodes.unionByName(jump_targets).join(jumps, ["tree", "node"])
        ancestors = materialize(
            joined.selectExpr(
                "tree", "origin", "above AS node", f"height + {stride} AS height"
            )
        )
        path_nodes = path_nodes.unionByName(ancestors.filter("height IS NOT NULL"))
        jumps = ancestors.filter("height IS NULL").selectExpr(
            "tree", "origin AS node", "node AS above"
        )
        stride = 2 * stride
        prev_jump_count = jump_count
        jump_count = jumps.count()
    if jump_count:
        unreachable_nodes = jumps.selectExpr("tree", "node AS origin")
        path_nodes = path_nodes.join(unreachable_nodes, ["tree", "origin"], "left_anti")
    return path_nodes.withColumnRenamed("origin", "leaf")
