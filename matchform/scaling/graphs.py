"""Pointer chain resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize_as_table


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` from each ``node`` to a terminal node (no outgoing edge, or a self-loop).

    Returns ``node``, its final ``target``, the number of ``hops`` and an ``ended`` flag. Uses
    pointer jumping: each iteration joins unresolved paths to the paths starting at their targets,
    doubling their length. At least one path resolves per iteration while any still can, so an
    iteration without progress means that all remaining paths lead into cycles.
    """
    non_terminals = pointers.filter("node <> target").selectExpr(
        "node AS target", "true AS moves_on"
    )
    paths = materialize_as_table(
        join_lookup(pointers, non_terminals, ["target"], "left").selectExpr(
            "node",
            "target",
            "bigint(node <> target) AS hops",
            "moves_on IS NULL AS ended",
        )
    )
    resolved = paths.filter("ended")
    unresolved = paths.filter("NOT ended")
    previous_count = None
    unresolved_count = unresolved.count()
    while unresolved_count and unresolved_count != previous_count:
        next_paths = resolved.union(unresolved).toDF(
            "target", "onward", "more_hops", "onward_ended"
        )
        paths = materialize_as_table(
            unresolved.join(next_paths, "target").selectExpr(
                "node",
                "onward AS target",
                "hops + more_hops AS hops",
                "onward_ended AS ended",
            )
        )
        resolved = resolved.union(paths.filter("ended"))
        unresolved = paths.filter("NOT ended")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    return resolved.union(unresolved)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until only stars remain. Each step is an
    aggregation and a join, so no task collects all neighbours of a high-degree node and the edge
    count never grows.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    edges = materialize_as_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violates_star = F.expr("bool_or(is_high) AND count(1) > 1").alias("tangled")
    return endpoints.groupBy("node").agg(violates_star).filter("tangled").isEmpty()
