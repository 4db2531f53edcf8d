"""Test the scaling utilities for skewed groups against plain Python reference results."""

import random
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.scaling import graphs, joins, lineage, ordering
from matchform.scaling.groups import transform_by_group_size
from matchform.scaling.lineage import get_checkpoint_dir
from matchform.scaling.neighbours import nearest_neighbours
from tests.helpers import create_df, to_sorted_tuples

COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
ROWS = [
    (key, i)
    for i, key in enumerate(random.Random(1).choices([*"aaaabbbc", None], k=300))
]
ROWS += [("small", 300), ("small", 301)]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set(COALESCE_SETTING, "false")
    yield
    spark.conf.unset(COALESCE_SETTING)


def test_only_large_groups_use_skew_handling(spark, crowded):
    result_df = transform_by_group_size(
        create_df(spark, "key string, id int", ROWS),
        ["key"],
        ordinary=lambda df: df.withColumn("crowded", F.lit(False)),
        crowded=lambda df: df.withColumn("crowded", F.lit(True)),
    )
    assert to_sorted_tuples(result_df, "id", "crowded") == [
        (i, key != "small") for key, i in ROWS
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_row_numbers_are_consecutive_across_partitions(
    spark, crowded, many_partitions, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = create_df(spark, "key string, id int", ROWS)
    numbered_df = ordering.add_row_number(df, ["key"], [F.desc("id")], "place")
    expected = [
        (i, sum(other_key == key for other_key, _ in ROWS[i:])) for key, i in ROWS
    ]
    assert to_sorted_tuples(numbered_df, "id", "place") == expected


def test_lag_across_partitions(spark, crowded, many_partitions):
    df = create_df(spark, "key string, id int", ROWS)
    expected = [
        (i, max((j for k, j in ROWS[:i] if k == key), default=None)) for key, i in ROWS
    ]
    assert (
        to_sorted_tuples(
            ordering.with_lag(df, ["key"], ["id"], "id", "last"), "id", "last"
        )
        == expected
    )


@pytest.mark.parametrize("rank", [ordering.rank_in_windows, ordering.rank_across_tasks])
def test_ties_get_truncated_average_rank(spark, rank):
    df = create_df(
        spark,
        "key string, id int, x double",
        zip("k" * 7, range(7), (9, 7, 7, 7, 5, 5, 1)),
    )
    ranked_df = rank(
        df.selectExpr("*", "-x AS down", "x AS up"),
        ["key"],
        "id",
        ["down", "up"],
        "size",
    )
    assert to_sorted_tuples(ranked_df, "down", "up", "size") == [
        (desc_rank, asc_rank, 7)
        for desc_rank, asc_rank in zip((1, 3, 3, 3, 5, 5, 7), (7, 5, 5, 5, 2, 2, 1))
    ]


@pytest.mark.parametrize(
    "forward, expected", [(False, [None, 1, 1, 3, 3]), (True, [1, 1, 3, 3, None])]
)
def test_as_of_join(spark, forward, expected):
    days = [date(2025, 1, 1) + timedelta(i) for i in range(5)]
    left_df = create_df(
        spark, "key string, day date", [("k", day) for day in days] + [("k", None)]
    )
    timeline = [("k", days[1], 1), ("k", days[3], 3), ("other", days[2], 2)]
    timeline = create_df(spark, "key string, day date, value int", timeline)
    joined_df = joins.join_as_of(left_df, timeline, ["key"], "day", forward)
    assert to_sorted_tuples(joined_df, "day", "value") == [
        (None, None),
        *zip(days, expected),
    ]


def test_resolves_long_pointer_chains_and_detects_cycles(spark):
    pointers = [(i, i + 1) for i in range(100)] + [
        (200 + i, 200 + (i + 1) % 8) for i in range(9)
    ]
    chains = graphs.resolve_pointer_chains(
        create_df(spark, "node int, target int", pointers)
    ).collect()
    assert sorted(row[:3] for row in chains if row.ended) == [
        (i, 100, 100 - i) for i in range(100)
    ]
    assert sorted(row.node for row in chains if not row.ended) == list(range(200, 209))


def test_connected_components_of_random_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    components_df = graphs.connected_components(create_df(spark, "a int, b int", edges))
    expected = [(node, 0) for node in range(1, 200)] + [
        (x, 500) for x in [*range(501, 700), 999]
    ]
    assert to_sorted_tuples(components_df) == expected


@pytest.mark.parametrize("reach, least_recall", [(1.0, 1.0), (0.5, 0.93)])
def test_nearest_neighbours_across_many_grid_cells(spark, reach, least_recall):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 6))
    points[:500], points[-1] = points[0], 80
    points_df = create_df(
        spark, "id int, point array<double>", enumerate(points.tolist())
    )
    neighbours_df = nearest_neighbours(points_df, 6, 5, reach, cell_points=24)
    ids, ranks, neighbour_ids, distances = map(
        np.array, zip(*to_sorted_tuples(neighbours_df))
    )

    exact_distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(len(points), np.inf)
    )
    assert ranks.tolist() == [1, 2, 3, 4, 5] * len(points)
    assert len(set(zip(ids, neighbour_ids))) == len(ids)
    assert np.allclose(distances, exact_distances[ids, neighbour_ids])
    assert (distances <= np.sort(exact_distances)[ids, 4] + 1e-9).mean() >= least_recall


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_removes_only_temporary_tables(spark):
    original_setting = spark.conf.get(lineage.SHUFFLE_CLEANUP_SETTING)
    with lineage.temporary_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(5).repartition(2))
        result_df = lineage.materialize_as_table(temp_df)
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert (
        result_df.count() == 5
        and spark.conf.get(lineage.SHUFFLE_CLEANUP_SETTING) == original_setting
    )
