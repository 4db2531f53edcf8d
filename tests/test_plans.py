"""Test the physical plan properties required to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.jobs.refresh import season_matches
from matchform.operators.fixtures import extract_rows_with_headers
from matchform.operators.history import forward_fill_weeks
from matchform.operators.previews import compute_form_statistics
from matchform.operators.result_quality import get_latest_results
from matchform.operators.standings import build_league_table
from matchform.operators.team_results import get_last_n_games, build_team_results
from matchform.plans.results import REFRESH_INPUTS
from matchform.scaling import groups
from matchform.scaling.groups import repartition_by_keys
from matchform.scaling.joins import join_lookup
from matchform.sources.pages import parse_html_table_rows
from matchform.sources.result_files import get_latest_downloads, parse_result_files
from matchform.sources.tables import read_season, read_source, read_sources
from tests.helpers import UNSCALABLE_PLAN_PATTERN, create_df, to_sorted_tuples


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[str]:
    """Return the column names of every Exchange node. Requires AQE to be disabled."""
    columns = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            columns += node.schema().fieldNames()
    return columns


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_plan_check_detects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(9)
    for df, is_unscalable in [
        (numbers_df.crossJoin(numbers_df), True),
        (numbers_df.selectExpr("rank() OVER (ORDER BY id)"), True),
        (numbers_df.selectExpr("sum(id) OVER ()"), True),
        (numbers_df.selectExpr("rank() OVER (PARTITION BY id % 2 ORDER BY id)"), False),
    ]:
        assert (
            bool(UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))) == is_unscalable
        )


def test_form_statistics_use_one_pruned_scan_and_one_shuffle(spark, data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        compute_form_statistics(
            get_last_n_games(build_team_results(read_season(spark, data.path, "2425")))
        )
    )
    [scan] = re.findall("FileScan.*", plan)
    assert "EqualTo(season,2425)" in scan
    assert not re.search("referee|odds_home|hthg|kick_off", scan)
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*6, Partial", before_shuffle)


def test_position_and_ten_ranks_share_one_shuffle(spark, data):
    plan = get_physical_plan(
        build_league_table(
            build_team_results(read_source(spark, data.path, "match_results"))
        )
    )
    assert plan.count("Exchange") == 1 and plan.count("Window [") == 2


def test_deduplication_uses_partial_aggregation_and_cleans_names_once(spark, data):
    plan = get_physical_plan(
        get_latest_results(read_source(spark, data.path, "match_results"))
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle
    assert not re.search("Filter.*trim", plan)


def test_parsing_avoids_python_udfs_and_file_selection_prunes_content(spark, data):
    files_df = read_source(spark, data.path, "result_files")
    assert "Python" not in get_physical_plan(parse_result_files(files_df))
    assert "csv_bytes" not in get_physical_plan(get_latest_downloads(files_df))


@pytest.mark.parametrize("split_bytes", [1, 1 << 30])
def test_shuffles_file_contents_at_most_once_and_never_shuffles_lines(
    spark, data, settings, monkeypatch, split_bytes
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(groups, "BYTES_PER_SPLIT", split_bytes)
    files_df, pages_df, leagues_df = read_sources(spark, data.path, *REFRESH_INPUTS)
    exchange_columns = shuffled_columns(season_matches(files_df, leagues_df, "2425"))
    assert exchange_columns.count("csv_bytes") == 1 and not {"line", "lines"} & set(
        exchange_columns
    )
    if split_bytes == 1:
        assert shuffled_columns(parse_result_files(files_df)) == []
        assert shuffled_columns(parse_html_table_rows(pages_df)) == []


def test_forward_fill_generates_only_required_rows(spark):
    mondays = [date(2025, 1, day) for day in (6, 13, 27)]
    weeks = [("2425", "X1", monday) for monday in mondays]
    weeks = create_df(spark, "season string, div_code string, week_start date", weeks)
    states_df = weeks.filter("day(week_start) > 6").selectExpr(
        "season",
        "div_code",
        "'A' AS team",
        "week_start AS from_week",
        "day(week_start) AS state",
    )
    filled_df = forward_fill_weeks(states_df, weeks)
    assert to_sorted_tuples(filled_df, "week_start", "state") == [
        (mondays[1], 13),
        (mondays[2], 27),
    ]
    assert "Filter" not in get_physical_plan(filled_df).split("Generate")[0]


def test_pages_are_shuffled_and_decoded_once(spark, data):
    df = extract_rows_with_headers(read_source(spark, data.path, "fixture_pages"))
    plan = get_physical_plan(df.filter("size(cells) > 1"))
    assert plan.count("Exchange") == 1 and plan.count("ArrowEvalPython") == 1


def test_repartition_scales_partition_count_with_input_size(spark, settings):
    settings({"spark.sql.shuffle.partitions": "4000"})
    parallelism = spark.sparkContext.defaultParallelism
    for num_rows, num_partitions in [
        (10, parallelism),
        (1000 * 2**17, 1000),
        (10**12, 4000),
    ]:
        assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
            repartition_by_keys(spark.range(num_rows), "id")
        )


def test_skew_join_optimization_applies_between_two_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) AS x"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        join_lookup(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert len(joined_df.collect()) == 10_000
    assert "skew=true" in get_physical_plan(joined_df)
