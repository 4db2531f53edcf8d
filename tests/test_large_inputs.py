"""Test that large-input code paths return the same rows with less shuffle and memory use."""

import re
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchform.models import forecasts, goals
from matchform.operators import backtests
from matchform.operators.history import compute_daily_history
from matchform.operators.team_results import build_team_results
from matchform.plans import (
    board,
    board_sql,
    history,
    history_sql,
    results,
    results_sql,
    standings,
    standings_sql,
    streams,
    streams_sql,
)
from matchform.plans.steps import steps_sql, table_steps
from matchform.scaling import groups, joins
from matchform.scaling.counts import with_packed_counts
from matchform.sources import store
from matchform.sources.tables import read_source
from tests.helpers import assert_same_rows, create_df, to_records, to_sorted_tuples

# Matches a pre-shuffle top-N on the form or season window, which makes each task sort its entire input.
PARTIAL_TOP_N_PATTERN = re.compile(r", (6|50), Partial")


@pytest.fixture
def plans(spark):
    """Return a function that lists the physical plans executed during the test."""
    jvm_session = spark._jsparkSession
    status_store = jvm_session.sharedState().statusStore()

    def get_execution_count() -> int:
        jvm_session.sparkContext().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    offset = get_execution_count()

    def get_executed_plans() -> list[str]:
        executions = status_store.executionsList(offset, get_execution_count() - offset)
        return [
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        ]

    return get_executed_plans


@pytest.fixture
def large(monkeypatch):
    """Treat every input as large."""
    monkeypatch.setattr(groups, "SMALL_INPUT_BYTES", -1)


def test_goal_model_iterations_shuffle_strengths_not_matchups(spark, large, plans):
    base_match = {"season": "2425", "div_code": "X1", "match_date": date(2025, 1, 4)}
    rows = [
        base_match
        | {"home_team": home, "away_team": away, "fthg": len(home), "ftag": len(away)}
        for home, away in permutations(["A", "BB", "CCCC"], 2)
    ]
    teams_df = create_df(
        spark, "div_code string, team string", [("X1", "A"), ("X1", "CCCC")]
    )
    strengths_df = goals.fit_strengths(
        create_df(spark, "match_results", rows), teams_df
    )
    attack = dict(to_sorted_tuples(strengths_df, "team", "attack"))
    assert attack["A"] < 1 < attack["CCCC"]
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput.*", "".join(plans()))
    assert exchange_inputs and not any(
        "due_for" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_key_hash_split_loses_no_rows_even_when_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", words)
    df = spark.range(900).selectExpr("nullif(id % 300, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 40")
    candidates_df, unmatched_df = joins.split_by_key_hashes(
        df, ["key"], keys_df.select(F.xxhash64("key"))
    )
    assert to_sorted_tuples(candidates_df.union(unmatched_df)) == to_sorted_tuples(df)
    unmatched_keys = set(to_sorted_tuples(unmatched_df))
    assert len(unmatched_keys) > 100 and not unmatched_keys & set(
        to_sorted_tuples(keys_df)
    )


def test_deduplication_skips_shuffle_for_unique_matches(spark, data, large, plans):
    assert_same_rows(
        results.latest_results(spark, data.path), data.sql(results_sql.LATEST_RESULTS)
    )
    assert "BroadcastHashJoin LeftAnti" in plans()[-1]


def test_packed_counts_round_trip(spark):
    edge_cases = [None, 0, 1, -1, 63, 64, -63, -64, 2**31 - 1, -(2**31)]
    rows = [
        (n, *[a, b] * 6)
        for n, (a, b) in enumerate([*permutations(edge_cases, 2), (None, None)])
    ]
    counts_df = create_df(
        spark, ", ".join(["id int", *(f"c{n} int" for n in range(12))]), rows
    )

    def shuffle(packed_df):
        assert len(packed_df.columns) == 4
        return packed_df.repartition(3, "id")

    shuffled_df = with_packed_counts(counts_df, shuffle, ["id"])
    assert (
        shuffled_df.dtypes == counts_df.dtypes and to_sorted_tuples(shuffled_df) == rows
    )


def test_incremental_form_table_avoids_map_side_sort(spark, data, large, plans):
    form_df = results.incremental_form_table(spark, data.path)
    assert_same_rows(form_df, data.sql(results_sql.UPDATED_FORM_TABLE))
    assert not PARTIAL_TOP_N_PATTERN.search("".join(plans()))


def test_daily_history_uses_one_shuffle_and_no_sliding_frame(spark, large):
    base_match = {"season": "2425", "div_code": "X1", "home_team": "A"}
    games = [(1, 1), (2, 2), (2, None), (3, 400), (4, 8)]
    rows = [
        base_match
        | {"result_id": -index, "match_date": date(2025, 1, day), "fthg": home_goals}
        for index, (day, home_goals) in enumerate(games)
    ]
    team_results_df = build_team_results(create_df(spark, "match_results", rows))
    daily_df = compute_daily_history(
        team_results_df, {"f": "goals"}, {"two": 2, "nine": 9}
    )
    plan = daily_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search(r"-\d+, currentrow", plan)
    sums = [
        row[1:] for row in to_sorted_tuples(daily_df, "match_date", "two.f", "nine.f")
    ]
    assert sums == [(1, 1), (2, 3), (400, 403), (408, 411)]


def test_merge_prefilters_stored_matches_before_join(
    spark, data, large, plans, monkeypatch
):
    monkeypatch.setattr(store, "MAX_BROADCAST_ROWS", 0)
    merged_df = results.merge_result_updates(spark, data.path)
    assert_same_rows(merged_df, data.sql(results_sql.MERGED_MATCHES))
    patch_plan, read_plan = plans()[-2:]
    assert "bit_or" in patch_plan and "bit_or" in read_plan


@pytest.mark.parametrize("teams", [12, backtests.MAX_MAPPED_TEAMS])
def test_backtest_uses_map_lookups_for_small_tables(
    spark, data, large, plans, monkeypatch, teams
):
    monkeypatch.setattr(backtests, "MAX_MAPPED_TEAMS", teams)
    bands_df = history.rating_backtest(spark, data.path)
    assert_same_rows(bands_df, data.sql(history_sql.RATING_BACKTEST))
    assert "map_from_entries" in plans()[-1] and not PARTIAL_TOP_N_PATTERN.search(
        "".join(plans())
    )


def test_write_table_shuffles_packed_counts(spark, data, large, plans):
    written_df = table_steps.write_table(spark, data.path)
    assert_same_rows(written_df, data.sql(standings_sql.TEAM_RESULTS))
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans()))
    assert exchange_inputs and not any(
        "corners" in columns for columns in exchange_inputs
    )


def test_previews_avoid_map_side_sort(spark, data, large, plans):
    assert_same_rows(
        board.match_previews(spark, data.path), data.sql(board_sql.MATCH_PREVIEWS)
    )
    assert not PARTIAL_TOP_N_PATTERN.search("".join(plans()))


def test_home_away_pairs_are_reshuffled_only_for_skewed_dates(
    spark, data, plans, monkeypatch
):
    matches_df = read_source(spark, data.path, "match_results")
    pair_shuffle_pattern = re.compile(r"\) Exchange\nInput.*(valueSet|home)#")
    examples = [row.asDict() for row in forecasts.totals_examples(matches_df).collect()]
    assert not pair_shuffle_pattern.search(plans()[-1])
    monkeypatch.setattr(forecasts, "_DAY_FACTOR", 0)
    assert_same_rows(forecasts.totals_examples(matches_df), examples)
    assert pair_shuffle_pattern.search(plans()[-1])


def test_large_micro_batch_avoids_map_side_sort(spark, data, large, plans):
    form_df = streams.stream_form_table(spark, data.path)
    assert_same_rows(form_df, data.sql(streams_sql.LIVE_FORM_TABLE))
    read_plans = [plan for plan in plans() if "home_team" in plan]
    assert read_plans and not PARTIAL_TOP_N_PATTERN.search("".join(read_plans))


def test_season_table_avoids_map_side_sort(spark, data, large, plans):
    assert_same_rows(
        standings.season_table(spark, data.path), data.sql(standings_sql.SEASON_TABLE)
    )
    assert not PARTIAL_TOP_N_PATTERN.search("".join(plans()))


def test_streaks_use_single_sort(spark, data):
    streaks_df = history.team_streaks(spark, data.path)
    plan = streaks_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "REPARTITION_BY_NUM" in plan
    assert_same_rows(streaks_df, data.sql(history_sql.TEAM_STREAKS))


def test_last_n_games_uses_partial_top_n_for_skewed_teams(
    spark, data, large, crowded, plans
):
    assert_same_rows(
        table_steps.last_n_games(spark, data.path), data.sql(steps_sql.SEASON_RESULTS)
    )
    assert (
        PARTIAL_TOP_N_PATTERN.search(plans()[-1])
        and "REPARTITION_BY_NUM" in plans()[-1]
    )


def test_recent_results_avoid_map_side_sort(spark, data, large, plans):
    assert_same_rows(
        board.recent_results(spark, data.path), data.sql(board_sql.RECENT_RESULTS)
    )
    assert not PARTIAL_TOP_N_PATTERN.search("".join(plans()))


def test_weekly_standings_are_not_shuffled_for_unskewed_division(spark):
    base_match = {
        "season": "2425",
        "div_code": "X1",
        "home_team": "A",
        "away_team": "B",
    }
    home_win = base_match | {"fthg": 2, "ftag": 0, "ftr": "H", "odds_home": 1.5}
    rows = [
        home_win | {"result_id": day, "match_date": date(2025, 1, day)}
        for day in (4, 11, 25)
    ]
    bands_df = backtests.backtest_ratings(create_df(spark, "match_results", rows))
    plan = bands_df._jdf.queryExecution().executedPlan().toString()
    ratings_subplan = plan[plan.index("collect_list") : plan.index("WindowGroupLimit")]
    assert "Exchange" not in ratings_subplan
    assert to_sorted_tuples(bands_df) == [("2425", 0, 2, 2, 0, 2, 3.0)]


@pytest.fixture
def most_tasks(data, large, plans, monkeypatch):
    """Limit each sort task to 1/20 of the matches; return a getter for the max shuffle partition count."""
    file_size = Path(data.path, "match_results.parquet").stat().st_size
    monkeypatch.setattr(groups, "BYTES_PER_SORT", file_size // 20)
    return lambda: max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", "".join(plans())))
    )


def test_write_table_bounds_sort_partition_size(spark, data, most_tasks):
    written_df = table_steps.write_table(spark, data.path)
    assert_same_rows(written_df, data.sql(standings_sql.TEAM_RESULTS))
    assert most_tasks() == 20


def test_sort_partition_count_scales_only_with_file_size(spark):
    assert groups.sort_partition_count(spark.range(10**12)) == groups.partition_count(
        spark.range(10**12)
    )


def test_previews_bound_sort_partition_size(spark, data, most_tasks):
    assert_same_rows(
        board.match_previews(spark, data.path), data.sql(board_sql.MATCH_PREVIEWS)
    )
    assert most_tasks() == 20


def test_season_table_bounds_sort_partition_size(spark, data, most_tasks):
    assert_same_rows(
        standings.season_table(spark, data.path), data.sql(standings_sql.SEASON_TABLE)
    )
    assert most_tasks() == 20


def test_last_n_games_bounds_sort_partition_size(spark, data, most_tasks):
    assert_same_rows(
        table_steps.last_n_games(spark, data.path), data.sql(steps_sql.SEASON_RESULTS)
    )
    assert most_tasks() == 20


def test_recent_results_bound_sort_partition_size(spark, data, most_tasks):
    assert_same_rows(
        board.recent_results(spark, data.path), data.sql(board_sql.RECENT_RESULTS)
    )
    assert most_tasks() == 20


def test_fit_strengths_scales_partitions_without_changing_results(spark, data, request):
    matches_df = read_source(spark, data.path, "match_results")
    teams_df = matches_df.selectExpr("div_code", "home_team AS team").distinct()
    expected = to_records(goals.fit_strengths(matches_df, teams_df))
    get_max_partitions = request.getfixturevalue("most_tasks")
    assert_same_rows(goals.fit_strengths(matches_df, teams_df), expected)
    assert get_max_partitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_key_hash_split_has_low_false_positive_rate_with_many_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    df = spark.range(57_000)
    candidates_df, _ = joins.split_by_key_hashes(
        df, ["id"], df.filter("id < 7000").select(F.xxhash64("id"))
    )
    assert candidates_df.filter("id < 7000").count() == 7000
    assert candidates_df.filter("id >= 7000").count() < 0.04 * 50_000


def test_ranking_partitions_scale_with_team_count(
    spark, data, large, plans, monkeypatch
):
    monkeypatch.setattr("matchform.operators.standings.TEAMS_PER_TASK", 10)
    expected = data.sql(standings_sql.SEASON_TABLE)
    assert_same_rows(standings.season_table(spark, data.path), expected)
    [num_partitions] = set(
        re.findall(r"div_code#\d+, (\d+)\), REPARTITION_BY_NUM", "".join(plans()))
    )
    assert (
        int(num_partitions)
        == len(expected) // 10
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_season_table_does_not_shuffle_rate_columns(spark, data, plans):
    standings.season_table(spark, data.path)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans()))
    assert exchange_inputs and not any(
        "fouls_pg" in columns for columns in exchange_inputs
    )


def test_recent_results_reuse_form_partitioning(spark, data, large):
    recent_df = board.recent_results(spark, data.path)
    plan = recent_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_recent_results_use_partial_top_n_for_skewed_teams(
    spark, data, large, crowded, plans
):
    assert_same_rows(
        board.recent_results(spark, data.path), data.sql(board_sql.RECENT_RESULTS)
    )
    assert PARTIAL_TOP_N_PATTERN.search(plans()[-1])
