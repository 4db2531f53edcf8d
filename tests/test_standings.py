"""Test standings against a hand-calculated four-team league, including tie and null handling."""

from datetime import date

import numpy as np
import pytest

from matchform.functions.numbers import round_for_report, round_scaled
from matchform.operators import board, previews, standings
from matchform.operators.team_results import (
    with_away_perspective,
    build_game_windows,
    with_home_perspective,
    get_last_n_games,
    stack_perspectives,
    build_team_results,
)
from matchform.sources.result_files import parse_result_files
from tests.helpers import assert_same_rows, create_df, to_records, to_sorted_tuples
from tests.worked_examples import LEAGUE_CSV


@pytest.fixture(scope="module")
def matches(spark):
    files_df = create_df(
        spark,
        "result_files",
        [{"file_id": 1, "season": "2425", "csv_bytes": LEAGUE_CSV}],
    )
    records = to_records(
        parse_result_files(files_df).withColumnRenamed("line_no", "result_id")
    )
    return create_df(spark, "match_results", records)


@pytest.fixture(scope="module")
def listed(spark):
    schema = (
        "fixture_id bigint, league string, div_code string, match_date date, kick_off string, "
        "home_team string, away_team string"
    )
    rows = [
        (1, "Oak League", "X1", date(2024, 9, 7), "9:30", "Alder", "Dune"),
        (2, "Oak League", "X1", date(2024, 9, 7), "21:00", "Cedar", "Birch"),
        (3, "Cup", None, date(2024, 9, 8), "15:00", "Alder", "Elm"),
    ]
    return create_df(spark, schema, rows)


@pytest.mark.parametrize(
    "games, expected",
    [
        (
            None,
            [
                (1, "Alder", 3, 4, 0, 7, 1, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1.1, "ALL"),
                (2, "Cedar", 3, 3, 4, 4, 2, 2, 2, 2, 2, 2, 2, 3, 3, 2, 2.2, "ALL"),
                (3, "Birch", 3, 3, 4, 4, 2, 2, 2, 3, 2, 2, 2, 3, 2, 3, 2.3, "ALL"),
                (4, "Dune", 3, 2, 4, 1, 4, 4, 4, 4, 4, 4, 4, 3, 4, 4, 3.9, "ALL"),
            ],
        ),
        (
            2,
            [
                (1, "Alder", 2, 2, 0, 4, 1, 2, 1, 1, 1, 3, 1, 1, 1, 1, 1.3, "2"),
                (2, "Birch", 2, 3, 2, 4, 1, 1, 2, 2, 2, 1, 1, 2, 2, 2, 1.6, "2"),
                (3, "Dune", 2, 1, 2, 1, 3, 3, 3, 4, 4, 4, 3, 2, 3, 3, 3.2, "2"),
                (4, "Cedar", 2, 1, 3, 1, 3, 3, 4, 3, 3, 2, 3, 4, 4, 3, 3.2, "2"),
            ],
        ),
    ],
)
def test_league_table_matches_worked_example(matches, games, expected):
    table_df = standings.build_league_table(
        get_last_n_games(build_team_results(matches), games)
    )
    columns = (
        "pos",
        "team",
        "p",
        "f",
        "a",
        "pts",
        *standings.RANKS,
        "rating",
        "table_games",
    )
    assert to_sorted_tuples(table_df, *columns) == expected


def test_rating_metrics_are_configurable(matches):
    totals_df = standings.aggregate_team_totals(build_team_results(matches))
    table_df = standings.rank_teams(
        totals_df, keep=["sh", "sha"], attack=["sh_pg"], defence=["sha_pg"]
    )
    assert to_sorted_tuples(table_df, "team", "sh", "sha", "rating") == [
        ("Alder", 42, 21, 1.0),
        ("Birch", 28, 33, 2.5),
        ("Cedar", 30, 34, 2.5),
        ("Dune", 24, 36, 4.0),
    ]


def test_tips_match_worked_example(matches, listed):
    fixtures_df = listed.select("fixture_id", "home_team", "away_team")
    previews_df = previews.build_match_previews(
        fixtures_df, get_last_n_games(build_team_results(matches))
    )
    assert to_sorted_tuples(
        previews_df, "fixture_id", "home_form", "away_form", *previews.TIP_COLUMNS
    ) == [
        (1, "WDW", "LDL", 7, 4, 8),
        (2, "LDW", "WDL", 8, 3, 9),
        (3, "WDW", "", None, None, None),
    ]


def test_preview_scorelines(matches, listed):
    scorelines_df = previews.get_preview_scorelines(
        listed, get_last_n_games(build_team_results(matches)), "fixture_id"
    )
    columns = (
        "recent_no",
        "side",
        "home_team",
        "home_goals",
        "away_goals",
        "letter",
        "total_shots",
    )
    assert to_sorted_tuples(scorelines_df.filter("fixture_id = 3"), *columns) == [
        (1, "Home", "Cedar", 0, 2, "W", 23),
        (2, "Home", "Dune", 0, 0, "D", 19),
        (3, "Home", "Alder", 2, 0, "W", 21),
    ]


def test_board_filters_and_sort_orders(matches, listed):
    form_df = standings.compute_form_ratings(matches).cache()

    def get_fixture_ids(**options) -> list[int]:
        rows = to_sorted_tuples(
            board.fixture_board(listed, form_df, **options), "board_no", "fixture_id"
        )
        assert [board_no for board_no, _ in rows] == list(range(1, len(rows) + 1))
        return [fixture_id for _, fixture_id in rows]

    assert get_fixture_ids(league="All", date="All") == [2, 1, 3]
    assert get_fixture_ids(league="Oak League", sort_by="Rank_Diff") == [1, 2]
    assert get_fixture_ids(date="2024-09-07", sort_by="Away_Team") == [2, 1]
    # Simulated SQL injection attempt.
    assert get_fixture_ids(league='x" or 1=1 --') == []
    with pytest.raises(ValueError):
        get_fixture_ids(sort_by="1; DROP TABLE fixtures")
    form_df.unpersist()


def test_league_standings_are_sorted_and_mark_requested_teams(spark, matches):
    leagues_df = create_df(spark, "leagues", [("X1", "Oak League")])
    report_df = standings.build_standings_report(
        standings.build_form_and_season_tables(matches), leagues_df
    )
    rows = standings.get_league_standings(
        report_df, "form", "Oak League", ["Birch"]
    ).collect()
    assert [row.team for row in rows] == ["Alder", "Cedar", "Birch", "Dune"]
    assert [row.marked for row in rows] == [False, False, True, False]


def test_stacked_perspectives_equal_union_of_home_and_away(matches):
    expected_df = with_home_perspective(matches).unionByName(
        with_away_perspective(matches)
    )
    assert_same_rows(stack_perspectives(matches), expected_df)


def test_single_pass_game_windows_equal_union_of_individual_windows(matches):
    results_df = build_team_results(matches)
    expected_df = get_last_n_games(results_df, 2).unionByName(
        get_last_n_games(results_df, 0)
    )
    assert_same_rows(build_game_windows(results_df, [2, 0]), expected_df)


def test_rate_rounding_matches_numpy(spark):
    quotients_df = spark.range(-5000, 50000).selectExpr(
        "(id DIV 50) / (pmod(id, 50) + 1) AS x"
    )
    unrounded, rounded = np.array(
        quotients_df.select("x", round_scaled("x")).collect()
    ).T
    assert np.array_equal(rounded, unrounded.round(2))
    assert not np.signbit(rounded[rounded == 0]).any()


def test_report_rounding_matches_python(spark):
    values_df = spark.range(-2000, 6000).union(spark.range(10**8, 10**8 + 500))
    rows = (
        values_df.selectExpr("id / 100 AS x")
        .select("x", round_for_report("x"))
        .collect()
    )
    assert [rounded for _, rounded in rows] == [round(x, 1) for x, _ in rows]
