"""Intermediate steps of the statistics page for one season (the current season by default)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.functions import outcomes
from matchform.operators import board, fixtures, previews, standings
from matchform.plans.board import (
    load_current_form_results,
    fixture_board,
    unordered_board,
)
from matchform.plans.page_requests import load_current_report
from matchform.plans.standings import team_results
from matchform.scaling.lineage import materialize
from matchform.schemas import CURRENT_SEASON
from matchform.sources.tables import read_source

_SIDE_KEY = ("result_id", "venue")
_TEAM_PAIR_KEY = ("home_team", "away_team")


def rate_fixtures(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the home and away form ratings for each fixture."""
    board_df = unordered_board(spark, data_dir, season)
    return board_df.select("fixture_id", *_TEAM_PAIR_KEY, "home_rank", "away_rank")


def rating_gap(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each fixture's rating gap and its bar chart value on a scale of 0 to 100."""
    board_df = unordered_board(spark, data_dir, season)
    return board_df.select("fixture_id", "rank_diff", "rank_diff_chart")


def favourite_side(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the better-rated side for each fixture."""
    board_df = unordered_board(spark, data_dir, season)
    return board_df.select("fixture_id", *_TEAM_PAIR_KEY, "favourite")


def predicted_totals(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return predicted goals, shots on target, cards and corners for each fixture."""
    prediction_columns = [f"predicted_{market}" for market in board.BOARD_MARKETS]
    board_df = unordered_board(spark, data_dir, season)
    return board_df.select("fixture_id", *prediction_columns)


def report_values(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the fixture board's display columns alongside the ratings before display rounding."""
    board_df = unordered_board(spark, data_dir, season)
    return board_df.select(*board.format_report_columns(), "home_rank", "away_rank")


def distinct_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixtures per league."""
    return fixtures.count_fixtures_by_league(
        read_source(spark, data_dir, "fixture_list")
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixtures per match date."""
    return fixtures.count_fixtures_by_date(read_source(spark, data_dir, "fixture_list"))


def filter_fixtures(
    spark: SparkSession,
    data_dir: str,
    league: str = "All-Comers Open League",
    date: str = "All",
) -> DataFrame:
    """Filter the fixture list by league and date."""
    return board.filter_fixtures(
        read_source(spark, data_dir, "fixture_list"), league, date
    )


def sort_fixtures(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Sort the fixture board by rating gap in descending order."""
    return fixture_board(spark, data_dir, sort_by="Rank_Diff", season=season)


def form_standings(
    spark: SparkSession,
    data_dir: str,
    league: str | None = None,
    teams: Sequence[str] = (),
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Return a season's sorted form standings for one or all leagues, flagging ``teams``."""
    report_df = load_current_report(spark, data_dir, season)
    return standings.get_league_standings(report_df, "form", league, teams)


def season_standings(
    spark: SparkSession,
    data_dir: str,
    league: str | None = None,
    teams: Sequence[str] = (),
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Return sorted full-season standings for one or all leagues, flagging ``teams``."""
    report_df = load_current_report(spark, data_dir, season)
    return standings.get_league_standings(report_df, "season", league, teams)


def scoreline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the home/away scoreline for each team result."""
    scorelines_df = previews.with_scoreline(team_results(spark, data_dir))
    return scorelines_df.select(
        *_SIDE_KEY, "home_team", "home_goals", "away_goals", "away_team"
    )


def result_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each team result's W/D/L from goals; points use the result code and may disagree."""
    letter_col = outcomes.result_letter().alias("letter")
    return team_results(spark, data_dir).select(*_SIDE_KEY, letter_col, "points")


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum both teams' shots, shots on target, corners and yellow cards for each team result."""
    total_columns = [f"total_{stat}" for stat in previews.MATCH_TOTAL_STATS]
    return previews.with_match_totals(team_results(spark, data_dir)).select(
        *_SIDE_KEY, *total_columns
    )


def team_stats(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] = (),
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Compute the 13 form statistics for ``teams``, defaulting to all teams in page requests."""
    requests_df = read_source(spark, data_dir, "page_requests")
    selected_teams = (
        teams or previews.unpivot_teams(requests_df).select("team").distinct()
    )
    form_df = previews.team_stats(
        load_current_form_results(spark, data_dir, season), selected_teams
    )
    return previews.compute_form_statistics(form_df)


def compare_teams(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Compare home and away team statistics for each requested team pair."""
    return _compare_requested_teams(spark, data_dir, season).select(
        *_TEAM_PAIR_KEY, *previews.COMPARISON_COLUMNS
    )


def match_tips(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the three match tips for each requested team pair."""
    tips_df = previews.with_match_tips(
        _compare_requested_teams(spark, data_dir, season)
    )
    return tips_df.select(*_TEAM_PAIR_KEY, *previews.TIP_COLUMNS)


def match_preview(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Build a full preview for each requested team pair, even if no fixture is scheduled."""
    form_df = materialize(load_current_form_results(spark, data_dir, season))
    return previews.build_match_previews(
        _load_requested_pairs(spark, data_dir), form_df
    )


def _load_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_source(spark, data_dir, "page_requests")
    return (
        requests_df.filter("home_team <> '' AND away_team <> ''")
        .select(*_TEAM_PAIR_KEY)
        .distinct()
    )


def _compare_requested_teams(
    spark: SparkSession, data_dir: str, season: str
) -> DataFrame:
    stats_df = previews.deduplicate_team_statistics(
        team_stats(spark, data_dir, season=season)
    )
    return previews.compare_teams(_load_requested_pairs(spark, data_dir), stats_df)
