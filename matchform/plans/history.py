"""Historical queries: point-in-time standings and form, backtests and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import backtests, history, trends
from matchform.operators.standings import with_league_position, aggregate_team_totals
from matchform.operators.team_results import SEASON_GAMES, get_last_n_games
from matchform.plans.standings import team_results
from matchform.schemas import TEAM
from matchform.sources.tables import read_source, read_sources


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's running totals, position and position change by season and week."""
    return history.compute_weekly_standings(team_results(spark, data_dir))


def pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over the six games preceding each of its matches."""
    return history.with_pre_match_form(team_results(spark, data_dir)).select(
        "result_id",
        "venue",
        *TEAM,
        "match_date",
        "games",
        "rest_days",
        *history.FORM_RATES
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current streak and longest winning, unbeaten and losing streaks."""
    return history.compute_team_streaks(team_results(spark, data_dir))


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams promoted or relegated between seasons, with their old and new positions."""
    totals = aggregate_team_totals(
        get_last_n_games(team_results(spark, data_dir), SEASON_GAMES)
    )
    positions = with_league_position(totals.select(*TEAM, "p", "pts", "gd", "f"))
    return history.detect_division_changes(
        positions, read_source(spark, data_dir, "leagues")
    )


def tips_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the match-total tips per division and market."""
    return backtests.backtest_tips(read_source(spark, data_dir, "match_results"))


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ratings, reporting the favourite's wins and betting returns by rating gap."""
    return backtests.backtest_ratings(read_source(spark, data_dir, "match_results"))


def half_time_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's comebacks and half-time leads held or lost."""
    return trends.compute_half_time_swings(team_results(spark, data_dir))


def team_market_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each team's matches exceed the standard goal, corner and card lines."""
    return trends.compute_team_market_rates(team_results(spark, data_dir))


def league_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home advantage and mean match totals by division, country, season and overall."""
    return trends.compute_league_trends(
        *read_sources(spark, data_dir, "match_results", "leagues")
    )


def referee_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referee's cards per game, compared with the division average."""
    return trends.compute_referee_card_rates(
        read_source(spark, data_dir, "match_results")
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of match totals per division and season."""
    return trends.estimate_total_quantiles(
        read_source(spark, data_dir, "match_results")
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct team, pairing and referee counts by month, by season and overall."""
    return trends.estimate_coverage_counts(
        read_source(spark, data_dir, "match_results")
    )
