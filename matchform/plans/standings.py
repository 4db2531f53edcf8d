"""Build team results and league tables from the loaded match results."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.refresh import (
    FORM_RESULTS,
    FORM_TABLE,
    SEASON_RESULTS,
    SEASON_TABLE,
)
from matchform.jobs.stored_sql import LEAGUES, query_tables
from matchform.operators import standings
from matchform.operators import team_results as sides
from matchform.operators.standings import RECORD_COLUMNS, REPORT_RATES, STANDINGS_KEY
from matchform.operators.team_results import (
    FORM_GAMES,
    SEASON_GAMES,
    TEAM_RESULT_COLUMNS,
)
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources

LEAGUE_STANDINGS = """
    SELECT season, league, div_code, pos, team, p, w, d, l, f, a, gd, pts, ppg, rating
    FROM standings WHERE league = :league
"""


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with team and opponent stats, points and outcome flags."""
    return sides.build_team_results(read_source(spark, data_dir, "match_results"))


def form_results(
    spark: SparkSession,
    data_dir: str,
    games: int | None = FORM_GAMES,
    root: str | None = None,
) -> DataFrame:
    """Store and return each team's latest results (six by default), home and away combined."""
    results_df = sides.get_last_n_games(team_results(spark, data_dir), games)
    store = Store(spark, root)
    store.replace(
        FORM_RESULTS,
        results_df.selectExpr("result_id", "game_no", *TEAM_RESULT_COLUMNS),
    )
    return store.read(FORM_RESULTS)


def form_table(
    spark: SparkSession,
    data_dir: str,
    games: int | None = FORM_GAMES,
    root: str | None = None,
) -> DataFrame:
    """Build each division's form table (last six games by default) with rates, ranks and rating."""
    return _build_form_table_store(spark, data_dir, games, root).read(FORM_TABLE)


def season_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build each division's season table from each team's last 50 games."""
    store = Store(spark, root)
    store.replace(
        SEASON_RESULTS,
        sides.get_last_n_games(team_results(spark, data_dir), SEASON_GAMES),
    )
    store.replace(
        SEASON_TABLE, standings.build_league_table(store.read(SEASON_RESULTS))
    )
    return store.read(SEASON_TABLE)


def standings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all form and season standings with league names, rounded for reporting."""
    matches_df, leagues_df = read_sources(spark, data_dir, "match_results", "leagues")
    report_df = standings.build_standings_report(
        standings.build_form_and_season_tables(matches_df), leagues_df
    )
    return report_df.select(
        *STANDINGS_KEY,
        "league",
        "pos",
        "team",
        *RECORD_COLUMNS,
        *REPORT_RATES,
        "leader_games"
    )


def query_stored_standings(
    spark: SparkSession,
    data_dir: str,
    league: str = "All-Comers Open League",
    root: str | None = None,
) -> DataFrame:
    """Query one league's form standings from the stored tables using parameterised SQL."""
    store = _build_form_table_store(spark, data_dir, FORM_GAMES, root)
    store.replace(LEAGUES, read_source(spark, data_dir, "leagues"))
    return query_tables(store, LEAGUE_STANDINGS, {"league": league})


def venue_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build home-only and away-only form tables for each division."""
    return standings.build_venue_tables(read_source(spark, data_dir, "match_results"))


def form_versus_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's recent form with its season performance."""
    return standings.compare_form_to_season(
        read_source(spark, data_dir, "match_results")
    )


def _build_form_table_store(
    spark: SparkSession, data_dir: str, games: int | None, root: str | None
) -> Store:
    results_df = sides.get_last_n_games(team_results(spark, data_dir), games)
    store = Store(spark, root)
    store.replace(FORM_TABLE, standings.build_league_table(results_df))
    return store
