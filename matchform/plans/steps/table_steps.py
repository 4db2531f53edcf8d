"""Intermediate steps for transforming match rows into stored league tables."""

from pyspark.sql import DataFrame, SparkSession

from matchform.functions import outcomes, text
from matchform.jobs import refresh as refresh_job
from matchform.jobs import stored_sql
from matchform.operators import standings
from matchform.operators import team_results as sides
from matchform.plans.results import REFRESH_INPUTS
from matchform.plans.standings import team_results
from matchform.schemas import TEAM
from matchform.sources import result_files
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources

LEAGUE_LEADERS = (
    "SELECT season, div_code, league, team, pts FROM season_standings WHERE pos = :pos"
)

_SIDE_KEY = ("result_id", "venue")


def union_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded results with all parsed result files, filling missing columns with null."""
    parsed_df = result_files.parse_result_files(
        read_source(spark, data_dir, "result_files")
    )
    return result_files.union_leagues([_load_matches(spark, data_dir), parsed_df])


def strip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each match's home and away team names."""
    return text.strip_names(
        _load_matches(spark, data_dir).select("result_id", "home_team", "away_team")
    )


def home_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match from the home team's perspective."""
    return sides.with_home_perspective(_load_matches(spark, data_dir)).select(
        *_SIDE_KEY, *sides.SIDE_COLUMNS
    )


def away_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match from the away team's perspective."""
    return sides.with_away_perspective(_load_matches(spark, data_dir)).select(
        *_SIDE_KEY, *sides.SIDE_COLUMNS
    )


def stack_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into home and away rows, including rows with a null team or division."""
    return _load_match_sides(spark, data_dir).select(*_SIDE_KEY, *sides.SIDE_COLUMNS)


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each team's match points from the full-time result code."""
    return _load_match_sides(spark, data_dir).select(
        *_SIDE_KEY, "ftr", outcomes.match_points().alias("points")
    )


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive win, draw and loss flags from each team's match points."""
    return match_points(spark, data_dir).withColumns(outcomes.outcome_flags())


def goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's goal difference per match."""
    goal_diff_col = outcomes.goal_difference().alias("goal_difference")
    return _load_match_sides(spark, data_dir).select(*_SIDE_KEY, goal_diff_col)


def last_n_games(
    spark: SparkSession, data_dir: str, games: int = sides.SEASON_GAMES
) -> DataFrame:
    """Return each team's latest ``games`` results, defaulting to the season table's window."""
    return sides.get_last_n_games(team_results(spark, data_dir), games)


def tag_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team result once per window that includes it: form, season and all games."""
    window_sizes = (sides.FORM_GAMES, sides.SEASON_GAMES, None)
    return sides.build_game_windows(team_results(spark, data_dir), window_sizes).select(
        *_SIDE_KEY, "table_games"
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games played and 19 stat totals per team over all games."""
    return standings.aggregate_team_totals(team_results(spark, data_dir))


def outcome_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win, draw and loss percentages over all games."""
    percentages_df = standings.with_outcome_percentages(team_totals(spark, data_dir))
    return percentages_df.select(*TEAM, *standings.PERCENTAGES)


def per_game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's 16 per-game rates over all games."""
    return standings.with_per_game_rates(team_totals(spark, data_dir)).select(
        *TEAM, *standings.RATES
    )


def league_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's league position over all games, with the totals used as sort keys."""
    return standings.with_league_position(
        team_totals(spark, data_dir).select(*TEAM, "pts", "gd", "f")
    )


def attack_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams on the six attacking metrics, where higher values are better."""
    return standings.rank_teams(team_totals(spark, data_dir), defence=()).drop(
        "rating", "teams"
    )


def defence_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams on the four defensive metrics, where lower values are better."""
    return standings.rank_teams(team_totals(spark, data_dir), attack=()).drop(
        "rating", "teams"
    )


def composite_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's composite rating over all games, with its ten component ranks."""
    return standings.rank_teams(team_totals(spark, data_dir)).drop("teams")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table over all games, for seasons beyond the season table's 50-game limit."""
    return standings.build_league_table(team_results(spark, data_dir))


def name_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each league table team to its league name, which is null for untracked leagues."""
    teams_df = team_totals(spark, data_dir).select(*TEAM)
    return standings.with_league_name(teams_df, read_source(spark, data_dir, "leagues"))


def write_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each team's last six results, overwrite them with all results and return the table."""
    store = Store(spark, root)
    results_df = team_results(spark, data_dir)
    store.replace("team_results", sides.get_last_n_games(results_df), TEAM)
    store.replace("team_results", results_df, TEAM)
    return store.read("team_results")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "team_aliases"
) -> DataFrame:
    """Read a source table with its declared schema, defaulting to the alias lookup table."""
    return read_source(spark, data_dir, name)


def query_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Query each division's leader from the stored season standings using SQL."""
    store = Store(spark, root)
    store.replace(
        refresh_job.SEASON_TABLE,
        standings.build_league_table(last_n_games(spark, data_dir)),
    )
    store.replace(stored_sql.LEAGUES, read_source(spark, data_dir, "leagues"))
    return stored_sql.query_tables(store, LEAGUE_LEADERS, {"pos": 1})


def refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the refresh job and return each stored table's row counts by division or league."""
    store = Store(spark, root)
    refresh_job.refresh(store, *read_sources(spark, data_dir, *REFRESH_INPUTS))
    return refresh_job.stored_row_counts(store)


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "match_results")


def _load_match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return sides.stack_perspectives(_load_matches(spark, data_dir))
