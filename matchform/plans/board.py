"""Fixture board and match preview queries, based on current-season form."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import publishing
from matchform.jobs import refresh as refresh_job
from matchform.operators import board, fixture_checks, fixtures, previews
from matchform.operators.aliases import resolve_aliases
from matchform.operators.standings import compute_form_ratings
from matchform.operators.team_results import get_last_n_games, build_team_results
from matchform.plans.names import resolved_fixtures
from matchform.plans.results import REFRESH_INPUTS
from matchform.scaling.lineage import materialize
from matchform.schemas import CURRENT_SEASON
from matchform.sources.store import Store
from matchform.sources.tables import read_season, read_source, read_sources


def load_current_form_results(
    spark: SparkSession, data_dir: str, season: str
) -> DataFrame:
    """Load each team's last six games of the season."""
    return get_last_n_games(build_team_results(read_season(spark, data_dir, season)))


def unordered_board(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    """Build the fixture board without sorting, for queries that do not depend on row order."""
    form = compute_form_ratings(read_season(spark, data_dir, season))
    return board.build_board_rows(resolved_fixtures(spark, data_dir), form)


def listed_pairs(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Return each fixture's home and away teams, resolved to the names used in the results."""
    resolved = resolve_aliases(
        *read_sources(spark, data_dir, "fixture_list", "team_aliases")
    )
    return resolved.select("fixture_id", "home_team", "away_team", *keep)


def prepare_store(
    spark: SparkSession, data_dir: str, root: str | None, refresh: bool
) -> Store:
    """Open the store at ``root``, rebuilding it from source files and pages if ``refresh``."""
    store = Store(spark, root)
    if refresh:
        refresh_job.refresh(store, *read_sources(spark, data_dir, *REFRESH_INPUTS))
    return store


def refreshed_board(
    spark: SparkSession, data_dir: str, root: str | None = None, refresh: bool = True
) -> DataFrame:
    """Rate and preview every fixture on the saved pages, using only the refreshed store."""
    store = prepare_store(spark, data_dir, root, refresh)
    publishing.publish_board(
        store, *read_sources(spark, data_dir, "team_aliases", "leagues")
    )
    return store.read(publishing.BOARD)


def fixture_board(
    spark: SparkSession,
    data_dir: str,
    league: str | None = None,
    date: str | None = None,
    sort_by: str | None = None,
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Return upcoming fixtures with team ratings, rating gap, favourite and predicted totals."""
    form = compute_form_ratings(read_season(spark, data_dir, season))
    return board.fixture_board(
        resolved_fixtures(spark, data_dir), form, league, date, sort_by
    )


def board_orderings(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each fixture's position in each of the board's four sort orders."""
    return board.compute_board_orderings(unordered_board(spark, data_dir, season))


def board_report(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Format the board with string dates, ratings to one decimal place and integer predictions."""
    return unordered_board(spark, data_dir, season).select(
        *board.format_report_columns()
    )


def fixture_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's filter options: the leagues and dates with at least one fixture."""
    return fixtures.build_filter_options(read_source(spark, data_dir, "fixture_list"))


def schedule_strength(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Compute each team's strength of schedule from its upcoming opponents' form ratings."""
    return board.compute_schedule_strength(unordered_board(spark, data_dir, season))


def daily_top_tips(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the top ten fixtures by predicted total for each date and market."""
    return board.get_daily_top_tips(unordered_board(spark, data_dir, season))


def recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest scorelines with the W/D/L outcome and match totals."""
    matches = read_source(spark, data_dir, "match_results")
    form = get_last_n_games(
        build_team_results(matches), together=previews.SEASON_TEAM_KEY
    )
    return previews.get_recent_results(form)


def match_previews(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Build each fixture's preview with form, thirteen statistics per team and tips.

    Also writes the preview scorelines to the store.
    """
    pairs = listed_pairs(spark, data_dir)
    form = materialize(load_current_form_results(spark, data_dir, season))
    scorelines = previews.get_preview_scorelines(pairs, form, "fixture_id")
    Store(spark, root).replace(publishing.PREVIEW_SCORELINES, scorelines)
    return previews.build_match_previews(pairs, form)


def preview_scorelines(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return both teams' recent scorelines and match totals for each fixture preview."""
    form = load_current_form_results(spark, data_dir, season)
    return previews.get_preview_scorelines(
        listed_pairs(spark, data_dir), form, "fixture_id"
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of the two teams in each upcoming fixture."""
    pairs = listed_pairs(spark, data_dir, "match_date")
    return previews.compute_head_to_head(
        pairs, read_source(spark, data_dir, "match_results")
    )


def fixture_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams with multiple fixtures on one date, to detect stale listings and bad aliases."""
    return fixture_checks.find_fixture_clashes(resolved_fixtures(spark, data_dir))


def settled_tips(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Classify each board tip as reached, missed, void or open, based on the result updates."""
    updates = read_source(spark, data_dir, "result_updates")
    return fixture_checks.settle_tips(unordered_board(spark, data_dir, season), updates)
