"""Build responses to logged requests for the statistics page."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import publishing
from matchform.operators import page_requests, standings
from matchform.operators.previews import compute_form_statistics
from matchform.plans.board import (
    load_current_form_results,
    prepare_store,
    unordered_board,
)
from matchform.plans.names import resolved_fixtures
from matchform.schemas import CURRENT_SEASON
from matchform.sources.tables import read_season, read_source, read_sources


def load_current_report(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    """Build the form and season standings report for the given season."""
    tables = standings.build_form_and_season_tables(
        read_season(spark, data_dir, season)
    )
    return standings.build_standings_report(
        tables, read_source(spark, data_dir, "leagues")
    )


def board_requests(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each request's fixture count and first fixture after filtering and sorting."""
    requests_df = read_source(spark, data_dir, "page_requests")
    return page_requests.summarise_board_requests(
        requests_df, unordered_board(spark, data_dir, season)
    )


def requested_standings(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the form and season standings of each request's two teams in the requested league."""
    requests_df = read_source(spark, data_dir, "page_requests")
    return page_requests.get_requested_standings(
        requests_df, load_current_report(spark, data_dir, season)
    )


def requested_team_stats(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return form statistics for the teams in each request."""
    requests_df, leagues_df = read_sources(spark, data_dir, "page_requests", "leagues")
    stats_df = compute_form_statistics(
        load_current_form_results(spark, data_dir, season)
    )
    return page_requests.get_requested_team_stats(
        requests_df, standings.with_league_name(stats_df, leagues_df)
    )


def home_page_responses(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Build full page responses: one row per request, plus the sections shared across pages."""
    requests_df, leagues_df = read_sources(spark, data_dir, "page_requests", "leagues")
    fixtures_df = resolved_fixtures(spark, data_dir)
    matches_df = read_season(spark, data_dir, season)
    page_tables = page_requests.build_page_tables(fixtures_df, matches_df, leagues_df)
    return page_requests.build_page_responses(
        page_requests.resolve_page_settings(requests_df, page_tables), page_tables
    )


def refreshed_pages(
    spark: SparkSession, data_dir: str, root: str | None = None, refresh: bool = True
) -> DataFrame:
    """Build and persist the requested pages from the refreshed store and return their summaries."""
    store = prepare_store(spark, data_dir, root, refresh)
    inputs = read_sources(spark, data_dir, "page_requests", "team_aliases", "leagues")
    publishing.publish_pages(store, *inputs)
    return store.read(publishing.PAGE_SUMMARIES)
