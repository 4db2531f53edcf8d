"""Queries that extract and validate fixtures from the saved HTML pages."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.refresh import FIXTURES, refresh_fixtures
from matchform.operators import fixtures
from matchform.sources.pages import parse_html_table_rows
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table rows and cell text from each saved page, in document order."""
    return parse_html_table_rows(read_source(spark, data_dir, "fixture_pages"))


def extract_fixtures(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Extract dated fixtures for the tracked leagues from all saved pages."""
    store = Store(spark, root)
    refresh_fixtures(store, *read_sources(spark, data_dir, "fixture_pages", "leagues"))
    return store.read(FIXTURES)


def fixture_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse date headers that omit the year with the standard, fixed-width and nearest-year rules."""
    return fixtures.compare_date_rules(read_source(spark, data_dir, "fixture_pages"))


def rejected_fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected page rows with the rejection reason, to detect changes to the source site."""
    pages, leagues = read_sources(spark, data_dir, "fixture_pages", "leagues")
    return fixtures.get_rejected_fixture_rows(pages, leagues)


def fixture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect kick-off time changes between consecutive page snapshots."""
    pages, leagues = read_sources(spark, data_dir, "fixture_pages", "leagues")
    return fixtures.detect_kick_off_changes(fixtures.extract_fixtures(pages, leagues))


def reconcile_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every announced fixture as played, postponed or missing from the results."""
    source_names = ("fixture_pages", "leagues", "team_aliases", "match_results")
    return fixtures.reconcile_fixtures(*read_sources(spark, data_dir, *source_names))
