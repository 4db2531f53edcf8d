"""Intermediate steps for parsing saved HTML pages into dated fixtures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import dates
from matchform.operators import fixtures
from matchform.operators.fixtures import PAGE_ROW_KEY
from matchform.sources import pages
from matchform.sources.tables import read_source

_HEADER_COLUMNS = ("date_header", "league")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HTML table rows, keeping each source page's URL and fetch timestamp."""
    pages_df = read_source(spark, data_dir, "fixture_pages")
    return pages.parse_html_table_rows(pages_df, keep=("url", "fetched_at"))


def classify_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each header row as a date or league header."""
    rows_df = fixtures.classify_headers(html_table_rows(spark, data_dir))
    return rows_df.filter("has_th").select(
        *PAGE_ROW_KEY, "fetched_at", *_HEADER_COLUMNS
    )


def fill_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cells with forward-filled date and league headers."""
    rows_df = fixtures.extract_rows_with_headers(
        read_source(spark, data_dir, "fixture_pages")
    )
    return rows_df.select(*PAGE_ROW_KEY, *_HEADER_COLUMNS, "cells")


def valid_fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a valid fixture structure, across all competitions."""
    return fixtures.filter_valid_fixture_rows(fill_headers(spark, data_dir))


def split_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both teams and the kick-off time from each fixture row, across all competitions."""
    return fixtures.split_matchup(valid_fixture_rows(spark, data_dir)).drop("cells")


def filter_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fixtures to tracked leagues, leaving date headers unparsed."""
    leagues_df = read_source(spark, data_dir, "leagues")
    return fixtures.filter_leagues(split_matchup(spark, data_dir), leagues_df)


def strip_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the weekday from each date header."""
    without_weekday = dates.strip_weekday(F.col("date_header"))
    return _load_date_headers(spark, data_dir).withColumn(
        "without_weekday", without_weekday
    )


def day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day and month from each date header."""
    day, month = dates.day_month(F.col("date_header"))
    return _load_date_headers(spark, data_dir).withColumns({"day": day, "month": month})


def infer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each date header's year from its month and fetch timestamp using the default rule."""
    year = dates.infer_year(F.col("month"), F.col("fetched_at"))
    return day_month(spark, data_dir).withColumn("year", year)


def fixture_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match date from each header's year, month and day; invalid dates become null."""
    match_date = dates.fixture_date(F.col("year"), F.col("month"), F.col("day"))
    return infer_year(spark, data_dir).withColumn("match_date", match_date)


def _load_date_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        classify_headers(spark, data_dir)
        .filter("date_header IS NOT NULL")
        .drop("league")
    )
