"""Publish user-facing tables using only a refreshed store and the alias and league lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.jobs.refresh import FIXTURES, FORM_RESULTS, FORM_TABLE, SEASON_TABLE
from matchform.operators import page_requests, previews
from matchform.operators.aliases import resolve_fixtures
from matchform.operators.board import BOARD_COLUMNS, build_board_rows, sort_fixtures
from matchform.operators.fixtures import PAGE_ROW_KEY
from matchform.scaling.concurrency import concurrently
from matchform.scaling.joins import join_lookup
from matchform.schemas import FILE_LINE
from matchform.sources.store import Store

BOARD = "board"
BOARD_SCORELINES = "board_scorelines"
PREVIEW_SCORELINES = "preview_scorelines"
PAGE_RESPONSES = "page_responses"
PAGE_SUMMARIES = "page_summaries"


def load_page_tables(
    store: Store, aliases: DataFrame, leagues: DataFrame
) -> page_requests.PageTables:
    """Build the numbered board from stored fixtures and load the other tables that pages display.

    Fixtures are keyed by page and row, and results by file and line. Season standings are not
    available after a form-only refresh.
    """
    standings = form = _standings(store.read(FORM_TABLE), "form")
    if store.has(SEASON_TABLE):
        standings = form.unionByName(_standings(store.read(SEASON_TABLE), "season"))
    fixtures = store.read(FIXTURES).withColumn("fixture_id", F.struct(*PAGE_ROW_KEY))
    board = sort_fixtures(
        build_board_rows(resolve_fixtures(fixtures, aliases, leagues), form)
    )
    form_results = store.read(FORM_RESULTS).withColumn(
        "result_id", F.struct(*FILE_LINE)
    )
    return page_requests.PageTables(board, standings, form_results, leagues)


def publish_board(store: Store, aliases: DataFrame, leagues: DataFrame) -> None:
    """Write the ratings, preview and both teams' recent scorelines for every stored fixture.

    Ratings look up teams within the fixture's division, while previews join on team name only.
    """
    tables = load_page_tables(store, aliases, leagues)
    rated = tables.board.select(
        "fixture_id.*", "board_no", "league", "div_code", *BOARD_COLUMNS[1:]
    )
    scorelines = previews.get_preview_scorelines(
        tables.board, tables.form_results, "fixture_id"
    )
    scorelines = scorelines.select("fixture_id.*", *scorelines.columns[1:])
    concurrently(
        store.spark,
        lambda: store.replace(
            BOARD, previews.build_match_previews(rated, tables.form_results)
        ),
        lambda: store.replace(BOARD_SCORELINES, scorelines),
    )


def publish_pages(
    store: Store, requests: DataFrame, aliases: DataFrame, leagues: DataFrame
) -> None:
    """Write the requested pages as shared sections for ``assemble_page``, plus their summaries."""
    tables = load_page_tables(store, aliases, leagues)
    settings = page_requests.resolve_page_settings(requests, tables)
    concurrently(
        store.spark,
        lambda: store.replace(
            PAGE_RESPONSES, page_requests.build_page_responses(settings, tables)
        ),
        lambda: store.replace(
            PAGE_SUMMARIES, page_requests.build_page_summaries(settings, tables)
        ),
    )


def _standings(table: DataFrame, table_kind: str) -> DataFrame:
    team_counts = table.groupBy("div_code").agg(F.count("*").alias("teams"))
    return join_lookup(table, team_counts, ["div_code"]).withColumn(
        "table_kind", F.lit(table_kind)
    )
