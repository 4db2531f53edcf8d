"""Full batch refresh of the stored tables from downloaded result files and saved pages."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.fixtures import FIXTURE_COLUMNS, extract_fixtures
from matchform.operators.standings import build_league_table
from matchform.operators.team_results import (
    FORM_GAMES,
    SEASON_GAMES,
    get_last_n_games,
    with_window_tag,
    build_team_results,
)
from matchform.scaling.concurrency import concurrently
from matchform.schemas import CURRENT_SEASON, FILE_LINE
from matchform.sources.result_files import (
    filter_followed_files,
    get_latest_downloads,
    parse_result_files,
)
from matchform.sources.store import Store

FIXTURES = "fixtures"
FORM_RESULTS = "form_results"
FORM_TABLE = "form_table"
SEASON_RESULTS = "season_results"
SEASON_TABLE = "season_table"


def season_matches(files: DataFrame, leagues: DataFrame, season: str) -> DataFrame:
    """Parse the matches in the latest file for each followed division in ``season``."""
    files = files.filter(F.col("season") == season)
    return parse_result_files(
        files, chosen=filter_followed_files(get_latest_downloads(files), leagues)
    )


def refresh_fixtures(
    store: Store, pages: DataFrame, leagues: DataFrame, date_rule: str = "standard"
) -> None:
    """Overwrite the stored fixtures with those extracted from the saved pages."""
    store.replace(
        FIXTURES, extract_fixtures(pages, leagues, date_rule).select(*FIXTURE_COLUMNS)
    )


def refresh_tables(
    store: Store, matches: DataFrame, form_games: int, season_games: int | None
) -> None:
    """Rebuild the team results and league tables from parsed result files.

    The files are parsed and shuffled only once, for the larger window. The smaller window is
    derived by filtering those stored rows.
    """
    windows = [(form_games, FORM_RESULTS, FORM_TABLE)]
    if season_games is None:
        store.retire(SEASON_RESULTS)
        store.retire(SEASON_TABLE)
    else:
        windows.append((season_games, SEASON_RESULTS, SEASON_TABLE))
    max_games, base_results_name, _ = max(
        windows, key=lambda window: window[0] or math.inf
    )
    results = build_team_results(matches, keep=FILE_LINE)
    store.replace(
        base_results_name, get_last_n_games(results, max_games, row_id=FILE_LINE)
    )
    base_df = store.read(base_results_name)

    def write_window(num_games: int, results_name: str, table_name: str) -> None:
        df = with_window_tag(
            base_df.filter(F.col("game_no") <= num_games) if num_games else base_df,
            num_games,
        )
        if results_name != base_results_name:
            store.replace(results_name, df)
        store.replace(table_name, build_league_table(df))

    concurrently(store.spark, *[partial(write_window, *window) for window in windows])


def refresh(
    store: Store,
    files: DataFrame,
    pages: DataFrame,
    leagues: DataFrame,
    season: str = CURRENT_SEASON,
    form_games: int = FORM_GAMES,
    season_games: int | None = SEASON_GAMES,
    date_rule: str = "standard",
) -> None:
    """Rebuild the fixtures, along with the team results and league table for each window.

    A window size of 0 includes all games, and ``season_games=None`` retires both season tables.
    Each table is fully overwritten and depends only on the inputs, so an interrupted run is safe
    to retry.
    """
    matches = season_matches(files, leagues, season)
    concurrently(
        store.spark,
        partial(refresh_fixtures, store, pages, leagues, date_rule),
        partial(refresh_tables, store, matches, form_games, season_games),
    )


def stored_row_counts(store: Store) -> DataFrame:
    """Count the rows in each refreshed table by division or league, for validating a run."""
    group_cols = dict.fromkeys(
        (FORM_RESULTS, FORM_TABLE, SEASON_RESULTS, SEASON_TABLE), "div_code"
    )
    tables = [
        store.read(name).selectExpr(f"'{name}' AS table_name", f"{group_col} AS part")
        for name, group_col in {FIXTURES: "league", **group_cols}.items()
        if store.has(name)
    ]
    row_count = F.count("*").alias("stored_rows")
    return (
        reduce(lambda a, b: a.union(b), tables)
        .groupBy("table_name", "part")
        .agg(row_count)
    )
