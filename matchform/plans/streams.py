"""Streaming jobs over the source tables. Each query runs a job until its backlog is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchform.sources.store import Store
from matchform.sources.tables import read_sources, stream_source
from matchform.streaming import fixtures, results

FILES_PER_BATCH = 1000

# Target table -> (streaming job, streaming sources, static lookup tables).
STREAMS = {
    results.FILE_MATCHES: (results.ingest_result_files, ["result_files"], []),
    results.SEASON_TOTALS: (results.keep_season_totals, ["match_results"], []),
    results.LIVE_FORM_TABLE: (results.keep_form_table, ["match_results"], []),
    results.MATCH_STATES: (results.keep_match_states, ["result_updates"], []),
    results.UPDATE_DELAYS: (results.watch_update_delays, ["result_updates"], []),
    fixtures.LIVE_FIXTURES: (
        fixtures.ingest_fixture_pages,
        ["fixture_pages"],
        ["leagues"],
    ),
    fixtures.UNMAPPED_NAMES: (
        fixtures.flag_unmapped_names,
        ["fixture_list"],
        ["team_aliases"],
    ),
    fixtures.SETTLEMENTS: (
        fixtures.settle_fixtures,
        ["fixture_list", "result_updates"],
        ["team_aliases", "leagues"],
    ),
}


def start(
    store: Store,
    table: str,
    data_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start or resume the stream that updates ``table`` from the source tables in ``data_dir``.

    Each micro-batch reads up to ``files_per_batch`` files, limiting reprocessing after a restart.
    """
    job, sources, lookups = STREAMS[table]
    streams = [
        stream_source(store.spark, data_dir, name, files_per_batch) for name in sources
    ]
    return job(
        store,
        *streams,
        *read_sources(store.spark, data_dir, *lookups),
        interval=interval
    )


def stream_result_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream downloaded result files and return the current matches per season and division."""
    return _run_stream_and_read(spark, data_dir, results.FILE_MATCHES, root)


def stream_league_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream match results and return each team's season totals."""
    return _run_stream_and_read(spark, data_dir, results.SEASON_TOTALS, root)


def stream_form_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream results in any order and return each team's last-six form, position and rating."""
    return _run_stream_and_read(spark, data_dir, results.LIVE_FORM_TABLE, root)


def stream_result_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each match's latest state, handling duplicate, out-of-order and void messages."""
    return _run_stream_and_read(spark, data_dir, results.MATCH_STATES, root)


def stream_update_delays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the result feed's messages, voids and late arrivals per division and day."""
    return _run_stream_and_read(spark, data_dir, results.UPDATE_DELAYS, root)


def stream_fixture_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream saved pages and return one row per fixture with its latest kick-off."""
    return _run_stream_and_read(spark, data_dir, fixtures.LIVE_FIXTURES, root)


def stream_unmapped_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream listed fixtures and return the team names missing from the alias lookup."""
    return _run_stream_and_read(spark, data_dir, fixtures.UNMAPPED_NAMES, root)


def stream_fixture_settlement(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join listed fixtures to their result messages and return the totals used to settle tips."""
    return _run_stream_and_read(spark, data_dir, fixtures.SETTLEMENTS, root)


def _run_stream_and_read(
    spark: SparkSession, data_dir: str, table: str, root: str | None
) -> DataFrame:
    store = Store(spark, root)
    start(store, table, data_dir).awaitTermination()
    return store.read(table)
