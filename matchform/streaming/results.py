"""Streaming jobs for result files, match results and result messages.

Results can be corrected weeks after the match, so these jobs use no watermarks and never drop late
data. Each job converges to the same tables regardless of input order and batching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.functions.outcomes import points_letter
from matchform.functions.text import strip_names
from matchform.jobs.maintenance import QUARANTINED_UPDATES
from matchform.operators.result_quality import (
    HAS_COMPLETE_KEY,
    MATCH_VALUES,
    SEND_ORDER,
    latest_version_agg,
)
from matchform.operators.standings import (
    RECORD_COLUMNS,
    rank_teams,
    build_total_aggregates,
)
from matchform.operators.team_results import (
    FORM_GAMES,
    form_string_agg,
    newest_first,
    build_team_results,
)
from matchform.scaling.groups import reduce_groups
from matchform.scaling.lineage import materialize
from matchform.schemas import (
    DIVISION,
    MATCH_COLUMNS,
    MATCH_KEY,
    RESULT_FILE,
    TEAM,
    order_keys_for_sort,
)
from matchform.sources.result_files import get_latest_downloads, parse_result_files
from matchform.sources.store import Store
from matchform.streaming.runner import start_stream

CURRENT_FILES = "current_files"
FILE_MATCHES = "file_matches"
SEASON_TOTALS = "season_totals"
LIVE_FORM_RESULTS = "live_form_results"
LIVE_FORM_TABLE = "live_form_table"
MATCH_STATES = "match_states"
UPDATE_DELAYS = "update_delays"

LATE_AFTER_SECONDS = 3600


def ingest_result_files(
    store: Store, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Store the matches from each file's latest download. Superseded downloads are not parsed."""

    def process_batch(batch_df: DataFrame) -> None:
        incoming_downloads = batch_df.select(*RESULT_FILE, "fetched_at", "file_id")
        latest_downloads = get_latest_downloads(
            store.with_stored(CURRENT_FILES, incoming_downloads, RESULT_FILE)
        )
        files_to_parse = materialize(
            latest_downloads.join(incoming_downloads, "file_id", "left_semi")
        )
        matches = parse_result_files(batch_df, chosen=files_to_parse)
        store.patch(FILE_MATCHES, matches, RESULT_FILE, cleared=files_to_parse)
        store.patch(CURRENT_FILES, files_to_parse, RESULT_FILE)

    return start_stream(store, FILE_MATCHES, files, process_batch, interval)


def keep_season_totals(
    store: Store,
    matches: DataFrame,
    interval: str | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Maintain running season totals for each team.

    State is one row per team. If the source ``redelivers`` records with their original ids, the ids
    are also kept for deduplication.
    """
    matches = matches.select("result_id", "season", *MATCH_COLUMNS)
    if redelivers:
        matches = matches.dropDuplicates(["result_id"])
    last_played = F.max("match_date").alias("last_played")
    totals = (
        build_team_results(matches)
        .groupBy(*TEAM)
        .agg(*build_total_aggregates(), last_played)
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.patch(SEASON_TOTALS, batch_df, TEAM)

    return start_stream(store, SEASON_TOTALS, totals, process_batch, interval, "update")


def keep_form_table(
    store: Store,
    matches: DataFrame,
    interval: str | None = None,
    games: int = FORM_GAMES,
) -> StreamingQuery:
    """Maintain each team's latest ``games`` results by match date, and re-rank affected divisions.

    These stored results are the only state.
    """
    team_window = Window.partitionBy(*order_keys_for_sort(TEAM)).orderBy(
        *newest_first()
    )

    def get_latest_games(results: DataFrame) -> DataFrame:
        """Return each team's latest games. Redelivered rows share a dense rank and count once."""
        ranked_df = results.withColumn("game_no", F.dense_rank().over(team_window))
        return ranked_df.filter(F.col("game_no") <= games).distinct()

    def process_batch(batch_df: DataFrame) -> None:
        incoming_results = materialize(
            reduce_groups(build_team_results(batch_df), TEAM, get_latest_games)
        )
        combined_results = store.with_stored(LIVE_FORM_RESULTS, incoming_results, TEAM)
        store.patch(LIVE_FORM_RESULTS, get_latest_games(combined_results), TEAM)

        form_results = store.read_matching(
            LIVE_FORM_RESULTS, incoming_results, DIVISION
        )
        form_letters = form_string_agg("game_no", points_letter()).alias("form_letters")
        totals = form_results.groupBy(*TEAM).agg(
            *build_total_aggregates(), form_letters
        )
        standings = rank_teams(
            totals, keep=["pos", *RECORD_COLUMNS, "ppg", "form_letters"]
        )
        form_table = standings.select(
            *DIVISION, "pos", "team", *RECORD_COLUMNS, "ppg", "rating", "form_letters"
        )
        store.patch(LIVE_FORM_TABLE, form_table, DIVISION)

    return start_stream(store, LIVE_FORM_TABLE, matches, process_batch, interval)


def keep_match_states(
    store: Store, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the most recently sent message for each match, including voids.

    Messages with an incomplete key are quarantined. Each forms its own group, so one stream feeds
    both tables.
    """
    quarantine_key = F.expr(f"if({HAS_COMPLETE_KEY}, NULL, update_id) AS unkeyed")
    latest_update = latest_version_agg(
        SEND_ORDER, ["received_at", "voided", *MATCH_VALUES]
    )
    states = (
        updates.dropDuplicates(["update_id"])
        .transform(strip_names)
        .groupBy(*MATCH_KEY, quarantine_key)
        .agg(latest_update, F.count("*").alias("messages"))
        .select(*MATCH_KEY, "newest.*", "messages")
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        columns = ["season", *MATCH_COLUMNS, "voided", "update_id", "messages"]
        store.patch(
            MATCH_STATES,
            batch_df.filter(HAS_COMPLETE_KEY).selectExpr(*columns),
            MATCH_KEY,
        )
        quarantined_df = batch_df.filter(f"NOT {HAS_COMPLETE_KEY}").selectExpr(
            *updates.columns
        )
        store.patch(QUARANTINED_UPDATES, quarantined_df, ["update_id"])

    return start_stream(store, MATCH_STATES, states, process_batch, interval, "update")


def watch_update_delays(
    store: Store, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of messages, voids and late arrivals per division and send date."""
    group_keys = ("sent_day", "div_code")
    messages = updates.selectExpr(
        "update_id",
        "date(sent_at) AS sent_day",
        "div_code",
        "voided",
        "bigint(received_at - sent_at) AS delay",
    ).dropDuplicates(["update_id"])
    delay_stats = messages.groupBy(*group_keys).agg(
        F.count("*").alias("messages"),
        F.count_if("voided").alias("voids"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.patch(UPDATE_DELAYS, batch_df, group_keys)

    return start_stream(
        store, UPDATE_DELAYS, delay_stats, process_batch, interval, "update"
    )
