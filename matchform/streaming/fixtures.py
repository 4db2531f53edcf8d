"""Streaming jobs for saved fixture pages and fixture listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.functions.outcomes import match_total
from matchform.functions.text import strip_names
from matchform.operators.aliases import resolve_fixtures, filter_unmapped_names
from matchform.operators.fixtures import PAGE_ROW_KEY, extract_fixtures
from matchform.operators.previews import TIP_MARKETS, unpivot_teams
from matchform.scaling.lineage import materialize
from matchform.schemas import FIXTURE_KEY
from matchform.sources.store import Store
from matchform.streaming.runner import start_stream

FIXTURE_SIGHTINGS = "fixture_sightings"
LIVE_FIXTURES = "live_fixtures"
UNDATED_FIXTURES = "undated_fixtures"
UNMAPPED_NAMES = "unmapped_names"
SETTLEMENTS = "settlements"

SETTLEMENT_DAYS = 60
# Join state is partitioned by key, so each match's messages are salted across this many keys.
SETTLEMENT_SALTS = 4


def ingest_fixture_pages(
    store: Store, pages: DataFrame, leagues: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per dated fixture with its latest kick-off, and quarantine undated ones.

    Sightings are stored per page, and each fixture in a micro-batch is re-aggregated from them,
    so a replayed page is not counted twice.
    """

    def process_batch(batch_df: DataFrame) -> None:
        extracted_df = materialize(extract_fixtures(batch_df, leagues))
        dated_df = extracted_df.filter("match_date IS NOT NULL")
        store.patch(
            UNDATED_FIXTURES, extracted_df.filter("match_date IS NULL"), PAGE_ROW_KEY
        )
        store.patch(FIXTURE_SIGHTINGS, dated_df, ["league", "match_date", "page_id"])
        fixtures = (
            store.read_matching(FIXTURE_SIGHTINGS, dated_df, FIXTURE_KEY)
            .groupBy(*FIXTURE_KEY)
            .agg(
                F.max_by("kick_off", F.struct("fetched_at", *PAGE_ROW_KEY)).alias(
                    "kick_off"
                ),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                F.count_distinct("page_id").alias("sightings"),
            )
        )
        store.patch(LIVE_FIXTURES, fixtures, FIXTURE_KEY)

    return start_stream(store, LIVE_FIXTURES, pages, process_batch, interval)


def flag_unmapped_names(
    store: Store,
    fixtures: DataFrame,
    aliases: DataFrame,
    interval: str | None = None,
    redelivers: bool = False,
) -> StreamingQuery:
    """Maintain a review table of listed team names that have no alias, with their first mention.

    Mentions are aggregated before the lookup, so a placeholder on many fixtures joins as one row.
    State is one row per name. With ``redelivers``, fixture ids are also kept for deduplication.
    """
    first_mention = F.min(F.struct("listed_at", "fixture_id"))
    cleaned_fixtures = strip_names(
        fixtures.dropDuplicates(["fixture_id"]) if redelivers else fixtures
    )
    name_stats = (
        unpivot_teams(cleaned_fixtures, "fixture_id", "listed_at")
        .groupBy(F.col("team").alias("team_name"))
        .agg(
            F.count("*").alias("mentions"),
            first_mention["listed_at"].alias("first_listed"),
            first_mention["fixture_id"].alias("first_fixture_id"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.patch(
            UNMAPPED_NAMES, filter_unmapped_names(batch_df, aliases), ["team_name"]
        )

    return start_stream(
        store, UNMAPPED_NAMES, name_stats, process_batch, interval, "update"
    )


def settle_fixtures(
    store: Store,
    fixtures: DataFrame,
    updates: DataFrame,
    aliases: DataFrame,
    leagues: DataFrame,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Join each fixture to its result messages sent within 60 days after it was listed.

    Either side may arrive first, and lateness is unbounded by default. If the feed guarantees a
    ``max_lateness``, such as ``"14 days"``, watermarks let Spark evict expired join state.
    """
    join_keys = ["div_code", "match_date", "home_team", "away_team", "salt"]
    salted_fixtures = resolve_fixtures(fixtures, aliases, leagues).selectExpr(
        *join_keys[:-1],
        f"explode(sequence(0L, {SETTLEMENT_SALTS - 1})) AS salt",
        "fixture_id",
        _utc_timestamp_sql("listed_at"),
    )
    salted_updates = strip_names(updates).select(
        *join_keys[:-1],
        F.expr(f"pmod(xxhash64(update_id), {SETTLEMENT_SALTS}) AS salt"),
        F.expr(_utc_timestamp_sql("sent_at")),
        *("update_id", "voided", "fthg", "ftag"),
        *[
            match_total(market).try_cast("int").alias(f"total_{market}")
            for market in TIP_MARKETS
        ],
    )
    if max_lateness:
        salted_fixtures = salted_fixtures.withWatermark("listed_at", max_lateness)
        salted_updates = salted_updates.withWatermark("sent_at", max_lateness)
    settlements = (
        salted_fixtures.join(
            salted_updates.dropDuplicates(["update_id", "sent_at"]), join_keys
        )
        .filter("sent_at >= listed_at")
        .filter(
            f"sent_at <= listed_at + make_interval(0, 0, 0, 0, {24 * SETTLEMENT_DAYS})"
        )
        .drop(*join_keys, "listed_at", "sent_at")
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.patch(SETTLEMENTS, batch_df.distinct(), ["fixture_id", "update_id"])

    return start_stream(store, SETTLEMENTS, settlements, process_batch, interval)


def _utc_timestamp_sql(column: str) -> str:
    """Build SQL that converts a timezone-naive column to a UTC instant.

    Watermarks require instants, and source timestamps are UTC regardless of the session time zone.
    """
    return f"timestamp(concat(string({column}), 'Z')) AS {column}"
