"""Incremental jobs that keep stored results up to date between full refreshes.

Each job writes only what changed and is idempotent, so it is safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import strip_names
from matchform.operators.result_quality import (
    HAS_COMPLETE_KEY,
    get_latest_results,
    get_latest_updates,
    with_validation_errors,
)
from matchform.operators.standings import build_league_table
from matchform.operators.team_results import (
    FORM_GAMES,
    get_last_n_games,
    build_team_results,
)
from matchform.scaling.lineage import materialize
from matchform.schemas import DIVISION, MATCH_COLUMNS, MATCH_KEY
from matchform.sources.result_files import get_latest_downloads, parse_result_files
from matchform.sources.store import Store

CLEAN_RESULTS = "clean_results"
QUARANTINED_RESULTS = "quarantined_results"
MATCHES = "matches"
UPDATED_FORM_TABLE = "updated_form_table"
APPLIED_UPDATES = "applied_updates"
QUARANTINED_UPDATES = "quarantined_updates"
RESULT_LINES = "result_lines"


def validate_results(store: Store, matches: DataFrame) -> None:
    """Write valid results to the clean table and quarantine invalid ones with their ``faults``."""
    validated = with_validation_errors(matches)
    store.replace(QUARANTINED_RESULTS, validated.filter("size(faults) > 0"))
    invalid_ids = store.read(QUARANTINED_RESULTS).select("result_id")
    store.replace(CLEAN_RESULTS, matches.join(invalid_ids, "result_id", "left_anti"))


def load_matches(store: Store, matches: DataFrame) -> None:
    """Initialize the match table with the latest record for each loaded match."""
    latest_results = get_latest_results(matches).selectExpr(
        "season", *MATCH_COLUMNS, "'kept' AS change_kind", "bigint(NULL) AS update_id"
    )
    store.replace(MATCHES, latest_results, MATCH_KEY)


def merge_updates(store: Store, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the stored matches and return the affected divisions.

    The latest update per match is persisted, including voids, so duplicate or stale updates are
    no-ops even across runs. Updates with an incomplete key are quarantined.
    """
    cleaned = strip_names(updates)
    invalid = cleaned.filter(f"NOT {HAS_COMPLETE_KEY}").distinct()
    store.patch(QUARANTINED_UPDATES, invalid, ["update_id"])

    valid = cleaned.filter(HAS_COMPLETE_KEY).drop("received_at")
    latest = materialize(
        get_latest_updates(store.with_stored(APPLIED_UPDATES, valid, MATCH_KEY))
    )
    store.patch(APPLIED_UPDATES, latest, MATCH_KEY)

    existing = store.read_matching(MATCHES, latest, MATCH_KEY).select(
        *MATCH_KEY, "change_kind"
    )
    non_voided = latest.filter("NOT voided").join(existing, list(MATCH_KEY), "left")
    upserts = non_voided.selectExpr(
        "season",
        *MATCH_COLUMNS,
        "if(change_kind <> 'inserted', 'updated', 'inserted') AS change_kind",
        "update_id",
    )
    store.patch(MATCHES, upserts, MATCH_KEY, cleared=latest.filter("voided"))
    return latest.select(*DIVISION).distinct()


def build_form_table(store: Store, num_games: int = FORM_GAMES) -> None:
    """Rebuild the form table from the full match table."""
    table = _form_table(store.read(MATCHES), num_games)
    store.replace(
        UPDATED_FORM_TABLE, table.withColumn("touched", F.lit(False)), DIVISION
    )


def update_form_table(
    store: Store, updates: DataFrame, num_games: int = FORM_GAMES
) -> None:
    """Merge the updates, then recompute the form table for the affected divisions only.

    Divisions are recomputed in full because a single result can change every rank in a division.
    """
    affected_divisions = materialize(merge_updates(store, updates))
    table = _form_table(
        store.read_matching(MATCHES, affected_divisions, DIVISION), num_games
    )
    flagged = table.withColumn("touched", F.lit(True))
    store.patch(UPDATED_FORM_TABLE, flagged, DIVISION, cleared=affected_divisions)


def load_result_lines(store: Store, matches: DataFrame) -> None:
    """Initialize the result lines table with all loaded rows that have a non-null division."""
    lines = matches.filter("div_code IS NOT NULL").selectExpr(
        "'table' AS origin",
        "result_id AS source_id",
        "0 AS line_no",
        "season",
        *MATCH_COLUMNS,
    )
    store.replace(RESULT_LINES, lines, DIVISION)


def reload_divisions(store: Store, files: DataFrame) -> None:
    """Overwrite each (season, division) whose latest file contains rows for that division.

    An empty download therefore never deletes existing data.
    """
    valid = parse_result_files(files, chosen=get_latest_downloads(files)).filter(
        "div_code = file_div"
    )
    lines = valid.selectExpr(
        "'file' AS origin", "file_id AS source_id", "line_no", "season", *MATCH_COLUMNS
    )
    store.patch(RESULT_LINES, lines, DIVISION)


def _form_table(matches: DataFrame, num_games: int) -> DataFrame:
    """Build a league table from each team's last ``num_games`` games.

    Stored matches have no ``result_id``, but the match key makes ``opponent`` a unique tiebreaker.
    """
    return build_league_table(
        get_last_n_games(
            build_team_results(matches, keep=()), num_games, row_id=["opponent"]
        )
    )
