"""Deduplication, validation and change detection for match results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.outcomes import HAS_RESULT
from matchform.functions.text import strip_names
from matchform.scaling.groups import is_large_input
from matchform.scaling.joins import join_lookup, split_by_key_hashes
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import with_lag
from matchform.schemas import (
    COUNT_COLUMNS,
    MATCH_COLUMNS,
    MATCH_KEY,
    RESULT_FILE,
    order_keys_for_sort,
)
from matchform.sources.result_files import parse_result_files

HAS_COMPLETE_KEY = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in MATCH_KEY) + ")"
)
MATCH_VALUES = tuple(column for column in MATCH_COLUMNS if column not in MATCH_KEY)
LOAD_ORDER = ("loaded_at", "result_id")
SEND_ORDER = ("sent_at", "update_id")

_RESULT_BY_GOALS = "CASE WHEN fthg > ftag THEN 'H' WHEN fthg < ftag THEN 'A' WHEN fthg = ftag THEN 'D' END"
# Row-level failure conditions, applied after names are cleaned. Comparisons ignore null counts.
VALIDATION_RULES = {
    "missing_key": f"NOT {HAS_COMPLETE_KEY}",
    "same_team": "home_team = away_team",
    "missing_score": "fthg IS NULL OR ftag IS NULL",
    "unknown_result": f"ftr IS NULL OR NOT {HAS_RESULT}",
    "result_mismatch": f"{HAS_RESULT} AND ftr <> {_RESULT_BY_GOALS}",
    "negative_count": f"least({', '.join(COUNT_COLUMNS)}) < 0",
    "half_time_exceeds": "hthg > fthg OR htag > ftag",
    "on_target_exceeds": "hst > hsh OR ast > ash",
}


def latest_version_agg(order_by: Sequence[str], values: Sequence[str]) -> Column:
    """Aggregate to a ``newest`` struct holding the latest row's ``order_by`` and ``values`` columns.

    Unlike a window, this uses map-side partial aggregation, so duplicates cannot cause skew.
    """
    return F.expr(f"max(struct({', '.join([*order_by, *values])})) AS newest")


def get_latest_results(
    matches: DataFrame, values: Sequence[str] = MATCH_VALUES, scanned: bool = True
) -> DataFrame:
    """Return the latest loaded row and the ``versions`` count for each match with a complete key.

    Names are cleaned. Only the key, the load order columns and ``values`` are shuffled. If the input
    is large and ``scanned`` directly, making it cheap to re-read, key hashes are counted first so
    that matches loaded only once skip the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*order_keys_for_sort(MATCH_KEY))
            .agg(latest_version_agg(LOAD_ORDER, values), F.count("*").alias("versions"))
            .select(*MATCH_KEY, "newest.*", "versions")
        )

    keyed_matches = strip_names(matches).filter(HAS_COMPLETE_KEY)
    if not (scanned and is_large_input(matches)):
        return deduplicate(keyed_matches)
    hash_counts = keyed_matches.groupBy(F.xxhash64(*MATCH_KEY)).count()
    duplicates, unique = split_by_key_hashes(
        keyed_matches, MATCH_KEY, hash_counts.filter("count > 1").drop("count")
    )
    single_version_rows = unique.selectExpr(
        *MATCH_KEY, *LOAD_ORDER, *values, "1L AS versions"
    )
    return deduplicate(duplicates).union(single_version_rows)


def get_decided_matches(matches: DataFrame) -> DataFrame:
    """Return the latest results that have two different teams and a valid result code."""
    return get_latest_results(matches, ["ftr"]).filter(
        f"home_team <> away_team AND {HAS_RESULT}"
    )


def get_latest_updates(updates: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Return the latest update sent for each match. Names must be cleaned and keys complete."""
    latest_version = latest_version_agg(SEND_ORDER, ["voided", *MATCH_VALUES])
    return updates.groupBy(*key).agg(latest_version).select(*key, "newest.*")


def collect_failed_checks(checks: dict[str, str]) -> Column:
    """Return an array with the name of each check whose SQL failure condition is true."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return F.expr(f"array_compact(array({check_exprs}))")


def with_validation_errors(matches: DataFrame) -> DataFrame:
    """Add a ``faults`` array of failed checks, empty for valid rows. Other columns are unchanged."""
    current_versions = (
        get_latest_results(matches, values=[])
        .filter("versions > 1")
        .selectExpr(*MATCH_KEY, "result_id AS current_id")
    )
    failed_checks = collect_failed_checks(
        {**VALIDATION_RULES, "superseded": "current_id <> result_id"}
    )
    return (
        matches.withColumn("as_loaded", F.struct("home_team", "away_team"))
        .transform(strip_names)
        .transform(join_lookup, current_versions, MATCH_KEY, "left")
        .withColumn("faults", failed_checks)
        .withColumns(
            {name: F.col(f"as_loaded.{name}") for name in ("home_team", "away_team")}
        )
        .selectExpr(*matches.columns, "faults")
    )


def detect_result_file_changes(files: DataFrame) -> DataFrame:
    """Detect matches added, removed or corrected between consecutive downloads of a file.

    Each line feeds two comparisons, as the new state of its own download and as the old state of
    the next, so the files are parsed once and compared in a single aggregation.
    """
    key = ["match_date", "home_team", "away_team"]
    state_struct = (
        f"struct({', '.join(column for column in MATCH_COLUMNS if column not in key)})"
    )
    downloads = files.select("file_id", *RESULT_FILE, "fetched_at")
    comparisons = with_lag(
        downloads, RESULT_FILE, ["fetched_at", "file_id"], "file_id", "previous_file_id"
    ).filter("previous_file_id IS NOT NULL")
    comparison_files = materialize(
        comparisons.selectExpr(
            "file_id AS later_file_id",
            "previous_file_id",
            "explode(array(file_id, previous_file_id)) AS file_id",
        )
    )
    lines = parse_result_files(
        files, chosen=comparison_files.select("file_id").distinct()
    )
    states = (
        strip_names(lines)
        .join(comparison_files, "file_id")
        .groupBy("later_file_id", "previous_file_id", *key)
        .agg(
            F.expr(
                f"max_by({state_struct}, if(file_id = previous_file_id, line_no, NULL)) AS old"
            ),
            F.expr(
                f"max_by({state_struct}, if(file_id = later_file_id, line_no, NULL)) AS new"
            ),
        )
    )
    return (
        states.dropna(subset=key)
        .filter("NOT old <=> new")
        .selectExpr(
            "later_file_id AS file_id",
            "previous_file_id",
            *key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'corrected' END AS change_kind",
        )
    )
