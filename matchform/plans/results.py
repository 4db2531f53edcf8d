"""Load, validate and maintain match results."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import maintenance
from matchform.jobs.refresh import FORM_RESULTS, FORM_TABLE, SEASON_TABLE, refresh
from matchform.operators import result_quality
from matchform.operators.team_results import TEAM_RESULT_COLUMNS
from matchform.schemas import EARLIER_SEASON, FILE_LINE, MATCH_COLUMNS, TEAM
from matchform.sources.result_files import describe_result_files, parse_result_files
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources

REFRESH_INPUTS = ("result_files", "fixture_pages", "leagues")


def refresh_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the five stored tables from files and pages, and return both league tables."""
    store = Store(spark, root)
    refresh(store, *read_sources(spark, data_dir, *REFRESH_INPUTS))
    return store.read(FORM_TABLE).unionByName(store.read(SEASON_TABLE))


def refresh_earlier_season(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild a completed season and return its eight-game form results joined to standings."""
    store = Store(spark, root)
    inputs = read_sources(spark, data_dir, *REFRESH_INPUTS)
    refresh(store, *inputs, season=EARLIER_SEASON, form_games=8, season_games=None)
    standings_df = store.read(FORM_TABLE).select(*TEAM, "pos", "rating")
    results_df = store.read(FORM_RESULTS).join(standings_df, list(TEAM))
    return results_df.selectExpr(*FILE_LINE, *TEAM_RESULT_COLUMNS, "pos", "rating")


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded result files into typed match rows."""
    return parse_result_files(read_source(spark, data_dir, "result_files"))


def positional_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the result files using only the first 23 columns of each file."""
    return parse_result_files(
        read_source(spark, data_dir, "result_files"), positional=True
    )


def result_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's encoding, layout and size, and whether it is the current version."""
    return describe_result_files(read_source(spark, data_dir, "result_files"))


def result_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect matches added, removed or corrected between successive downloads of a file."""
    return result_quality.detect_result_file_changes(
        read_source(spark, data_dir, "result_files")
    )


def validate_results(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split loaded results into clean and quarantine tables, and return all validation failures."""
    store = Store(spark, root)
    maintenance.validate_results(store, read_source(spark, data_dir, "match_results"))
    quarantined_df = store.read(maintenance.QUARANTINED_RESULTS)
    return quarantined_df.selectExpr("result_id", "explode(faults) AS fault")


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected results, keeping the latest row per match."""
    latest_df = result_quality.get_latest_results(
        read_source(spark, data_dir, "match_results")
    )
    return latest_df.selectExpr("result_id", "season", *MATCH_COLUMNS, "versions")


def merge_result_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge new, corrected and voided results into the stored match table and return it."""
    store = Store(spark, root)
    maintenance.load_matches(store, read_source(spark, data_dir, "match_results"))
    maintenance.merge_updates(store, read_source(spark, data_dir, "result_updates"))
    return store.read(maintenance.MATCHES)


def incremental_form_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the stored form table, then recompute only the divisions affected by result updates."""
    store = Store(spark, root)
    maintenance.load_matches(store, read_source(spark, data_dir, "match_results"))
    maintenance.build_form_table(store)
    maintenance.update_form_table(store, read_source(spark, data_dir, "result_updates"))
    return store.read(maintenance.UPDATED_FORM_TABLE)


def reload_changed_divisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the stored results after overwriting the seasons and divisions with new downloads."""
    store = Store(spark, root)
    maintenance.load_result_lines(store, read_source(spark, data_dir, "match_results"))
    maintenance.reload_divisions(store, read_source(spark, data_dir, "result_files"))
    return store.read(maintenance.RESULT_LINES)
