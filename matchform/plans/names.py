"""Queries that match team names between fixtures and results and maintain the alias lookup."""

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs import alias_upkeep
from matchform.models.name_matcher import HELD_OUT_EVERY, match_names
from matchform.operators import aliases, fixture_checks, name_audit
from matchform.schemas import CURRENT_SEASON
from matchform.sources.store import Store
from matchform.sources.tables import read_season, read_source, read_sources

AUDIT_INPUTS = ("fixture_list", "match_results", "team_aliases")
LISTING_INPUTS = ("fixture_list", "team_aliases", "leagues")


def resolved_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed fixtures with the team names and division codes used in the results."""
    return aliases.resolve_fixtures(
        *read_sources(spark, data_dir, *LISTING_INPUTS)
    ).select(
        *("fixture_id", "league", "div_code", "match_date", "kick_off"),
        *("home_team", "away_team", "home_resolved", "away_resolved"),
    )


def unmapped_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names in fixtures and league tables that are missing from the alias lookup."""
    fixtures, matches, lookup = read_sources(spark, data_dir, *AUDIT_INPUTS)
    return aliases.find_unmapped_teams(
        fixtures, aliases.get_table_teams(matches), lookup
    )


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of each alias to its team name, to highlight suspect mappings."""
    return name_audit.alias_scores(read_source(spark, data_dir, "team_aliases"))


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar league-table team for each unmapped name, best matches first."""
    suggestions = name_audit.suggest_matches(
        *read_sources(spark, data_dir, *AUDIT_INPUTS)
    )
    return name_audit.rank_suggestions(suggestions)


def approx_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest teams for unmapped names with an approximate search, linear in the team count."""
    return name_audit.suggest_matches(
        *read_sources(spark, data_dir, *AUDIT_INPUTS), exact=False
    )


def league_name_suggestions(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Suggest the three most similar teams in the same division for each unmapped fixture name."""
    fixtures, lookup, leagues = read_sources(spark, data_dir, *LISTING_INPUTS)
    matches = read_season(spark, data_dir, season)
    return name_audit.division_suggestions(fixtures, matches, lookup, leagues)


def upsert_aliases(
    spark: SparkSession,
    data_dir: str,
    min_score: int = alias_upkeep.MIN_SIMILARITY_SCORE,
    root: str | None = None,
) -> DataFrame:
    """Upsert high-confidence suggestions into the alias lookup and return one row per alias."""
    fixtures, lookup, leagues = read_sources(spark, data_dir, *LISTING_INPUTS)
    matches = read_source(spark, data_dir, "match_results")
    store = Store(spark, root)
    alias_upkeep.initialize_aliases(store, lookup)
    alias_upkeep.upsert_aliases(store, fixtures, matches, leagues, min_score)
    return store.read(alias_upkeep.ALIASES)


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alias lookup errors that would duplicate, drop or mismatch fixtures."""
    return aliases.find_alias_conflicts(read_source(spark, data_dir, "team_aliases"))


def alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its current team name and flag cycles."""
    return aliases.resolve_alias_chains(read_source(spark, data_dir, "team_aliases"))


def club_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked names into connected components, to detect renamed or wrongly merged teams."""
    lookup, matches = read_sources(spark, data_dir, "team_aliases", "match_results")
    return aliases.group_linked_names(lookup, aliases.get_table_teams(matches))


def learned_name_matcher(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    held_out_every: int = HELD_OUT_EVERY,
    root: str | None = None,
) -> DataFrame:
    """Match each unmapped fixture name to a team in ``season``, the season in progress."""
    fixtures, lookup, leagues = read_sources(spark, data_dir, *LISTING_INPUTS)
    matches = read_season(spark, data_dir, season)
    return match_names(
        Store(spark, root), fixtures, matches, lookup, leagues, held_out_every
    )


def aliases_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which team played each listed name's fixtures, to detect missing or wrong aliases."""
    source_names = ("fixture_pages", "leagues", "team_aliases", "match_results")
    return fixture_checks.infer_aliases_from_schedule(
        *read_sources(spark, data_dir, *source_names)
    )
