"""Intermediate steps of the team name audit."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import aliases, name_audit
from matchform.operators.name_search import with_token_text
from matchform.plans.names import AUDIT_INPUTS
from matchform.sources.tables import read_source, read_sources


def fixture_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team names in the fixture list."""
    return aliases.get_fixture_teams(read_source(spark, data_dir, "fixture_list"))


def distinct_table_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct team names across all league tables."""
    return aliases.get_table_teams(read_source(spark, data_dir, "match_results"))


def unmapped_fixture_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixture team names with no alias mapping."""
    aliases_df = read_source(spark, data_dir, "team_aliases")
    return aliases.filter_unmapped_names(fixture_teams(spark, data_dir), aliases_df)


def unmapped_table_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league table team names with no alias mapping."""
    aliases_df = read_source(spark, data_dir, "team_aliases")
    return aliases.filter_unmapped_names(
        distinct_table_teams(spark, data_dir), aliases_df
    )


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each unmapped fixture team name to the most similar league table team."""
    unmapped_df = with_token_text(unmapped_fixture_teams(spark, data_dir))
    candidates_df = with_token_text(distinct_table_teams(spark, data_dir))
    return name_audit.fuzzy_best_match(unmapped_df, candidates_df).drop("text")


def rank_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmapped name's best match (no approximation), ranked in review order."""
    suggestions_df = name_audit.suggest_matches(
        *read_sources(spark, data_dir, *AUDIT_INPUTS)
    )
    return name_audit.rank_suggestions(suggestions_df)


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture's original and alias-resolved team names."""
    fixtures_df, aliases_df = read_sources(
        spark, data_dir, "fixture_list", "team_aliases"
    )
    teams_df = fixtures_df.select("fixture_id", "home_team", "away_team").selectExpr(
        "*", "home_team AS home_listed", "away_team AS away_listed"
    )
    return aliases.resolve_aliases(teams_df, aliases_df)
