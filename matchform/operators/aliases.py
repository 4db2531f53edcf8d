"""Apply the manually maintained alias lookup and detect missing or conflicting entries.

Input names are cleaned before the lookup, but aliases are compared exactly as stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import strip_names, strip_space
from matchform.operators.result_quality import collect_failed_checks
from matchform.scaling.graphs import connected_components, resolve_pointer_chains
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize


def build_alias_lookup(aliases: DataFrame) -> DataFrame:
    """Deduplicate aliases, keeping the minimum team name, so joins cannot duplicate fixtures."""
    non_null_aliases = aliases.filter("alias_name IS NOT NULL")
    return non_null_aliases.groupBy("alias_name").agg(F.min("team").alias("team"))


def resolve_aliases(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map both teams to their names in the results (one hop). Unmatched names are only cleaned."""
    lookup = build_alias_lookup(aliases.filter("team IS NOT NULL"))
    fixtures = strip_names(fixtures)
    for side in ("home", "away"):
        team_col = f"{side}_team"
        resolved_cols = {
            team_col: F.coalesce("spelling", team_col),
            f"{side}_resolved": F.isnotnull("spelling"),
        }
        fixtures = join_lookup(
            fixtures, lookup.toDF(team_col, "spelling"), [team_col], "left"
        )
        fixtures = fixtures.withColumns(resolved_cols).drop("spelling")
    return fixtures


def with_division(fixtures: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add the ``div_code`` of each fixture's league; null if the league is not tracked."""
    division_codes = leagues.groupBy("league").agg(F.min("div_code").alias("div_code"))
    return join_lookup(fixtures, division_codes, ["league"], "left")


def resolve_fixtures(
    fixtures: DataFrame, aliases: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Resolve team aliases and add division codes, returning one row per input row."""
    return with_division(resolve_aliases(fixtures, aliases), leagues)


def get_fixture_teams(fixtures: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct cleaned home and away names as ``team_name``, per ``group_cols``."""
    names = strip_names(fixtures).selectExpr(
        *group_cols, "stack(2, home_team, away_team) AS team_name"
    )
    return names.filter("team_name IS NOT NULL").distinct()


def get_table_teams(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct team names that appear in league tables, without building the tables."""
    return get_fixture_teams(matches.filter("div_code IS NOT NULL"), *group_cols)


def filter_unmapped_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the rows whose ``team_name`` is not in the alias lookup."""
    mapped_names = aliases.selectExpr("alias_name AS team_name").distinct()
    return join_lookup(names, mapped_names, ["team_name"], "left_anti").select(
        *names.columns
    )


def find_unmapped_teams(
    fixtures: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return fixture and league table team names that have no alias, tagged by ``origin``."""
    fixture_teams = get_fixture_teams(fixtures).selectExpr(
        "'fixture' AS origin", "team_name"
    )
    return filter_unmapped_names(
        fixture_teams.union(teams.selectExpr("'table'", "team_name")), aliases
    )


def find_alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Return one row per alias and failed check that would duplicate, drop or mismatch fixtures."""
    mapping_counts = (
        aliases.filter("alias_name IS NOT NULL").groupBy("alias_name", "team").count()
    )
    redirected = (
        aliases.filter("alias_name <> team")
        .selectExpr("alias_name AS team", "true AS redirected")
        .distinct()
    )
    checks = {
        "repeated": "max(count) > 1",
        "ambiguous": "count(team) > 1",
        "no_team": "bool_or(team IS NULL)",
        "chained": "bool_or(redirected AND team <> alias_name)",
        "padded": "bool_or(stripped <> alias_name)",
    }
    return (
        join_lookup(mapping_counts, redirected, ["team"], "left")
        .withColumn("stripped", strip_space("alias_name"))
        .groupBy("alias_name")
        .agg(
            collect_failed_checks(checks).alias("faults"),
            F.sum("count").alias("alias_rows"),
        )
        .selectExpr("alias_name", "explode(faults) AS fault", "alias_rows")
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final team name; null if the chain enters a cycle."""
    pointers = build_alias_lookup(aliases.filter("team IS NOT NULL")).toDF(
        "node", "target"
    )
    return resolve_pointer_chains(pointers).selectExpr(
        "node AS alias_name",
        "if(ended, target, NULL) AS final_team",
        "if(ended, int(hops), NULL) AS hops",
        "NOT ended AS circular",
    )


def group_linked_names(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Assign each name to its connected component in the alias graph.

    A group with several ``table_teams`` is a renamed club, or distinct clubs merged by mistake.
    """
    names = (
        aliases.selectExpr("explode(array(alias_name, team)) AS team_name")
        .dropna()
        .distinct()
    )
    roots = connected_components(aliases.select("alias_name", "team")).toDF(
        "team_name", "root"
    )
    members = materialize(
        names.join(roots, "team_name", "left")
        .join(teams.selectExpr("team_name", "true AS in_table"), "team_name", "left")
        .selectExpr("team_name", "coalesce(root, team_name) AS group_name", "in_table")
    )
    group_counts = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.count("in_table").alias("table_teams")
    )
    return join_lookup(members, group_counts, ["group_name"]).select(
        "team_name", "group_name", "group_size", "table_teams"
    )
