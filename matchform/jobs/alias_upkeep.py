"""Maintain a stored copy of the alias lookup using high-confidence name audit suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.aliases import (
    build_alias_lookup,
    get_fixture_teams,
    get_table_teams,
    filter_unmapped_names,
)
from matchform.operators.name_audit import division_suggestions
from matchform.schemas import CURRENT_SEASON
from matchform.sources.store import Store

ALIASES = "team_aliases"
NAMES_TO_REVIEW = "names_to_review"
MIN_SIMILARITY_SCORE = 90


def initialize_aliases(store: Store, aliases: DataFrame) -> None:
    """Seed the stored lookup from the manually maintained aliases, with one row per alias."""
    existing = build_alias_lookup(aliases).selectExpr(
        "*", "'existing' AS origin", "int(NULL) AS score"
    )
    store.replace(ALIASES, existing, ["alias_name"])


def upsert_aliases(
    store: Store,
    fixtures: DataFrame,
    matches: DataFrame,
    leagues: DataFrame,
    min_score: int = MIN_SIMILARITY_SCORE,
    season: str = CURRENT_SEASON,
) -> None:
    """Insert missing aliases into the stored lookup and save the still unmapped names for review.

    A league table team maps to itself. A fixture name maps to the most similar team in its division
    in ``season``, if the similarity is at least ``min_score``. Existing aliases are never
    overwritten, so the job is idempotent.
    """
    existing = store.read(ALIASES)
    identity_mappings = filter_unmapped_names(
        get_table_teams(matches), existing
    ).selectExpr(
        "team_name",
        "0 AS rule",
        "team_name AS team",
        "'table' AS origin",
        "int(NULL) AS score",
    )
    season_matches = matches.filter(F.col("season") == season)
    suggested = division_suggestions(
        fixtures, season_matches, existing, leagues, 1, min_score
    ).selectExpr(
        "team_name", "1 AS rule", "candidate AS team", "'suggested' AS origin", "score"
    )
    new_aliases = (
        identity_mappings.unionByName(suggested)
        .groupBy(F.col("team_name").alias("alias_name"))
        .agg(F.expr("min(struct(rule, -score, team, origin, score)) AS best"))
        .select("alias_name", "best.team", "best.origin", "best.score")
    )
    store.patch(ALIASES, new_aliases, ["alias_name"])
    store.replace(
        NAMES_TO_REVIEW,
        filter_unmapped_names(get_fixture_teams(fixtures), store.read(ALIASES)),
    )
