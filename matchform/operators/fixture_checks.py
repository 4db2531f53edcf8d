"""Data quality checks for listed fixtures and team names, and tip settlement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.numbers import truncate
from matchform.functions.outcomes import match_total
from matchform.functions.text import strip_names
from matchform.operators.aliases import resolve_fixtures
from matchform.operators.board import BOARD_MARKETS
from matchform.operators.fixtures import extract_fixtures
from matchform.operators.result_quality import (
    HAS_COMPLETE_KEY,
    get_latest_results,
    get_latest_updates,
)
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize
from matchform.schemas import FIXTURE_KEY


def find_fixture_clashes(fixtures: DataFrame) -> DataFrame:
    """Find teams listed in multiple distinct matches for the same league and date.

    ``fixtures`` must be resolved. A clash means a stale listing, or aliases that merge two teams.
    """
    matches = (
        fixtures.dropna(subset=["league", "match_date"])
        .groupBy("league", "match_date", "home_team", "away_team")
        .agg(F.min("fixture_id").alias("fixture_id"))
    )
    return (
        matches.selectExpr(
            "*", "explode(array_distinct(array(home_team, away_team))) AS team"
        )
        .groupBy("league", "match_date", "team")
        .agg(
            F.count("*").alias("matches"),
            F.min("fixture_id").alias("first_fixture_id"),
            F.max("fixture_id").alias("last_fixture_id"),
        )
        .filter("team IS NOT NULL AND matches > 1")
    )


def infer_aliases_from_schedule(
    pages: DataFrame, leagues: DataFrame, aliases: DataFrame, matches: DataFrame
) -> DataFrame:
    """Infer the team for each listed name from its opponents' results, regardless of spelling.

    Fixtures are joined to results on division, date, venue and resolved opponent. Each matching
    result counts once in support of its other team, however often the fixture was listed. The
    best-supported ``team`` confirms or contradicts the alias lookup, or supplies a missing mapping.
    """
    fixtures = strip_names(
        extract_fixtures(pages, leagues, "nearest").select(*FIXTURE_KEY)
    )
    with_listed_names = fixtures.selectExpr(
        "*", "home_team AS home_listed", "away_team AS away_listed"
    )
    team_fixtures = resolve_fixtures(with_listed_names, aliases, leagues).selectExpr(
        "div_code",
        "match_date",
        "stack(2, true, home_listed, if(home_resolved, home_team, NULL), away_team,"
        " false, away_listed, if(away_resolved, away_team, NULL), home_team)"
        " AS (at_home, listed_name, lookup_team, opponent)",
    )
    listings = materialize(
        team_fixtures.dropna(
            subset=["match_date", "listed_name", "opponent"]
        ).distinct()
    )
    date_range = listings.selectExpr("min(match_date)", "max(match_date)").first()
    results = get_latest_results(
        matches.filter(F.col("match_date").between(*date_range)), []
    ).selectExpr(
        "div_code",
        "match_date",
        "result_id",
        "stack(2, true, home_team, away_team, false, away_team, home_team)"
        " AS (at_home, team, opponent)",
    )
    alias_key = ["div_code", "listed_name", "lookup_team"]
    return (
        listings.join(results, ["div_code", "match_date", "at_home", "opponent"])
        .groupBy(*alias_key, "team")
        .agg(F.count_distinct("result_id").alias("support"))
        .groupBy(*alias_key)
        .agg(
            F.expr("min(struct(-support, team, support)) AS best"),
            F.sum("support").alias("total_support"),
        )
        .selectExpr(
            *("div_code", "listed_name", "best.team", "best.support", "total_support"),
            "lookup_team",
            "CASE lookup_team = best.team WHEN true THEN 'confirmed'"
            " WHEN false THEN 'contradicted' ELSE 'unmapped' END AS verdict",
        )
    )


def settle_tips(board: DataFrame, updates: DataFrame) -> DataFrame:
    """Settle each tip on the board against the latest update for its match.

    A tip is ``reached`` if the actual total is at least the tip, else ``missed``. It is ``void`` if
    the match was voided, and ``open`` while the actual total is unavailable.
    """
    match_key = ["div_code", "match_date", "home_team", "away_team"]
    latest_updates = get_latest_updates(
        strip_names(updates).filter(HAS_COMPLETE_KEY), key=match_key
    )
    tips = [
        F.struct(
            F.lit(name).alias("market"),
            truncate(f"predicted_{name}").alias("tip"),
            match_total(market).alias("actual"),
        )
        for name, market in BOARD_MARKETS.items()
    ]
    return (
        join_lookup(board, latest_updates, match_key, "left")
        .select("fixture_id", "voided", F.inline(F.array(*tips)))
        .filter("tip IS NOT NULL")
        .selectExpr(
            "fixture_id",
            "market",
            "tip",
            "if(voided, NULL, actual) AS actual",
            "CASE WHEN voided THEN 'void' WHEN actual >= tip THEN 'reached'"
            " WHEN actual < tip THEN 'missed' ELSE 'open' END AS outcome",
        )
    )
