"""Test name similarity and fuzzy matching against brute-force pairwise scoring."""

import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import strategies as st
from matchform.plans import names, names_sql
from matchform.plans.standings_sql import TEAM_RESULTS
from matchform.plans.steps import name_steps
from tests.brute_force import rank_candidates, similarity
from tests.helpers import assert_same_rows, to_sorted_tuples

TOKEN_TEXTS = st.sets(
    st.text("abλ", min_size=1, max_size=12), min_size=1, max_size=12
).map(lambda tokens: " ".join(sorted(tokens)))


def expected_audit(data) -> list[dict]:
    teams = [
        row["team"] for row in data.sql(f"SELECT DISTINCT team FROM ({TEAM_RESULTS})")
    ]
    rows = data.sql(names_sql.UNMAPPED_TEAMS)
    for row in rows:
        row["best_match"], row["score"] = rank_candidates(row["team_name"], teams)[0]
    return sorted(
        rows, key=lambda row: (-row["score"], row["team_name"], row["origin"])
    )


@pytest.fixture(scope="module")
def suggestions(data) -> list[dict]:
    unmapped_rows = data.sql(f"""
        SELECT div_code, team_name, list(DISTINCT team) AS teams
        FROM ({names_sql.FIXTURE_TEAMS}) ANTI JOIN team_aliases ON alias_name = team_name
        JOIN leagues USING (league) JOIN ({TEAM_RESULTS}) USING (div_code)
        WHERE season = '2425' GROUP BY ALL""")
    return [
        dict(
            div_code=division,
            team_name=name,
            suggestion_no=rank,
            candidate=candidate,
            score=score,
        )
        for division, name, teams in map(dict.values, unmapped_rows)
        for rank, (candidate, score) in enumerate(rank_candidates(name, teams)[:3], 1)
    ]


def test_alias_scores_match_reference(spark, data):
    pairs = data.sql(
        "SELECT DISTINCT * FROM team_aliases WHERE alias_name || team IS NOT NULL"
    )
    expected = [{**pair, "score": similarity(*pair.values())} for pair in pairs]
    assert_same_rows(names.name_similarity(spark, data.path), expected)


@pytest.mark.parametrize("query", [names.alias_audit, name_steps.rank_suggestions])
def test_alias_audit_matches_reference(spark, data, query):
    expected = [
        {**row, "suggestion_no": i} for i, row in enumerate(expected_audit(data), 1)
    ]
    assert_same_rows(query(spark, data.path), expected)


def test_fuzzy_best_match_step(spark, data):
    fixture_rows = (row for row in expected_audit(data) if row["origin"] == "fixture")
    expected = sorted(
        (row["team_name"], row["best_match"], row["score"]) for row in fixture_rows
    )
    assert to_sorted_tuples(name_steps.fuzzy_best_match(spark, data.path)) == expected


def test_approximate_audit_has_exact_scores_and_high_recall(spark, larger_data):
    best_scores = {
        (row["origin"], row["team_name"]): row["score"]
        for row in expected_audit(larger_data)
    }
    actual = names.approx_alias_audit(spark, larger_data.path).collect()
    assert sorted(row[:2] for row in actual) == sorted(best_scores)
    for origin, name, match, score in actual:
        assert score == (match and similarity(name, match))
        assert score == 100 or origin == "fixture"
    within_tolerance = [
        (row.score or 0) >= best_scores[row[:2]] - 3
        for row in actual
        if best_scores[row[:2]] >= 80
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_suggestions_are_limited_to_same_division(spark, data, suggestions):
    assert_same_rows(names.league_name_suggestions(spark, data.path), suggestions)


@pytest.mark.parametrize("min_score", [90, 60])
def test_upsert_adds_only_suggestions_meeting_min_score(
    spark, data, suggestions, min_score
):
    lookup = {}
    for row in data.sql(
        "SELECT alias_name, min(team) AS team FROM team_aliases GROUP BY ALL"
    ):
        lookup[row["alias_name"]] = (row["team"], "existing", None)
    for row in data.sql(f"FROM ({names_sql.UNMAPPED_TEAMS}) WHERE origin = 'table'"):
        lookup[row["team_name"]] = (row["team_name"], "table", None)
    for row in sorted(suggestions, key=lambda row: (-row["score"], row["candidate"])):
        if row["score"] >= min_score:
            lookup.setdefault(
                row["team_name"], (row["candidate"], "suggested", row["score"])
            )
    expected = sorted(
        (name, *entry) for name, entry in lookup.items() if name is not None
    )
    assert (
        to_sorted_tuples(names.upsert_aliases(spark, data.path, min_score)) == expected
    )
