"""Test that iterative, model-fitting and search queries return no rows, without error, on empty input."""

import pytest

from matchform.plans import (
    board,
    fixtures,
    history,
    models,
    names,
    page_requests,
    results,
)
from tests.helpers import to_sorted_tuples, write_tables


@pytest.mark.parametrize(
    "query",
    [
        results.refresh_store,
        fixtures.reconcile_fixtures,
        board.fixture_board,
        names.alias_chains,
        names.club_name_groups,
        history.league_trends,
        history.approx_coverage_counts,
        models.elo_ratings,
        models.similar_teams,
        models.team_styles,
        models.rating_weights,
        models.fixture_goal_model,
        models.score_fixtures,
        names.aliases_from_schedule,
        page_requests.refreshed_pages,
        results.incremental_form_table,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_alias_audit_keeps_names_without_candidates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fixture_list=[{"fixture_id": 1, "home_team": "Alder"}]
    )
    assert to_sorted_tuples(names.alias_audit(spark, data_dir)) == [
        ("fixture", "Alder", None, None, 1)
    ]
