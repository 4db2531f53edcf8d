"""Test that full page responses match the reports they are built from."""

import json

import pytest

from matchform.operators.page_requests import assemble_page
from matchform.operators.previews import COMPARISON_STATS
from matchform.plans import board_sql, page_requests, page_requests_sql, standings_sql
from matchform.scaling.lineage import materialize
from tests.brute_force import group_rows
from tests.helpers import select_columns, to_records


@pytest.fixture(scope="module")
def responses(spark, data):
    return materialize(page_requests.home_page_responses(spark, data.path))


@pytest.fixture(scope="module")
def pages(responses) -> dict[int, dict[str, list[dict]]]:
    """Return page content by request ID and part, with shared section references resolved."""
    rows = sorted(to_records(responses), key=lambda row: row["line_no"])
    sections = {
        key: [json.loads(row["content"]) for row in section_rows]
        for key, section_rows in group_rows(rows, "section", "section_key").items()
    }
    return {
        row["request_id"]: {
            ref["part"]: sections.get((ref["section"], ref["section_key"]), [])
            for ref in row["parts"]
        }
        for row in rows
        if row["section"] == "page"
    }


def test_every_response_includes_both_menus(data, pages):
    assert sorted(pages) == sorted(
        row["request_id"] for row in data.rows("page_requests")
    )
    menus = data.sql(f"FROM ({board_sql.FIXTURE_MENUS}) ORDER BY choice NULLS FIRST")
    for (menu,), choices in group_rows(menus, "menu").items():
        for page in pages.values():
            assert page[f"{menu}_menu"] == select_columns(choices, "choice", "fixtures")


def test_boards_are_complete_filtered_and_sorted(data, pages):
    expected_rows = data.sql(
        f"""
        FROM ({page_requests_sql.REQUESTED_BOARD_ROWS})
        JOIN ({board_sql.BOARD_ORDERINGS}) USING (fixture_id) ORDER BY place, by_match_date"""
    )
    assert any(
        row["sort_used"] is None for row in expected_rows
    ), "an unknown order is the default"
    boards = group_rows(expected_rows, "request_id")
    report_by_fixture = {
        row["fixture_id"]: row for row in data.sql(board_sql.BOARD_REPORT)
    }
    for request_id, page in pages.items():
        rows = page["board"]
        assert select_columns(rows, "fixture_id") == select_columns(
            boards[request_id,], "fixture_id"
        )
        assert all(
            report_by_fixture[row["fixture_id"]].items() <= row.items() for row in rows
        )


def test_standings_results_and_comparison_match_reports(data, pages):
    def query_current_season(query: str, order_by: str, *keys: str) -> dict:
        return group_rows(
            data.sql(f"FROM ({query}) WHERE season = '2425' ORDER BY {order_by}"), *keys
        )

    tables = query_current_season(
        standings_sql.STANDINGS_REPORT, "pos", "table_kind", "league"
    )
    recent_results = query_current_season(board_sql.RECENT_RESULTS, "recent_no", "team")
    form = query_current_season(standings_sql.FORM_TABLE, "div_code", "team")
    for request in data.rows("page_requests"):
        page = pages[request["request_id"]]
        assert ("comparison" in page) == bool(
            request["home_team"] and request["away_team"]
        )
        for kind in ("form", "season"):
            columns = ("team", "pts", "rating", "leader_games")
            expected = tables[kind, request["league"] or ""]
            assert select_columns(
                page.get(f"{kind}_standings", []), *columns
            ) == select_columns(expected, *columns)
        for side in ("home", "away"):
            team = request[f"{side}_team"]
            columns = ("home_team", "letter", "total_corners")
            assert select_columns(
                page.get(f"{side}_results", []), *columns
            ) == select_columns(
                recent_results[team,], *columns
            )
            actual_stats = select_columns(
                page.get(f"{side}_statistics", []), "div_code", *COMPARISON_STATS
            )
            assert actual_stats == select_columns(
                form[team,], "div_code", *COMPARISON_STATS
            )
            if "comparison" in page:
                [comparison], [team_stats, *_] = page["comparison"], form[team,] or [{}]
                assert [comparison[f"{side}_{stat}"] for stat in COMPARISON_STATS] == [
                    team_stats.get(stat) for stat in COMPARISON_STATS
                ]


def test_assemble_page_marks_both_requested_teams(data, responses, pages):
    marked_by_request = group_rows(
        data.sql(page_requests_sql.REQUESTED_STANDINGS), "request_id"
    )
    [request_id] = max(marked_by_request, key=lambda key: len(marked_by_request[key]))
    page = pages[request_id]
    rows = assemble_page(responses, request_id).collect()
    assert [(row.part, json.loads(row.content)) for row in rows] == [
        (part, content) for part, contents in page.items() for content in contents
    ]
    marked = {(row.part, json.loads(row.content)["team"]) for row in rows if row.marked}
    assert len(marked) == 4
    assert marked == {
        (f"{row['table_kind']}_standings", row["team"])
        for row in marked_by_request[request_id,]
    }
