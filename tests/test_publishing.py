"""Test a refreshed store's board and pages against the same data loaded as source tables."""

import json

import pytest

from matchform.jobs import publishing
from matchform.operators.board import BOARD_COLUMNS
from matchform.operators.page_requests import assemble_page
from matchform.plans import board, board_sql, names_sql, page_requests, standings_sql
from matchform.sources.store import Store
from tests import brute_force
from tests.helpers import Dataset, assert_same_rows, to_records, write_tables
from tests.test_result_files import followed_matches

ROWS_PER_PAGE = 100_000


@pytest.fixture(scope="module")
def loaded(data, tmp_path_factory) -> Dataset:
    """Write the parsed files and pages as source tables, with requests for every board variant."""
    matches = sorted(
        followed_matches(data, "2425"), key=lambda x: (x["file_id"], x["line_no"])
    )
    page_rows = brute_force.parse_fixture_pages(
        data.rows("fixture_pages"), data.rows("leagues")
    )
    fixtures = [
        {**row, "fixture_id": row["page_id"] * ROWS_PER_PAGE + row["row_no"]}
        for row in page_rows
        if not row["reason"]
    ]
    league_names = {row["div_code"]: row["league"] for row in data.rows("leagues")}
    sort_options = [
        "Rank_Diff",
        "BOARD_NO",
        "fixture_id",
        "\N{KELVIN SIGN}ick_off",
        "",
        *BOARD_COLUMNS,
    ]
    requests = [
        {
            **match,
            "league": league_names.get(match["div_code"]),
            "request_id": -index,
            "sort_by": sort_by,
        }
        for index, (match, sort_by) in enumerate(zip(matches[::7], sort_options), 1000)
    ]
    dataset_dir = tmp_path_factory.mktemp("loaded")
    write_tables(
        dataset_dir,
        match_results=[
            {**match, "result_id": index} for index, match in enumerate(matches)
        ],
        fixture_list=fixtures,
        page_requests=requests + data.rows("page_requests"),
        **{name: data.rows(name) for name in ("leagues", "team_aliases")},
    )
    return Dataset(dataset_dir)


@pytest.fixture(scope="module")
def store(spark, data, tmp_path_factory) -> Store:
    root = str(tmp_path_factory.mktemp("store"))
    board.refreshed_board(spark, data.path, root)
    return Store(spark, root)


def drop_page_position(df):
    df = df.selectExpr("*", f"page_id * {ROWS_PER_PAGE} + row_no AS fixture_id")
    return df.drop("page_id", "row_no")


def expected_board(rows: list[dict], request: dict) -> tuple[str, list[dict]]:
    sort_by = request["sort_by"] or ""
    if sort_by not in ("Match_Date", "Rank_Diff"):
        sort_by = sort_by.encode().lower().decode()
        sort_by = sort_by if sort_by in ("board_no", *BOARD_COLUMNS) else "Match_Date"

    def sort_key(row: dict) -> tuple:
        if sort_by == "Rank_Diff":
            return row["rank_diff"] is None, -(row["rank_diff"] or 0), row["fixture_id"]
        value = row["board_no" if sort_by == "Match_Date" else sort_by]
        return value is not None, value, row["fixture_id"]

    filtered_rows = [
        row
        for row in rows
        if request["filter_league"] in (None, "All", row["league"])
        and request["filter_date"]
        in (None, "All", row["match_date"] and str(row["match_date"]))
    ]
    return sort_by, sorted(filtered_rows, key=sort_key)


def test_board_with_previews_and_scorelines(loaded, store):
    expected = loaded.sql(f"""
        FROM ({board_sql.FIXTURE_BOARD})
        JOIN (SELECT * EXCLUDE (home_team, away_team) FROM ({board_sql.MATCH_PREVIEWS}))
            USING (fixture_id)
        JOIN (SELECT fixture_id, div_code FROM ({names_sql.RESOLVED_FIXTURES}))
            USING (fixture_id)""")
    assert any(row["rank_diff"] for row in expected)
    assert_same_rows(drop_page_position(store.read(publishing.BOARD)), expected)
    scorelines_df = drop_page_position(store.read(publishing.BOARD_SCORELINES))
    assert_same_rows(scorelines_df, loaded.sql(board_sql.PREVIEW_SCORELINES))


def test_pages_are_served_from_store_without_refresh(spark, loaded, store):
    assert loaded.rows("result_files") == loaded.rows("fixture_pages") == []
    actual = to_records(
        page_requests.refreshed_pages(spark, loaded.path, store.root, refresh=False)
    )

    board_rows = loaded.sql(board_sql.FIXTURE_BOARD)
    standings = loaded.sql(f"FROM ({standings_sql.STANDINGS_REPORT}) ORDER BY pos")
    tables = brute_force.group_rows(standings, "table_kind", "league")
    expected, boards = [], {}
    for page in loaded.sql(board_sql.previews_sql("FROM page_requests")):
        page["sort_used"], requested_rows = expected_board(board_rows, page)
        board_numbers = [row["board_no"] for row in requested_rows] or [None]
        page |= dict(
            fixtures=len(requested_rows),
            first_board_no=board_numbers[0],
            last_board_no=board_numbers[-1],
        )
        teams = (page["home_team"], page["away_team"])
        for kind in ("form", "season"):
            table = tables[kind, page["league"] or ""]
            page[f"{kind}_teams"] = len(table)
            page[f"{kind}_marked"] = [
                row["pos"] for row in table if row["team"] in teams
            ]
        expected.append({column: page[column] for column in actual[0]})
        boards[page["request_id"]] = [
            divmod(row["fixture_id"], ROWS_PER_PAGE) for row in requested_rows
        ]
    assert len({page["sort_used"] for page in expected}) == len(BOARD_COLUMNS) + 3
    assert_same_rows(actual, expected)

    sample_page = max(
        expected, key=lambda page: (len(page["form_marked"]), page["sort_used"])
    )
    page_rows = assemble_page(
        store.read(publishing.PAGE_RESPONSES), sample_page["request_id"]
    ).collect()
    fixture_ids = [
        json.loads(row.content)["fixture_id"]
        for row in page_rows
        if row.part == "board"
    ]
    assert [tuple(fixture_id.values()) for fixture_id in fixture_ids] == boards[
        sample_page["request_id"]
    ]
    marked = [row.line_no for row in page_rows if row.marked]
    assert (
        len(marked) == 4
        and marked == sample_page["season_marked"] + sample_page["form_marked"]
    )
