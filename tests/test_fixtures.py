"""Test fixture extraction from saved pages against a reference built on Python's HTML parser."""

from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from matchform.functions.dates import DATE_RULES, header_date
from matchform.operators.fixtures import FIXTURE_COLUMNS, extract_fixtures
from matchform.plans import fixtures, names, streams
from matchform.plans.results_sql import LATEST_RESULTS
from matchform.plans.steps import page_steps
from matchform.schemas import FIXTURE_KEY
from matchform.sources.pages import parse_html_table_rows
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    select_columns,
    to_sorted_tuples,
    write_tables,
)
from tests.worked_examples import FIXTURE_PAGE_HTML


@pytest.fixture(scope="module")
def walked(data) -> list[dict]:
    return brute_force.parse_fixture_pages(
        data.rows("fixture_pages"), data.rows("leagues")
    )


@pytest.fixture(scope="module")
def sightings(walked) -> list[list[dict]]:
    """Return each dated fixture's last row on every page that lists it, oldest page first."""
    dated_rows = [row for row in walked if not row["reason"] and row["match_date"]]
    dated_rows.sort(key=lambda row: (row["fetched_at"], row["page_id"], row["row_no"]))
    return [
        list({row["page_id"]: row for row in rows}.values())
        for rows in brute_force.group_rows(dated_rows, *FIXTURE_KEY).values()
    ]


def test_extracts_fixtures_from_example_page(spark):
    pages_df = create_df(
        spark, "fixture_pages", [(1, "saved", datetime(2025, 3, 14), FIXTURE_PAGE_HTML)]
    )
    fixtures_df = extract_fixtures(
        pages_df, create_df(spark, "leagues", [("X1", "Oak League")])
    )
    assert to_sorted_tuples(fixtures_df, *FIXTURE_COLUMNS) == [
        (1, 4, "Oak League", date(2025, 3, 15), "15:00", "Alder", "Birch & Co"),
        (1, 9, "Oak League", date(2025, 3, 18), "19:45", "Cedar", "Dune"),
    ]


def test_header_date_parsing_rules(spark):
    cases = {
        ("Sat 18/10", date(2025, 10, 15)): ("2024-10-18", "2024-10-18", "2025-10-18"),
        ("Fri 3/1", date(2024, 12, 30)): ("2024-01-03", None, "2025-01-03"),
        ("Thu 29/02", date(2025, 2, 20)): (None, None, "2024-02-29"),
        ("Mon 01/01", date(2024, 7, 2)): ("2024-01-01", "2024-01-01", "2025-01-01"),
        ("Sun 30/02", date(2025, 2, 20)): (None, None, None),
    }
    date_cols = [
        header_date(F.col("h"), F.col("as_of"), rule).cast("string")
        for rule in DATE_RULES
    ]
    rows = (
        create_df(spark, "h string, as_of date", cases)
        .select("*", *date_cols)
        .collect()
    )
    assert {row[:2]: row[2:] for row in rows} == cases


def test_parser_tolerates_malformed_html(spark):
    # Synthetic pages with deliberately malformed HTML.
    pages = [
        "<tbody><tr><td>A<td>B<tr><td>C</table><tr><td>outside",
        "<tbody><tr><td>A</td><td title='" + "never closed " * 50_000,
        "<tbody><tr><td>A<!-- " + "<tr><td>" * 50_000,
        "<a " * 50_000,
    ]
    rows_df = parse_html_table_rows(
        create_df(spark, "page_id bigint, html string", enumerate(pages))
    )
    assert to_sorted_tuples(rows_df, "page_id", "cells") == [
        (0, ["A", "B"]),
        (0, ["C"]),
        (1, ["A"]),
        (2, ["A"]),
    ]


def test_table_rows_match_reference(spark, data, walked):
    expected = select_columns(
        walked, "page_id", "row_no", "has_th", "row_text", "cells"
    )
    assert_same_rows(fixtures.page_table_rows(spark, data.path), expected)


def test_extracted_fixtures_match_reference(spark, data, walked):
    expected = select_columns(
        (row for row in walked if not row["reason"]), *FIXTURE_COLUMNS
    )
    assert_same_rows(fixtures.extract_fixtures(spark, data.path), expected)


def test_rejected_rows_match_reference(spark, data, walked):
    rejected = (row for row in walked if row["reason"] and not row["has_th"])
    expected = select_columns(
        rejected, "page_id", "row_no", "reason", "league", "row_text"
    )
    assert_same_rows(fixtures.rejected_fixture_rows(spark, data.path), expected)


def test_header_dates_match_reference(spark, data, walked):
    date_cols = ("match_date", "fixed_width_date", "nearest_date")
    expected = select_columns(
        (row for row in walked if row["is_date"]),
        "page_id",
        "row_no",
        "header",
        *date_cols,
    )
    assert_same_rows(fixtures.fixture_header_dates(spark, data.path), expected)


@pytest.mark.parametrize(
    "step, kept",
    [
        (page_steps.html_table_rows, lambda row: True),
        (page_steps.fill_headers, lambda row: True),
        (
            page_steps.valid_fixture_rows,
            lambda row: "league" in (row["reason"] or "league"),
        ),
        (page_steps.split_matchup, lambda row: "league" in (row["reason"] or "league")),
        (page_steps.filter_leagues, lambda row: not row["reason"]),
    ],
)
def test_row_parsing_steps(spark, data, walked, step, kept):
    actual_df = step(spark, data.path).drop("url")
    expected = (
        {**row, "date_header": row["header"] or None} for row in walked if kept(row)
    )
    assert_same_rows(actual_df, select_columns(expected, *actual_df.columns))


def test_date_parsing_steps(spark, data, walked):
    dates_df = page_steps.fixture_date(spark, data.path)
    columns = ("page_id", "row_no", "match_date")
    assert_same_rows(
        dates_df.select(*columns),
        select_columns((row for row in walked if row["is_date"]), *columns),
    )
    assert ("Sun 30/02", 30, 2, 2025) in to_sorted_tuples(
        dates_df, "date_header", "day", "month", "year"
    )
    stripped = dict(
        to_sorted_tuples(
            page_steps.strip_weekday(spark, data.path), "date_header", "without_weekday"
        )
    )
    assert (stripped["Thurs 09/01"], stripped["Sat\xa005.01"], stripped["Today"]) == (
        "09/01",
        "05.01",
        "Today",
    )


def test_detects_kick_off_changes(spark, data, sightings):
    expected = []
    for rows in sightings:
        for previous, current in pairwise(rows):
            old, new = (
                brute_force.strip(row["kick_off"]) for row in (previous, current)
            )
            if old != new:
                expected.append({**current, "old_kick_off": old, "new_kick_off": new})
    expected = select_columns(
        expected, *FIXTURE_KEY, "page_id", "fetched_at", "old_kick_off", "new_kick_off"
    )
    assert_same_rows(fixtures.fixture_changes(spark, data.path), expected)


def test_page_stream_tracks_latest_state_per_fixture(spark, data, sightings):
    expected = [
        {
            **select_columns(rows, *FIXTURE_KEY, "kick_off")[-1],
            "first_seen": rows[0]["fetched_at"],
            "last_seen": rows[-1]["fetched_at"],
            "sightings": len(rows),
        }
        for rows in sightings
    ]
    assert_same_rows(streams.stream_fixture_pages(spark, data.path), expected)


def test_reconciles_fixtures_with_results(spark, data, walked):
    def resolve_alias_sql(team_col: str) -> str:
        name = f"nullif({team_col}, '')"
        return f"coalesce((SELECT min(team) FROM team_aliases WHERE alias_name = {name}), {name})"

    statement = f"""
        WITH due AS (
            SELECT DISTINCT div_code, nearest_date AS due_date,
                {resolve_alias_sql("home_team")} AS home_team, {resolve_alias_sql("away_team")} AS away_team
            FROM announced JOIN leagues USING (league) SEMI JOIN match_results USING (div_code))
        SELECT due.*, result_id, (match_date - due_date)::INT AS days_late,
            CASE WHEN days_late = 0 THEN 'played' WHEN days_late > 0 THEN 'postponed'
                ELSE 'missing' END AS outcome
        FROM due LEFT JOIN ({LATEST_RESULTS}) m
            ON (m.div_code, m.home_team, m.away_team) = (due.div_code, due.home_team, due.away_team)
            AND match_date BETWEEN due_date AND due_date + 45
        WHERE due_date IS NOT NULL AND due.home_team || due.away_team IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY due ORDER BY match_date, result_id) = 1"""
    expected = data.sql(
        statement, announced=[row for row in walked if not row["reason"]]
    )
    assert {row["outcome"] for row in expected} == {"played", "postponed", "missing"}
    assert_same_rows(fixtures.reconcile_fixtures(spark, data.path), expected)


def test_infers_aliases_from_schedule(spark, tmp_path):
    def build_page(day: int, *matches: str) -> str:
        rows = "".join(f"<tr><td>{match}</td><td>15:00</td></tr>" for match in matches)
        return (
            f"<tbody><tr><th>Sat {day}/12</th></tr><tr><th> Oak</th></tr>{rows}</tbody>"
        )

    pages = [build_page(14, "Reds v Birch FC", "Blues v Dune")] * 2
    pages += [
        build_page(21, "Dune v Reds", "Blues v Birch FC"),
        build_page(28, "Reds v Dune", "Elm v Fir"),
    ]
    results = [(14, "Alder", "Birch"), (14, "Alder", " Birch"), (14, "Cedar", "Dune")]
    results += [
        (21, "Dune", "Alder"),
        (21, "Ash", "Birch"),
        (28, "Yew", "Dune"),
        (29, "Oak", "Fir"),
    ]
    data_dir = write_tables(
        tmp_path,
        fixture_pages=[
            (n, "", datetime(2024, 12, 9), html) for n, html in enumerate(pages)
        ],
        match_results=[
            (n, "2425", "X1", date(2024, 12, day), None, home, away)
            for n, (day, home, away) in enumerate(results)
        ],
        team_aliases=[("Birch FC", "Birch"), ("Blues", "Cedar"), ("Dune", "Dune")],
        leagues=[("X1", "Oak")],
    )
    assert to_sorted_tuples(names.aliases_from_schedule(spark, data_dir)) == [
        ("X1", "Blues", "Ash", 1, 2, "Cedar", "contradicted"),
        ("X1", "Dune", "Dune", 1, 1, "Dune", "confirmed"),
        ("X1", "Reds", "Alder", 2, 3, None, "unmapped"),
    ]
