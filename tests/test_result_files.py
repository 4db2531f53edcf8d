"""Test result file parsing and ingestion jobs against Python's built-in CSV reader."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from matchform.plans import results, streams
from matchform.plans.standings_sql import (
    last_n_games_sql,
    league_table_sql,
    team_results_sql,
)
from matchform.plans.steps import table_steps
from matchform.schemas import CORE_HEADERS, MATCH_COLUMNS
from matchform.sources import result_files
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    select_columns,
    to_records,
    to_sorted_tuples,
)

HEADERS = list(CORE_HEADERS)
VALUES = "X1,10/08/2024,15:00,Elm’s,Cédar,2,0,H,1,0,H,14,7,6,2,10,12,6,4,1,2,0,1".split(
    ","
)


def build_csv_text(referee: bool) -> str:
    rows = [(HEADERS, "Referee"), (VALUES, "R Ash")]
    return "\r\n".join(
        ",".join(row[:11] + [extra] * referee + row[11:]) for row, extra in rows
    )


def followed_matches(data, season: str) -> list[dict]:
    followed_keys = {(season, league["div_code"]) for league in data.rows("leagues")}
    files = brute_force.get_latest_files(data.rows("result_files"))
    return brute_force.file_matches(
        [f for f in files if (f["season"], f["file_div"]) in followed_keys]
    )


def last_file_games_sql(num_games: int) -> str:
    return last_n_games_sql(
        team_results_sql("parsed", "file_id, line_no"), num_games, "file_id, line_no"
    )


@pytest.mark.parametrize(
    "query, visible",
    [(results.load_result_files, None), (results.positional_result_columns, 23)],
)
def test_every_line_is_parsed(spark, data, query, visible):
    expected = brute_force.file_matches(data.rows("result_files"), visible)
    assert_same_rows(query(spark, data.path), expected)


def test_oversized_files_are_split_across_partitions_without_changing_rows(
    spark, data, monkeypatch
):
    files = data.rows("result_files")
    sizes = sorted(len(file["csv_bytes"] or b"") for file in files)
    monkeypatch.setattr(result_files, "MAX_WHOLE_FILE_BYTES", sizes[len(sizes) // 2])
    monkeypatch.setattr(result_files, "LINES_PER_CHUNK", 10)
    parsed_df = results.load_result_files(spark, data.path)
    rows = to_records(parsed_df.selectExpr("*", "spark_partition_id() AS task"))
    file_partitions = {(row["file_id"], row.pop("task")) for row in rows}
    assert len(file_partitions) > len(files)
    assert_same_rows(rows, brute_force.file_matches(files))


def test_manifest(spark, data):
    files, expected = data.rows("result_files"), []
    for file in files:
        content = file["csv_bytes"] or b""
        header, *lines = brute_force.parse_csv_lines(content)
        expected.append(
            {
                **select_columns([file], "file_id", "season", "file_div")[0],
                "byte_count": len(content),
                "encoding": (
                    "utf-8" if content[:3] == b"\xef\xbb\xbf" else "windows-1252"
                ),
                "column_count": len(header),
                "has_referee": "Referee" in header,
                "missing_columns": ",".join(
                    name for name in HEADERS if name not in header
                ),
                "data_lines": sum(map(bool, lines)),
                "is_newest": file in brute_force.get_latest_files(files),
            }
        )
    assert_same_rows(results.result_file_manifest(spark, data.path), expected)


def test_detects_changes_between_downloads(spark, data):
    key_columns = ("match_date", "home_team", "away_team")

    def index_matches_by_key(file: dict) -> dict:
        matches_by_key = {}
        for match in select_columns(brute_force.file_matches([file]), *MATCH_COLUMNS):
            match_date, *teams = (match.pop(column) for column in key_columns)
            matches_by_key[
                match_date, *(brute_force.strip(team or "") for team in teams)
            ] = match
        return {key: match for key, match in matches_by_key.items() if all(key)}

    expected = []
    for downloads in brute_force.download_histories(data.rows("result_files")):
        for previous_file, current_file in pairwise(downloads):
            old = index_matches_by_key(previous_file)
            new = index_matches_by_key(current_file)
            file_ids = {
                "file_id": current_file["file_id"],
                "previous_file_id": previous_file["file_id"],
            }
            for key in old | new:
                kind = (
                    "added"
                    if key not in old
                    else "corrected" if key in new else "removed"
                )
                if old.get(key) != new.get(key):
                    expected.append(
                        {**file_ids, **dict(zip(key_columns, key)), "change_kind": kind}
                    )
    assert_same_rows(results.result_file_changes(spark, data.path), expected)


def test_refresh_builds_both_league_tables(spark, data):
    union_query = " UNION ALL ".join(
        league_table_sql(last_file_games_sql(num_games)) for num_games in (6, 50)
    )
    expected = data.sql(union_query, parsed=followed_matches(data, "2425"))
    assert_same_rows(results.refresh_store(spark, data.path), expected)


def test_refresh_reports_row_counts(spark, data):
    page_rows = brute_force.parse_fixture_pages(
        data.rows("fixture_pages"), data.rows("leagues")
    )
    group_keys = [("fixtures", row["league"]) for row in page_rows if not row["reason"]]
    for kind, num_games in (("form", 6), ("season", 50)):
        rows = data.sql(
            last_file_games_sql(num_games), parsed=followed_matches(data, "2425")
        )
        group_keys += [(f"{kind}_results", row["div_code"]) for row in rows]
        group_keys += [
            (f"{kind}_table", row["div_code"]) for row in rows if row["game_no"] == 1
        ]
    expected = sorted((*key, count) for key, count in Counter(group_keys).items())
    assert to_sorted_tuples(table_steps.refresh(spark, data.path)) == expected


def test_refresh_earlier_season(spark, data):
    query = f"""
        WITH games AS MATERIALIZED ({last_file_games_sql(8)})
        SELECT games.* EXCLUDE (game_no), pos, rating
        FROM games JOIN ({league_table_sql("FROM games")}) USING (div_code, team)"""
    expected = data.sql(query, parsed=followed_matches(data, "2324"))
    assert_same_rows(results.refresh_earlier_season(spark, data.path), expected)


def test_reload_overwrites_only_divisions_present_in_files(spark, data):
    parsed_rows = brute_force.file_matches(
        brute_force.get_latest_files(data.rows("result_files"))
    )
    valid_rows = [row for row in parsed_rows if row["div_code"] == row["file_div"]]
    rows_by_division = brute_force.group_rows(valid_rows, "season", "div_code")
    expected = [
        {**row, "origin": "file", "source_id": row["file_id"]} for row in valid_rows
    ] + [
        {**row, "origin": "table", "source_id": row["result_id"], "line_no": 0}
        for row in data.rows("match_results")
        if row["div_code"] is not None
        and (row["season"], row["div_code"]) not in rows_by_division
    ]
    expected = select_columns(
        expected, "origin", "source_id", "line_no", "season", *MATCH_COLUMNS
    )
    assert_same_rows(results.reload_changed_divisions(spark, data.path), expected)


def test_stream_keeps_latest_files(spark, data):
    expected = brute_force.file_matches(
        brute_force.get_latest_files(data.rows("result_files"))
    )
    assert_same_rows(streams.stream_result_files(spark, data.path), expected)


def test_reads_directory_tree_with_mixed_schemas_and_encodings(spark, tmp_path):
    files = {
        "2425/A.csv": build_csv_text(referee=False).encode("cp1252"),
        "2425/B b.csv": build_csv_text(referee=True).encode("utf-8-sig"),
        "2425/EMPTY.csv": b"",
        "2425/HEADER.csv": ",".join(HEADERS).encode(),
        "2425/UNWANTED.csv": build_csv_text(referee=False).encode("cp1252"),
        "2324/A.csv": build_csv_text(referee=True).encode("cp1252"),
    }
    for relative_path, content in files.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)
    root = str(tmp_path)
    columns = ("season", "file_div", "home_team", "away_team", "hsh", "ar")

    matches_df = result_files.read_results(
        spark, root, "2425", ["A", "B b", "EMPTY", "HEADER", "NO"]
    )
    assert to_sorted_tuples(matches_df, *columns) == [
        ("2425", x, "Elm’s", "Cédar", 14, 1) for x in ("A", "B b")
    ]
    league_matches_df = result_files.read_leagues(
        spark, root, create_df(spark, "leagues", [("A", "Oak League")])
    )
    assert to_sorted_tuples(league_matches_df, "season", "file_div") == [
        ("2324", "A"),
        ("2425", "A"),
    ]
    assert result_files.read_results(spark, root).count() == 4


def test_parser_tolerates_undecodable_bytes_and_unbalanced_quotes(spark):
    # Synthetic test files, deliberately malformed.
    contents = [
        b"Div\n\x81\x8d",
        b"\xef\xbb\xbfDiv\n\xff\xfe",
        b'Div,Date\n"X1,1/1/25',
        b'"Div\nX',
    ]
    files = [{"file_id": i, "csv_bytes": content} for i, content in enumerate(contents)]
    matches_df = result_files.parse_result_files(
        create_df(spark, "result_files", files)
    )
    assert len(matches_df.collect()) == len(contents)


def test_parses_core_columns_from_externally_loaded_dataframe(spark):
    header, values = (
        line.split(",") for line in build_csv_text(referee=True).splitlines()
    )
    raw_df = spark.createDataFrame([values], ["ï»¿Div", *header[1:]])
    columns = ("div_code", "match_date", "hr", "ar")
    assert to_sorted_tuples(result_files.parse_core_columns(raw_df), *columns) == [
        ("X1", date(2024, 8, 10), 0, 1)
    ]
    assert to_sorted_tuples(
        result_files.parse_core_columns(raw_df, positional=True), "hr", "ar"
    ) == [(0, None)]


def test_union_fills_missing_columns_with_nulls(spark, data):
    columns = ("result_id", "file_id", "line_no", "home_team", "referee", "ar")
    rows = data.rows("match_results") + brute_force.file_matches(
        data.rows("result_files")
    )
    expected = [{column: row.get(column) for column in columns} for row in rows]
    assert_same_rows(
        table_steps.union_leagues(spark, data.path).select(*columns), expected
    )
