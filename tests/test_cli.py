"""End-to-end tests for the CLI."""

import os
from datetime import date, datetime

import pytest

from matchform.cli import main
from matchform.plans import results_sql, standings_sql, streams_sql
from matchform.sources.store import Store
from tests.helpers import assert_same_rows, to_sorted_tuples
from tests.worked_examples import LEAGUE_CSV, FIXTURE_PAGE_HTML


def test_list_includes_queries_and_excludes_helpers(capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"form_table", "fixture_board", "fill_headers"} <= set(query_names)
    assert not {"unordered_board", "listed_pairs", "read_source"} & set(query_names)


def test_query_applies_and_validates_parameters(spark, data, tmp_path):
    out = str(tmp_path / "out")
    main(
        [
            "query",
            "form_results",
            "--data",
            data.path,
            "--set",
            "games",
            "3",
            "--out",
            out,
        ]
    )
    expected = data.sql(standings_sql.last_n_games_sql(standings_sql.TEAM_RESULTS, 3))
    assert_same_rows(spark.read.parquet(out), expected)
    with pytest.raises(SystemExit, match="no parameter"):
        main(["query", "form_results", "--data", data.path, "--set", "spark", "3"])


def test_queries_accept_multiple_teams(spark, data, tmp_path):
    def run_query(name: str):
        team_args = ["--set", "teams", "Alder", "--set", "teams", "Birch & Co"]
        main(
            [
                "query",
                name,
                "--data",
                data.path,
                *team_args,
                "--out",
                str(tmp_path / name),
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    for df in (run_query("team_stats"), run_query("form_standings").filter("marked")):
        assert set(to_sorted_tuples(df, "team")) == {("Alder",), ("Birch & Co",)}


def test_sql_reads_store_refreshed_from_csv_tree(spark, data, tmp_path):
    csv_root = tmp_path / "tree"
    store_path = str(tmp_path / "store")
    out = str(tmp_path / "out")
    (csv_root / "2425").mkdir(parents=True)
    (csv_root / "2425" / "X1.csv").write_bytes(LEAGUE_CSV)
    window_args = ["--form-games", "2", "--season-games", "0"]
    main(
        [
            "refresh",
            "--data",
            data.path,
            "--store",
            store_path,
            "--csv-tree",
            str(csv_root),
            *window_args,
        ]
    )
    statement = """
        SELECT team, form.pos AS recent, season.pos, season.table_games
        FROM standings form JOIN season_standings season USING (team) WHERE form.league = :league"""
    main(
        [
            "sql",
            statement,
            "--store",
            store_path,
            "--set",
            "league",
            "Oak League",
            "--out",
            out,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(out)) == [
        ("Alder", 1, 1, "ALL"),
        ("Birch", 2, 3, "ALL"),
        ("Cedar", 4, 2, "ALL"),
        ("Dune", 3, 4, "ALL"),
    ]


def test_refresh_from_raw_files_defaults_to_main_leagues(spark, tmp_path):
    (tmp_path / "2425").mkdir()
    for code in ("E0", "X1"):
        (tmp_path / "2425" / f"{code}.csv").write_bytes(
            LEAGUE_CSV.replace(b"X1", code.encode())
        )
    page_path = tmp_path / "next-week.html"
    saved_at = datetime(2025, 3, 14).timestamp()
    page_path.write_text(FIXTURE_PAGE_HTML.replace("Oak League", "Premier League"))
    os.utime(page_path, (saved_at, saved_at))

    store = Store(spark, tmp_path / "store")
    input_dir = str(tmp_path)
    main(
        [
            "refresh",
            "--store",
            store.root,
            "--csv-tree",
            input_dir,
            "--page-folder",
            input_dir,
        ]
    )
    assert to_sorted_tuples(
        store.read("form_table").filter("pos = 1"), "div_code", "team"
    ) == [("E0", "Alder")]
    assert to_sorted_tuples(store.read("fixtures"), "match_date", "home_team") == [
        (date(2025, 3, 15), "Alder"),
        (date(2025, 3, 18), "Cedar"),
    ]

    main(["board", "--store", store.root])
    ratings = dict(to_sorted_tuples(store.read("form_table"), "team", "rating"))
    assert to_sorted_tuples(
        store.read("board"), "board_no", "div_code", "home_team", "home_rank"
    ) == [
        (1, "E0", "Alder", ratings["Alder"]),
        (2, "E0", "Cedar", ratings["Cedar"]),
    ]


def test_jobs_share_one_store(spark, data, tmp_path):
    batch_jobs = ("refresh", "validate", "update", "reload", "aliases", "train goals")
    for job in (*batch_jobs, "stream update_delays"):
        main([*job.split(), "--data", data.path, "--store", str(tmp_path)])
    store = Store(spark, tmp_path)
    for table_name in (
        "clean_results",
        "result_lines",
        "names_to_review",
        "team_strengths",
    ):
        assert not store.read(table_name).isEmpty()
    assert_same_rows(
        store.read("updated_form_table"), data.sql(results_sql.UPDATED_FORM_TABLE)
    )
    assert_same_rows(store.read("update_delays"), data.sql(streams_sql.UPDATE_DELAYS))
