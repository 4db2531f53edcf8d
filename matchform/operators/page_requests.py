"""Build responses to page requests in a single batch.

Request values are only compared as data, so quotes and SQL fragments are never interpreted. Results
are computed once per distinct parameter combination and then joined back to the requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators import previews
from matchform.operators.board import (
    DEFAULT_SORT,
    NO_FILTER,
    SORT_KEY,
    SORT_ORDERS,
    build_board_rows,
    join_both_sides,
    format_report_columns,
    resolve_sort_order,
    with_sort_key,
)
from matchform.operators.fixtures import build_filter_options
from matchform.operators.standings import (
    RECORD_COLUMNS,
    REPORT_RATES,
    REPORT_COLUMNS,
    build_form_and_season_tables,
    with_league_name,
    build_standings_report,
)
from matchform.operators.team_results import get_last_n_games, build_team_results
from matchform.scaling.concurrency import concurrently
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import add_row_number

FILTERS = ("filter_league", "filter_date")
BOARD_VIEW_KEY = (*FILTERS, "sort_used")

_TABLE_KINDS = ("form", "season")


def with_board_view(requests: DataFrame) -> DataFrame:
    """Fill in missing filters and add ``sort_used``, which is null for an unknown sort order."""
    requested_sort = F.expr(f"coalesce(nullif(sort_by, ''), '{DEFAULT_SORT}')")
    sort_used = F.when(requested_sort.isin(*SORT_ORDERS), requested_sort)
    return requests.fillna(NO_FILTER, list(FILTERS)).withColumn("sort_used", sort_used)


def explode_filter_combinations(board: DataFrame) -> DataFrame:
    """Explode each board row into one row per matching filter combination, up to four."""
    filter_exprs = {
        "filter_league": "league",
        "filter_date": "date_format(match_date, 'yyyy-MM-dd')",
    }
    for name, value in filter_exprs.items():
        options = f"array('{NO_FILTER}', nullif({value}, '{NO_FILTER}'))"
        board = board.selectExpr("*", f"explode({options}) AS {name}").filter(
            f"{name} IS NOT NULL"
        )
    return board


def summarise_board_requests(requests: DataFrame, board: DataFrame) -> DataFrame:
    """Return the fixture count and first fixture ID of each request's board."""
    first_fixture_aggs = {
        f"first_by_{name}": f"min(struct({numeric_key}, {text_key}, fixture_id)).fixture_id"
        for name, (numeric_key, text_key) in SORT_ORDERS.items()
    }
    summaries = (
        explode_filter_combinations(board)
        .groupBy(*FILTERS)
        .agg(
            F.count("*").alias("fixtures"),
            *[F.expr(f"{x} AS {n}") for n, x in first_fixture_aggs.items()],
        )
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN first_by_{name}" for name in SORT_ORDERS
    )
    return (
        with_board_view(requests)
        .transform(join_lookup, summaries, FILTERS, "left")
        .selectExpr(
            "request_id",
            "coalesce(fixtures, 0) AS fixtures",
            "sort_used",
            f"CASE sort_used {when_clauses} END AS first_fixture_id",
        )
    )


def get_requested_standings(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Return the standings of each request's teams in its league, from one season's report."""
    requested_teams = requests.selectExpr(
        "request_id",
        "league",
        "explode(array_distinct(array(home_team, away_team))) AS team",
    )
    return (
        requested_teams.filter("league <> ''")
        .join(report, ["league", "team"])
        .select(
            *("request_id", "table_kind", "team", "pos", "p", "gd", "pts"),
            *("teams", "leader", "leader_games"),
        )
    )


def get_requested_team_stats(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return each requested team's league and form statistics, one row per division it appears in."""
    team_stats = previews.unpivot_teams(requests, "request_id").join(statistics, "team")
    return team_stats.selectExpr(
        "request_id", "side", "div_code", "league", "team", *previews.COMPARISON_STATS
    )


@dataclass(frozen=True)
class PageTables:
    """Precomputed DataFrames used to build the pages for one season.

    ``board`` is the output of ``build_board_rows``, ``tables`` is the output of
    ``build_form_and_season_tables`` with the report and comparison columns, and ``form_results``
    holds each team's latest games.
    """

    board: DataFrame
    tables: DataFrame
    form_results: DataFrame
    leagues: DataFrame


def build_page_tables(
    fixtures: DataFrame, matches: DataFrame, leagues: DataFrame
) -> PageTables:
    """Build the page tables from resolved ``fixtures`` and one season's ``matches``."""

    def build_board_and_tables() -> tuple[DataFrame, DataFrame]:
        tables = materialize(
            build_form_and_season_tables(
                matches, keep=(*REPORT_COLUMNS, *previews.COMPARISON_STATS)
            )
        )
        return (
            materialize(
                build_board_rows(fixtures, tables.filter("table_kind = 'form'"))
            ),
            tables,
        )

    (board, tables), form_results = concurrently(
        matches.sparkSession,
        build_board_and_tables,
        lambda: materialize(get_last_n_games(build_team_results(matches))),
    )
    return PageTables(board, tables, form_results, leagues)


def resolve_page_settings(requests: DataFrame, page_tables: PageTables) -> DataFrame:
    """Normalise each request into page settings and materialize the result.

    Empty names become null and missing filters default to ``All``. The board can be sorted by any
    of its columns; ``sort_used`` falls back to the default if ``sort_by`` is not one of them.
    ``form_teams`` is the size of the league's form table; ``form_marked`` and ``season_marked``
    hold the two teams' positions.
    """
    normalised_names = {
        name: F.expr(f"nullif({name}, '')")
        for name in ("league", "home_team", "away_team")
    }
    settings = requests.fillna(NO_FILTER, list(FILTERS)).withColumns(
        {**normalised_names, "sort_used": resolve_sort_order("sort_by")}
    )
    standings = with_league_name(page_tables.tables, page_tables.leagues)
    league_sizes = standings.groupBy("league").agg(
        F.expr("count_if(table_kind = 'form') AS form_teams")
    )
    positions = standings.groupBy("league", "team").agg(
        *[
            F.expr(f"collect_list(pos) FILTER (WHERE table_kind = '{x}') AS {x}")
            for x in _TABLE_KINDS
        ]
    )
    sides_template = "array(home.{0}, if(away_team = home_team, NULL, away.{0}))"
    positions_template = f"sort_array(flatten(array_compact({sides_template})))"
    return materialize(
        join_both_sides(settings, positions, _TABLE_KINDS, scope=["league"])
        .withColumns(
            {
                f"{kind}_marked": F.expr(positions_template.format(kind))
                for kind in _TABLE_KINDS
            }
        )
        .drop("home", "away")
        .transform(join_lookup, league_sizes, ["league"], "left")
        .fillna(0, "form_teams")
    )


def build_page_responses(settings: DataFrame, page_tables: PageTables) -> DataFrame:
    """Build the full page for each ``resolve_page_settings`` row, as lines of JSON ``content``.

    Sections are keyed by ``section`` and ``section_key``, and their lines by ``line_no``. Each
    request has one ``page`` line with its settings. Its ``parts`` reference the page's sections and
    their ``marked`` lines: menus, board, both standings, each team's statistics and recent results,
    and the comparison with tips. Shared sections are written only once; copying the unfiltered
    board into every page would produce O(requests * fixtures) rows. Use ``assemble_page`` to expand
    a single page.
    """
    form_table = page_tables.tables.filter("table_kind = 'form'")
    sections = concurrently(
        settings.sparkSession,
        lambda: _build_page_lines(settings),
        lambda: _build_menu_lines(page_tables.board),
        lambda: _build_board_lines(settings, page_tables.board),
        lambda: _build_standings_lines(
            settings, build_standings_report(page_tables.tables, page_tables.leagues)
        ),
        lambda: _build_statistics_lines(
            settings, with_league_name(form_table, page_tables.leagues)
        ),
        lambda: _build_recent_result_lines(settings, page_tables.form_results),
        lambda: _build_comparison_lines(settings, form_table),
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)


def build_page_summaries(settings: DataFrame, page_tables: PageTables) -> DataFrame:
    """Return one row per page: board size, first and last board rows, marked positions and preview.

    The board must have row numbers in ``board_no``.
    """
    sort_struct = f"struct({', '.join(SORT_KEY)}, board_no)"
    board_summaries = (
        _get_requested_board_rows(settings, page_tables.board)
        .groupBy(*BOARD_VIEW_KEY)
        .agg(
            F.count("*").alias("fixtures"),
            F.expr(f"min({sort_struct}).board_no AS first_board_no"),
            F.expr(f"max({sort_struct}).board_no AS last_board_no"),
        )
    )
    pages = join_lookup(settings, board_summaries, BOARD_VIEW_KEY, "left").selectExpr(
        *("request_id", "coalesce(fixtures, 0) AS fixtures", "sort_used"),
        *(
            "first_board_no",
            "last_board_no",
            "form_teams",
            "form_marked",
            "season_marked",
        ),
        *("home_team", "away_team"),
    )
    return previews.build_match_previews(pages, page_tables.form_results).drop(
        "home_team", "away_team"
    )


def assemble_page(responses: DataFrame, request_id: int) -> DataFrame:
    """Return one request's page lines in display order, flagging its two teams in ``marked``."""
    page = responses.filter(F.col("request_id") == request_id)
    parts = page.selectExpr("posexplode(parts) AS (part_no, link)").select(
        "part_no", "link.*"
    )
    lines = parts.join(responses, ["section", "section_key"]).orderBy(
        "part_no", "line_no"
    )
    is_marked = F.array_contains("marked", F.col("line_no")).alias("marked")
    return lines.select("part", "line_no", "content", is_marked)


def _get_requested_board_rows(settings: DataFrame, board: DataFrame) -> DataFrame:
    """Return the rows of each distinct requested board view, with their sort keys."""
    views = settings.select(*BOARD_VIEW_KEY).distinct()
    return with_sort_key(
        join_lookup(explode_filter_combinations(board), views, FILTERS)
    )


def _section_key_sql(columns: Sequence[str]) -> str:
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"if({all_not_null}, to_json(array({', '.join(columns)})), NULL)"


def _build_section_lines(
    df: DataFrame,
    section: str,
    key: Sequence[str],
    line_no: str,
    content: Sequence[Column | str],
    *extra_columns: Column | str,
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.expr(f"{_section_key_sql(key)} AS section_key"),
        F.expr(f"bigint({line_no}) AS line_no"),
        F.to_json(F.struct(*content), {"ignoreNullFields": "false"}).alias("content"),
        *extra_columns,
    )


def _build_page_lines(requests: DataFrame) -> DataFrame:
    layout = {
        "league_menu": ("menu", ["'league'"]),
        "date_menu": ("menu", ["'date'"]),
        "board": ("board", BOARD_VIEW_KEY),
        "season_standings": ("standings", ["'season'", "league"]),
        "form_standings": ("standings", ["'form'", "league"]),
        "home_statistics": ("statistics", ["home_team"]),
        "away_statistics": ("statistics", ["away_team"]),
        "home_results": ("recent_results", ["home_team"]),
        "away_results": ("recent_results", ["away_team"]),
        "comparison": ("comparison", ["home_team", "away_team"]),
    }
    marked_columns = {f"{kind}_standings": f"{kind}_marked" for kind in _TABLE_KINDS}
    links = ", ".join(
        f"struct('{part}' AS part, '{section}' AS section, {_section_key_sql(key)} AS section_key,"
        f" {marked_columns.get(part, 'array()')} AS marked)"
        for part, (section, key) in layout.items()
    )
    parts = F.expr(
        f"filter(array({links}), link -> link.section_key IS NOT NULL) AS parts"
    )
    settings_columns = ["league", "home_team", "away_team", *BOARD_VIEW_KEY, "sort_by"]
    return _build_section_lines(
        requests, "page", ["request_id"], "1", settings_columns, "request_id", parts
    )


def _build_menu_lines(fixtures: DataFrame) -> DataFrame:
    options = add_row_number(
        materialize(build_filter_options(fixtures)), ["menu"], ["choice"], "place"
    )
    return _build_section_lines(
        options, "menu", ["menu"], "place", ["choice", "fixtures"]
    )


def _build_board_lines(requests: DataFrame, board: DataFrame) -> DataFrame:
    keys = materialize(
        _get_requested_board_rows(requests, board).select(*BOARD_VIEW_KEY, *SORT_KEY)
    )
    numbered = add_row_number(keys, BOARD_VIEW_KEY, SORT_KEY, "place")
    content = [*format_report_columns(), "rank_diff_chart"]
    return _build_section_lines(
        numbered.join(board, "fixture_id"), "board", BOARD_VIEW_KEY, "place", content
    )


def _build_standings_lines(requests: DataFrame, report: DataFrame) -> DataFrame:
    standings = join_lookup(
        report, requests.select("league").distinct(), ["league"], "left_semi"
    )
    content = ["div_code", "team", *RECORD_COLUMNS, *REPORT_RATES, "leader_games"]
    return _build_section_lines(
        standings, "standings", ["table_kind", "league"], "pos", content
    )


def _filter_requested_teams(requests: DataFrame, df: DataFrame) -> DataFrame:
    requested_teams = previews.unpivot_teams(requests).select("team").distinct()
    return previews.team_stats(df, requested_teams)


def _build_statistics_lines(requests: DataFrame, form_table: DataFrame) -> DataFrame:
    content = ["div_code", "league", *previews.COMPARISON_STATS]
    team_stats = materialize(
        _filter_requested_teams(requests, form_table).select("team", *content)
    )
    numbered = add_row_number(team_stats, ["team"], ["div_code"], "place")
    return _build_section_lines(numbered, "statistics", ["team"], "place", content)


def _build_recent_result_lines(
    requests: DataFrame, form_results: DataFrame
) -> DataFrame:
    recent_results = previews.get_recent_results(
        _filter_requested_teams(requests, form_results)
    )
    return _build_section_lines(
        recent_results,
        "recent_results",
        ["team"],
        "recent_no",
        previews.SCORELINE_COLUMNS,
    )


def _build_comparison_lines(requests: DataFrame, form_table: DataFrame) -> DataFrame:
    pair_key = ["home_team", "away_team"]
    team_stats = previews.deduplicate_team_statistics(form_table)
    comparisons = previews.compare_teams(
        requests.select(*pair_key).dropna().distinct(), team_stats
    )
    content = [*previews.COMPARISON_COLUMNS, *previews.TIP_COLUMNS]
    return _build_section_lines(
        previews.with_match_tips(comparisons), "comparison", pair_key, "1", content
    )
