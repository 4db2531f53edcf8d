"""Extract dated fixtures from the table rows of saved pages, then validate and reconcile them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.dates import format_date, header_date
from matchform.functions.text import strip_space
from matchform.operators.aliases import resolve_fixtures
from matchform.operators.result_quality import get_latest_results
from matchform.scaling.joins import join_as_of, join_lookup
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import with_lag
from matchform.schemas import FIXTURE_KEY
from matchform.sources.pages import parse_html_table_rows

SEPARATOR = " v "
MAX_DAYS_POSTPONED = 45
PAGE_ROW_KEY = ("page_id", "row_no")
FIXTURE_COLUMNS = (
    *PAGE_ROW_KEY,
    "league",
    "match_date",
    "kick_off",
    "home_team",
    "away_team",
)


def classify_headers(rows: DataFrame) -> DataFrame:
    """Extract each header row's text into either ``date_header`` or ``league``.

    League headers are indented, so a header is a date if its unstripped text starts with a letter,
    a number or an underscore.
    """
    is_date = F.col("row_text").rlike(r"^[\p{L}\p{N}_]")
    header = F.when(F.col("has_th"), strip_space("row_text"))
    return rows.withColumns(
        {"date_header": F.when(is_date, header), "league": F.when(~is_date, header)}
    )


def fill_headers(rows: DataFrame) -> DataFrame:
    """Forward-fill the date and league headers within each page."""
    fill_window = (
        Window.partitionBy("page_id")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(fill_window)
            for name in ("date_header", "league")
        }
    )


def split_matchup(rows: DataFrame) -> DataFrame:
    """Parse both teams from a row's first cell and the unstripped kick-off from its second."""
    teams = F.split(F.get("cells", 0), SEPARATOR)
    return rows.withColumns(
        {
            "home_team": strip_space(F.get(teams, 0)),
            "away_team": strip_space(F.get(teams, 1)),
            "kick_off": F.get("cells", 1),
        }
    )


def filter_valid_fixture_rows(rows: DataFrame) -> DataFrame:
    """Keep only well-formed fixture rows."""
    return rows.filter(_row_format_error().isNull())


def filter_leagues(fixtures: DataFrame, leagues: DataFrame) -> DataFrame:
    """Keep fixtures whose league name exactly matches one in ``leagues``."""
    return join_lookup(fixtures, leagues.select("league"), ["league"], "left_semi")


def extract_rows_with_headers(pages: DataFrame) -> DataFrame:
    """Extract every table row with its page's ``fetched_at`` and forward-filled headers."""
    return fill_headers(
        classify_headers(parse_html_table_rows(pages, ["fetched_at"], by_page=True))
    )


def extract_fixtures(
    pages: DataFrame, leagues: DataFrame, date_rule: str = "standard"
) -> DataFrame:
    """Extract fixtures for ``leagues``, resolving dates relative to each page's ``fetched_at``.

    Malformed rows are skipped. A missing or invalid date header produces a null date.
    """
    fixtures = filter_leagues(
        split_matchup(filter_valid_fixture_rows(extract_rows_with_headers(pages))),
        leagues,
    )
    match_date = header_date(F.col("date_header"), F.col("fetched_at"), date_rule)
    return fixtures.withColumn("match_date", match_date).select(
        *FIXTURE_COLUMNS, "fetched_at"
    )


def get_rejected_fixture_rows(pages: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return the non-header rows rejected during extraction, with the first rejection reason."""
    league_error = F.expr(
        "CASE WHEN league IS NULL THEN 'no_league' WHEN followed IS NULL THEN 'unlisted_league' END"
    )
    reason = F.coalesce(_row_format_error(), league_error).alias("reason")
    return (
        extract_rows_with_headers(pages)
        .filter("NOT has_th")
        .join(
            leagues.selectExpr("league", "true AS followed").distinct(),
            "league",
            "left",
        )
        .select(*PAGE_ROW_KEY, reason, "league", "row_text")
        .filter("reason IS NOT NULL")
    )


def compare_date_rules(pages: DataFrame) -> DataFrame:
    """Parse every date header with each date rule to show where the rules disagree."""
    rows = classify_headers(parse_html_table_rows(pages, keep=["fetched_at"]))
    header = F.col("date_header")
    as_of = F.col("fetched_at")
    return rows.filter(header.isNotNull()).select(
        *PAGE_ROW_KEY,
        header.alias("header"),
        header_date(header, as_of).alias("match_date"),
        header_date(header, as_of, "fixed_width").alias("fixed_width_date"),
        header_date(header, as_of, "nearest").alias("nearest_date"),
    )


def detect_kick_off_changes(fixtures: DataFrame) -> DataFrame:
    """Detect kick-off changes between consecutive pages that list the same extracted fixture."""
    snapshots = (
        fixtures.filter("match_date IS NOT NULL")
        .groupBy(*FIXTURE_KEY, "page_id", "fetched_at")
        .agg(strip_space(F.max_by("kick_off", "row_no")).alias("new_kick_off"))
    )
    lagged = with_lag(
        materialize(snapshots),
        FIXTURE_KEY,
        order=["fetched_at", "page_id"],
        column="new_kick_off",
        name="old_kick_off",
    )
    return lagged.filter("old_kick_off <> new_kick_off").select(
        *FIXTURE_KEY, "page_id", "fetched_at", "old_kick_off", "new_kick_off"
    )


def reconcile_fixtures(
    pages: DataFrame,
    leagues: DataFrame,
    aliases: DataFrame,
    matches: DataFrame,
    max_days: int = MAX_DAYS_POSTPONED,
) -> DataFrame:
    """Classify each fixture as played on schedule, postponed by up to ``max_days``, or missing.

    Divisions with no results are excluded because their feed is absent rather than incomplete.
    """
    matchup_key = ["div_code", "home_team", "away_team"]
    fixtures = extract_fixtures(pages, leagues, "nearest").select(*FIXTURE_KEY)
    resolved = (
        resolve_fixtures(fixtures, aliases, leagues)
        .select(*matchup_key, "match_date")
        .distinct()
        .transform(
            join_lookup,
            matches.select("div_code").distinct(),
            ["div_code"],
            "left_semi",
        )
    )
    scheduled = materialize(resolved).dropna()
    date_range = scheduled.selectExpr(
        "min(match_date)", f"max(match_date) + {max_days:d}"
    ).first()
    results = (
        get_latest_results(
            matches.filter(F.col("match_date").between(*date_range)), values=[]
        )
        .groupBy(*matchup_key, "match_date")
        .agg(
            F.min("result_id").alias("result_id"),
            F.first("match_date").alias("played_on"),
        )
    )
    delay = "datediff(played_on, match_date)"
    return join_as_of(
        scheduled, results, matchup_key, "match_date", forward=True
    ).selectExpr(
        "div_code",
        "match_date AS due_date",
        "home_team",
        "away_team",
        f"CASE WHEN {delay} = 0 THEN 'played' WHEN {delay} <= {max_days:d} THEN 'postponed'"
        " ELSE 'missing' END AS outcome",
        f"if({delay} <= {max_days:d}, result_id, NULL) AS result_id",
        f"if({delay} <= {max_days:d}, {delay}, NULL) AS days_late",
    )


def count_fixtures_by_league(fixtures: DataFrame) -> DataFrame:
    """Count fixtures per league."""
    return fixtures.groupBy("league").agg(F.count("*").alias("fixtures"))


def count_fixtures_by_date(fixtures: DataFrame) -> DataFrame:
    """Count fixtures per match date."""
    return fixtures.groupBy("match_date").agg(F.count("*").alias("fixtures"))


def build_filter_options(fixtures: DataFrame) -> DataFrame:
    """Build the options for the board's league and date filters."""
    league_options = count_fixtures_by_league(fixtures).selectExpr(
        "'league' AS menu", "league AS choice", "fixtures"
    )
    return league_options.union(
        count_fixtures_by_date(fixtures).select(
            F.lit("date"), format_date("match_date"), "fixtures"
        )
    )


def _row_format_error() -> Column:
    return F.expr(
        "CASE WHEN size(cells) < 2 THEN 'too_few_cells'"
        f" WHEN NOT contains(get(cells, 0), '{SEPARATOR}') THEN 'no_separator'"
        f" WHEN startswith(get(cells, 0), '{SEPARATOR}') THEN 'empty_home' END"
    )
