"""The fixture board: upcoming matches with ratings, the favourite and predicted totals."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.dates import format_date
from matchform.functions.numbers import round_for_report, round_scaled, truncate
from matchform.functions.outcomes import MARKET_RATES, expected_total, favourite_side
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import add_row_number_distributed, add_global_row_number
from matchform.schemas import FIXTURE_KEY

NO_FILTER = "All"
DEFAULT_SORT = "Match_Date"

# (numeric, text) sort expressions for each sort order, both ascending with nulls first.
SORT_ORDERS = {
    "Match_Date": ("double(unix_date(match_date))", "kick_off"),
    "Rank_Diff": ("coalesce(0 - rank_diff, double('infinity'))", "''"),
    "Home_Rank": ("home_rank", "''"),
    "Away_Rank": ("away_rank", "''"),
}
SORT_KEY = ("sort_number", "sort_text", "fixture_id")
# Maps each market's name on the board to its internal name.
BOARD_MARKETS = {
    "goals": "goals",
    "shots_on_target": "shots_on_target",
    "cards": "yellow_cards",
    "corners": "corners",
}
BOARD_COLUMNS = (
    *("league", "match_date", "kick_off", "home_team", "away_team"),
    *("home_rank", "away_rank", "rank_diff", "rank_diff_chart", "favourite"),
    *(f"predicted_{name}" for name in BOARD_MARKETS),
)
_TEXT_COLUMNS = ("league", "kick_off", "home_team", "away_team", "favourite")
# Ascending sort expressions for each column, in the same format as ``SORT_ORDERS``.
COLUMN_ORDERS = {
    **{
        name: ("0D", name) if name in _TEXT_COLUMNS else (name, "''")
        for name in BOARD_COLUMNS
    },
    "match_date": (SORT_ORDERS[DEFAULT_SORT][0], "''"),
    "board_no": SORT_ORDERS[DEFAULT_SORT],
}


def join_both_sides(
    matchups: DataFrame,
    team_stats: DataFrame,
    stat_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join each team's ``stat_cols`` as ``home`` and ``away`` structs, null if unmatched.

    ``team_stats`` has one row per ``scope`` and ``team``. It is materialized once for both joins.
    """
    lookup = materialize(
        team_stats.selectExpr(*scope, "team", f"struct({', '.join(stat_cols)})")
    )
    for side in ("home", "away"):
        join_keys = [*scope, f"{side}_team"]
        matchups = matchups.join(lookup.toDF(*join_keys, side), join_keys, "left")
    return matchups


def rate_fixtures(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Join team stats and ratings from one season of ``compute_form_ratings``, by division."""
    joined = join_both_sides(
        fixtures, form, ["rating", "teams", *MARKET_RATES], scope=["div_code"]
    )
    return joined.selectExpr(
        "*", "home.rating AS home_rank", "away.rating AS away_rank"
    )


def with_rating_gap(rated: DataFrame) -> DataFrame:
    """Add the rating gap, both absolute and as a percentage of the division's widest possible."""
    gap_pct = round_scaled("100 * rank_diff / greatest(home.teams - 1, 1)")
    gap = round_scaled("abs(home_rank - away_rank)")
    return rated.withColumn("rank_diff", gap).withColumn("rank_diff_chart", gap_pct)


def with_predicted_totals(rated: DataFrame) -> DataFrame:
    """Add the unrounded predictions for goals, shots on target, cards and corners."""
    return rated.withColumns(
        {
            f"predicted_{name}": expected_total(market)
            for name, market in BOARD_MARKETS.items()
        }
    )


def build_board_rows(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Build the unsorted board from resolved fixtures. Teams without form are kept, with nulls."""
    rated = with_predicted_totals(with_rating_gap(rate_fixtures(fixtures, form)))
    favourite = favourite_side("home_rank", "away_rank")
    return rated.withColumn("favourite", favourite).select(
        "fixture_id", "div_code", *BOARD_COLUMNS
    )


def filter_fixtures(
    board: DataFrame, league: str | None = None, date: str | None = None
) -> DataFrame:
    """Filter by league and ``yyyy-MM-dd`` date; ``None`` or ``All`` disables that filter."""
    for column, value in ((F.col("league"), league), (format_date("match_date"), date)):
        if value not in (None, NO_FILTER):
            board = board.filter(column == str(value))
    return board


def sort_fixtures(board: DataFrame, sort_by: str | None = None) -> DataFrame:
    """Sort the board and add the row number ``board_no``, breaking ties by lowest ``fixture_id``.

    ``sort_by`` is a key of ``SORT_ORDERS``, or any other board column to sort by ascending.
    """
    sort_by = sort_by or DEFAULT_SORT
    if sort_by in SORT_ORDERS:
        sort_cols = [F.expr(expr) for expr in SORT_ORDERS[sort_by]]
    elif sort_by.lower() in board.columns:
        sort_cols = [F.col(sort_by.lower())]
    else:
        raise ValueError(f"Cannot sort the board by {sort_by!r}")
    return add_global_row_number(board, [*sort_cols, "fixture_id"], "board_no")


def fixture_board(
    fixtures: DataFrame,
    form: DataFrame,
    league: str | None = None,
    date: str | None = None,
    sort_by: str | None = None,
) -> DataFrame:
    """Build the rated, filtered and sorted board from resolved fixtures."""
    board = build_board_rows(filter_fixtures(fixtures, league, date), form)
    return sort_fixtures(board, sort_by).selectExpr(
        "fixture_id", "board_no", *BOARD_COLUMNS
    )


def explode_sort_orders(board: DataFrame) -> DataFrame:
    """Explode each board row into one row per ``sort_used``, with its ascending ``SORT_KEY``."""
    stack_args = ", ".join(
        f"'{name}', {number}, {text}" for name, (number, text) in SORT_ORDERS.items()
    )
    return board.selectExpr(
        "*",
        f"stack({len(SORT_ORDERS)}, {stack_args}) AS (sort_used, sort_number, sort_text)",
    )


def resolve_sort_order(sort_by: str) -> Column:
    """Map the user's choice in the ``sort_by`` column to a supported sort order.

    ``Match_Date`` and ``Rank_Diff`` are predefined orders. Any other board column name (ASCII
    case-insensitive) sorts by that column ascending. Anything else falls back to the default.
    """
    lowercased = F.translate(sort_by, ascii_uppercase, ascii_lowercase)
    return (
        F.when(F.col(sort_by).isin(DEFAULT_SORT, "Rank_Diff"), F.col(sort_by))
        .when(lowercased.isin(*COLUMN_ORDERS), lowercased)
        .otherwise(DEFAULT_SORT)
    )


def with_sort_key(board: DataFrame) -> DataFrame:
    """Add the ascending ``SORT_KEY`` columns for each row's ``sort_used``."""
    orders = SORT_ORDERS | COLUMN_ORDERS
    cases = [
        " ".join(f"WHEN '{name}' THEN {exprs[index]}" for name, exprs in orders.items())
        for index in (0, 1)
    ]
    key_exprs = [
        f"CASE sort_used {case} END AS {name}" for case, name in zip(cases, SORT_KEY)
    ]
    return board.selectExpr("*", *key_exprs)


def compute_board_orderings(board: DataFrame) -> DataFrame:
    """Compute each fixture's position in all four sort orders with a single range sort."""
    sort_keys = explode_sort_orders(board).select("sort_used", *SORT_KEY)
    positions = add_row_number_distributed(sort_keys, ["sort_used"], SORT_KEY, "place")
    return positions.groupBy("fixture_id").agg(
        *[
            F.expr(
                f"max(place) FILTER (WHERE sort_used = '{name}') AS by_{name.lower()}"
            )
            for name in SORT_ORDERS
        ]
    )


def format_report_columns() -> list[Column]:
    """Return the report columns, with ratings rounded to one decimal and predictions truncated."""
    return [
        F.col("fixture_id"),
        format_date("match_date").alias("date_text"),
        *map(F.col, ("kick_off", "league", "home_team", "away_team", "favourite")),
        round_for_report("home_rank").alias("home_rating"),
        round_for_report("away_rank").alias("away_rating"),
        *[truncate(f"predicted_{name}").alias(name) for name in BOARD_MARKETS],
    ]


def compute_schedule_strength(board: DataFrame) -> DataFrame:
    """Aggregate the ratings of each team's upcoming opponents; a lower mean is harder."""
    fixtures = (
        board.filter("rank_diff IS NOT NULL AND home_team <> away_team")
        .select(*FIXTURE_KEY, "home_rank", "away_rank")
        .distinct()
    )
    team_fixtures = fixtures.selectExpr(
        "league",
        "stack(2, home_team, true, away_team, away_rank, away_team, false, home_team, home_rank)"
        " AS (team, at_home, opponent, rating)",
    )
    return team_fixtures.groupBy("league", "team").agg(
        F.count("*").alias("fixtures"),
        F.count_if("at_home").alias("home_fixtures"),
        F.avg("rating").alias("mean_opponent_rating"),
        F.min(F.struct("rating", "opponent"))["opponent"].alias("toughest_opponent"),
    )


def get_daily_top_tips(board: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` deduplicated fixtures per day and market, by predicted total."""
    prediction_cols = [f"predicted_{name}" for name in BOARD_MARKETS]
    fixtures = (
        board.dropna(subset=["match_date", *prediction_cols])
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.min("fixture_id").alias("fixture_id"),
            *[
                F.min_by(f"predicted_{name}", "fixture_id").alias(name)
                for name in BOARD_MARKETS
            ],
        )
    )
    rank_window = Window.partitionBy("match_date", "market").orderBy(
        F.desc("predicted"), "fixture_id"
    )
    return (
        fixtures.unpivot(
            [*FIXTURE_KEY, "fixture_id"], list(BOARD_MARKETS), "market", "predicted"
        )
        .withColumn("predicted", round_scaled("predicted", places=3))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *("match_date", "market", "place", "fixture_id"),
            *("league", "home_team", "away_team", "predicted"),
        )
    )
