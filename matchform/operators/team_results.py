"""Unpivot matches into per-team results and select each team's latest games.

``row_id`` lists the tie-breaker columns for a team's games with the same date and venue: the load
number of a stored result, or its source file and line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.outcomes import goal_difference, match_points, outcome_flags
from matchform.functions.text import strip_names
from matchform.scaling.groups import reduce_groups
from matchform.scaling.ordering import add_row_number
from matchform.schemas import STATISTICS, TEAM, order_keys_for_sort

FORM_GAMES = 6
SEASON_GAMES = 50
ALL_GAMES = "ALL"
RESULT_ID = ("result_id",)

SIDE_COUNTS = tuple(
    f"{name}{side}" for name in STATISTICS for side in ("", "_opponent")
)
SIDE_COLUMNS = ("team", "opponent", *SIDE_COUNTS)
TEAM_RESULT_COLUMNS = (
    *(
        "season",
        "div_code",
        "table_games",
        "team",
        "venue",
        "match_date",
        "kick_off",
        "opponent",
    ),
    *(
        *SIDE_COUNTS[:2],
        "win",
        "draw",
        "loss",
        "goal_difference",
        *SIDE_COUNTS[2:],
        "points",
    ),
)

_TOP_N_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_home_perspective(matches: DataFrame) -> DataFrame:
    """Add ``team``, ``opponent`` and their statistics from the home team's perspective."""
    return _with_perspective(matches, "'Home'")


def with_away_perspective(matches: DataFrame) -> DataFrame:
    """Add ``team``, ``opponent`` and their statistics from the away team's perspective."""
    return _with_perspective(matches, "'Away'")


def stack_perspectives(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row in a single scan."""
    return _with_perspective(matches, "explode(array('Home', 'Away'))")


def with_window_tag(results: DataFrame, num_games: int | None) -> DataFrame:
    """Add ``table_games``, the window size in games per team."""
    return results.withColumn("table_games", F.lit(format_window_tag(num_games)))


def format_window_tag(num_games: int | None) -> str:
    """Return the ``table_games`` value for a window of ``num_games``; None or 0 means all games."""
    return str(num_games) if num_games else ALL_GAMES


def build_team_results(
    matches: DataFrame, keep: Sequence[str] = RESULT_ID
) -> DataFrame:
    """Build one row per match and side, with points, outcome flags and the ``keep`` columns.

    Points are derived from the result code, not the goals, so an unknown code counts as a loss for
    both sides. Rows with a null team or division are dropped.
    """
    results = (
        stack_perspectives(matches)
        .filter("div_code IS NOT NULL AND team IS NOT NULL")
        .withColumn("points", match_points())
        .withColumns({**outcome_flags(), "goal_difference": goal_difference()})
    )
    return with_window_tag(results, None).selectExpr(*keep, *TEAM_RESULT_COLUMNS)


def newest_first(row_id: Sequence[str] = RESULT_ID) -> list[Column]:
    """Return the sort order for a team's games: date descending, nulls last, home before away."""
    return [F.desc_nulls_last("match_date"), F.desc("venue"), *map(F.asc, row_id)]


def get_latest_games(
    results: DataFrame,
    num_games: int | None,
    per: Sequence[str] = TEAM,
    row_id: Sequence[str] = RESULT_ID,
    name: str = "game_no",
    scanned: bool = True,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``num_games`` rows (or all) of each ``per`` group, numbered from 1 in ``name``.

    Spark applies small top-N limits map-side, so even a skewed key covering a third of all rows
    shuffles only a few of them. Larger limits are not pushed down and use distributed row numbering.
    Input that comes from a shuffle (``scanned=False``) is read once, in its existing partitions.
    If ``together``, a subset of ``per``, is given, a large scan is partitioned by those columns so
    that a downstream step on the coarser groups can reuse the same small partitions.
    """
    if num_games is not None and num_games < 0:
        raise ValueError(f"The number of games cannot be negative: {num_games}")
    order_by = newest_first(row_id)
    if num_games and num_games <= int(results.sparkSession.conf.get(_TOP_N_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*order_keys_for_sort(per)).orderBy(*order_by)
        )

        def select_top_n(df: DataFrame) -> DataFrame:
            return df.withColumn(name, row_number).filter(F.col(name) <= num_games)

        return (
            reduce_groups(results, together or per, select_top_n)
            if scanned
            else select_top_n(results)
        )
    numbered = add_row_number(results, per, order_by, name).withColumn(
        name, F.col(name).cast("int")
    )
    return numbered.filter(F.col(name) <= num_games) if num_games else numbered


def get_last_n_games(
    results: DataFrame,
    num_games: int | None = FORM_GAMES,
    per: Sequence[str] = TEAM,
    row_id: Sequence[str] = RESULT_ID,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return each team's last ``num_games`` games, home or away, with row numbers and a window tag."""
    return with_window_tag(
        get_latest_games(results, num_games, per, row_id, together=together), num_games
    )


def build_game_windows(
    results: DataFrame, window_sizes: Sequence[int | None]
) -> DataFrame:
    """Return the ``get_last_n_games`` rows for several window sizes, using one shuffle and one sort."""
    tags = ", ".join(
        f"if(game_no <= {size or 'game_no'}, '{format_window_tag(size)}', NULL)"
        for size in window_sizes
    )
    latest_games = get_latest_games(
        results, max(window_sizes) if all(window_sizes) else None
    )
    tagged = latest_games.withColumn(
        "table_games", F.expr(f"explode(array_distinct(array({tags})))")
    )
    return tagged.filter("table_games IS NOT NULL")


def form_string_agg(order_by: str, letter: Column) -> Column:
    """Aggregate a small group of games, sorted by ``order_by``, into a form string such as ``WDLLWW``."""
    sorted_games = F.sort_array(
        F.collect_list(F.struct(order_by, letter.alias("letter")))
    )
    return F.array_join(sorted_games["letter"], "")


def _with_perspective(matches: DataFrame, venue_expr: str) -> DataFrame:
    column_mapping = {
        ("team", "opponent"): ("home_team", "away_team"),
        **{(name, f"{name}_opponent"): columns for name, columns in STATISTICS.items()},
    }
    columns = []
    for (team_column, opponent_column), (
        home_column,
        away_column,
    ) in column_mapping.items():
        columns.append(
            f"if(venue = 'Home', {home_column}, {away_column}) AS {team_column}"
        )
        columns.append(
            f"if(venue = 'Home', {away_column}, {home_column}) AS {opponent_column}"
        )
    sides = strip_names(matches).selectExpr("*", f"{venue_expr} AS venue")
    return sides.selectExpr("*", *columns)
