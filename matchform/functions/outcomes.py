"""Points, result letters and match totals. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.schemas import STATISTICS

HAS_RESULT = "ftr IN ('H', 'D', 'A')"

# Maps each match totals market to a team's per-game rate columns: (for, against).
MARKETS = {
    "goals": ("g_pg", "ga_pg"),
    "shots_on_target": ("sht_pg", "shta_pg"),
    "yellow_cards": ("yc_pg", "yca_pg"),
    "corners": ("c_pg", "ca_pg"),
}
MARKET_RATES = tuple(rate for pair in MARKETS.values() for rate in pair)


def match_points(ftr: str = "ftr", venue: str = "venue") -> Column:
    """Return the points for the team at ``venue``: 3 for a win, 1 for a draw, otherwise 0."""
    win_code = f"if({venue} = 'Home', 'H', 'A')"
    return F.expr(f"CASE {ftr} WHEN {win_code} THEN 3 WHEN 'D' THEN 1 ELSE 0 END")


def outcome_flags(points: str = "points") -> dict[str, Column]:
    """Return the 0/1 indicator columns ``win``, ``draw`` and ``loss``."""
    outcome_points = {"win": 3, "draw": 1, "loss": 0}
    return {
        name: F.expr(f"int({points} = {value})")
        for name, value in outcome_points.items()
    }


def goal_difference(goals: str = "goals", conceded: str = "goals_opponent") -> Column:
    """Return goals scored minus goals conceded, or null if either is null."""
    return F.expr(f"try_subtract({goals}, {conceded})")


def points_letter(points: str = "points") -> Column:
    """Map the points awarded to ``W``, ``D`` or ``L``."""
    return F.expr(f"CASE {points} WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END")


def result_letter(goals: str = "goals", conceded: str = "goals_opponent") -> Column:
    """Derive ``W``, ``D`` or ``L`` from the score alone, returning ``L`` if a count is null."""
    return F.expr(
        f"CASE WHEN {goals} > {conceded} THEN 'W' WHEN {goals} = {conceded} THEN 'D' ELSE 'L' END"
    )


def match_total(statistic: str) -> Column:
    """Sum the home and away counts of ``statistic`` as a bigint; null if either is null."""
    home_col, away_col = STATISTICS[statistic]
    return F.expr(f"bigint({home_col}) + {away_col}")


def expected_total(market: str, home: str = "home", away: str = "away") -> Column:
    """Average the two teams' recent per-game totals, given a struct of form rates for each.

    Tips truncate this value, so the order of the floating-point additions must not change.
    """
    for_col, against_col = MARKETS[market]
    return F.expr(
        f"(({home}.{for_col} + {home}.{against_col}) + ({away}.{for_col} + {away}.{against_col})) / 2"
    )


def favourite_side(home_rating: str, away_rating: str) -> Column:
    """Return ``Home`` or ``Away``, whichever has the lower (better) rating, or null on a tie."""
    return F.expr(
        f"CASE WHEN {home_rating} < {away_rating} THEN 'Home'"
        f" WHEN {away_rating} < {home_rating} THEN 'Away' END"
    )
