"""Rounding functions. Each takes a column name or a SQL expression of type double.

Ranks are computed from rounded rates, so the last digit can change a rating. Spark's ``round`` and
``bround`` use a double's decimal string representation and can give different results from these.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_scaled(value: str, places: int = 2) -> Column:
    """Scale the double, round half to even and scale back. Adding zero normalizes negative zero."""
    return F.expr(f"rint(({value}) * {10**places}) / {10**places} + 0D")


def round_for_report(value: str) -> Column:
    """Round the exact binary value to one decimal place: 0.15 -> 0.1, 0.25 -> 0.2, 0.45 -> 0.5.

    Floating-point multiplication by ten can produce a false tie at .5. Since 10x = 8x + 2x and both
    terms are exact, the rounding error can be recovered and its sign used to break the tie.
    """
    scaled = f"({value}) * 10"
    error = f"(({value}) * 2 - ({scaled} - ({value}) * 8))"
    correction = f"if(abs({scaled} % 1) = 0.5D, signum({error}) / 4, 0D)"
    return F.expr(f"rint({scaled} + {correction}) / 10 + 0D")


def truncate(value: str) -> Column:
    """Truncate toward zero to an int, returning null on overflow."""
    return F.expr(f"try_cast({value} AS int)")
