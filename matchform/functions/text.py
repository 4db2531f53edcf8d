"""Cleaning functions for names and other short strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in (
        (0x0009, 0x000D),
        (0x0020, 0x0020),
        (0x0085, 0x0085),
        (0x00A0, 0x00A0),
        (0x1680, 0x1680),
        (0x2000, 0x200A),
        (0x2028, 0x2029),
        (0x202F, 0x202F),
        (0x205F, 0x205F),
        (0x3000, 0x3000),
    )
    for code_point in range(first, last + 1)
)


def strip_space(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_name(column: str) -> Column:
    """Trim whitespace from the named column, returning null if the result is empty.

    Nearly all names start and end with visible ASCII, and checking that is much cheaper than
    trimming.
    """
    is_clean = F.expr(
        f"{column} >= '!' AND {column} < '~'"
        f" AND substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    )
    return F.when(is_clean, F.col(column)).otherwise(
        F.nullif(strip_space(column), F.lit(""))
    )


def strip_names(rows: DataFrame) -> DataFrame:
    """Clean the home and away team names of matches or fixtures.

    A single-row generator acts as an optimizer barrier. Spark would inline a plain expression into
    every downstream filter on a name, including those inferred from joins, and clean each name
    several times.
    """
    team_cols = ("home_team", "away_team")
    cleaned = F.struct(
        *[clean_name(team_col).alias(f"_{team_col}") for team_col in team_cols]
    )
    exprs = [
        f"_{name} AS {name}" if name in team_cols else f"`{name}`"
        for name in rows.columns
    ]
    return rows.select("*", F.inline(F.array(cleaned))).selectExpr(*exprs)
