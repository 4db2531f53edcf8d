"""Team, referee and league aggregates over historical results, as context for the tips.

All are aggregations that reduce their input before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.outcomes import HAS_RESULT, match_total
from matchform.functions.text import clean_name, strip_names
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize
from matchform.schemas import DIVISION, TEAM

# Standard over/under lines: output column -> (statistic, threshold the match total must exceed).
BETTING_LINES = {
    "over_goals": ("goals", 2.5),
    "over_corners": ("corners", 9.5),
    "over_cards": ("yellow_cards", 3.5),
}
TREND_MARKETS = ("goals", "shots_on_target", "corners", "yellow_cards")
QUANTILE_MARKETS = ("goals", "shots", "shots_on_target", "corners", "yellow_cards")
PERCENTS = (10, 25, 50, 75, 90)
# Limits the rank error of percentile_approx to 0.1% of the matches.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14


def compute_half_time_swings(results: DataFrame) -> DataFrame:
    """Count each team's games by half-time state and full-time outcome, both derived from goals."""
    half_time_ops = {"ahead": ">", "level": "=", "behind": "<"}
    full_time_ops = {"won": ">", "drawn": "=", "lost": "<"}
    count_exprs = [
        F.expr(
            f"count_if(half_time_goals {half_time_op} half_time_goals_opponent"
            f" AND goals {full_time_op} goals_opponent) AS {state}_{outcome}"
        )
        for state, half_time_op in half_time_ops.items()
        for outcome, full_time_op in full_time_ops.items()
    ]
    swing_sql = "3 * (behind_won - ahead_lost) + 2 * (level_won - ahead_drawn) + behind_drawn - level_lost"
    score_cols = [
        "goals",
        "goals_opponent",
        "half_time_goals",
        "half_time_goals_opponent",
    ]
    outcome_counts = results.dropna(subset=score_cols).groupBy(*TEAM).agg(*count_exprs)
    return outcome_counts.withColumn("points_swing", F.expr(swing_sql))


def compute_team_market_rates(results: DataFrame) -> DataFrame:
    """Compute each team's hit rate per market, ignoring games missing either side's statistic."""

    def rate_sql(statistic: str, condition: str) -> str:
        both_not_null = f"{statistic} IS NOT NULL AND {statistic}_opponent IS NOT NULL"
        return f"avg(int({condition})) FILTER (WHERE {both_not_null})"

    rates = {
        name: rate_sql(
            statistic, f"double({statistic}) + {statistic}_opponent > {line}"
        )
        for name, (statistic, line) in BETTING_LINES.items()
    }
    rates["both_scored"] = rate_sql("goals", "goals > 0 AND goals_opponent > 0")
    rates["clean_sheets"] = rate_sql("goals", "goals_opponent = 0")
    output_cols = (
        "over_goals",
        "both_scored",
        "clean_sheets",
        "over_corners",
        "over_cards",
    )
    return results.groupBy(*TEAM).agg(
        F.count("*").alias("games"),
        *[F.expr(f"{rates[name]} AS {name}") for name in output_cols],
    )


def compute_league_trends(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute home advantage and mean match totals by division, country, season and overall.

    Matches are pre-aggregated to sums and counts per division before the join and the rollup.
    """
    measures = {
        "home_win_share": F.expr("int(ftr = 'H')"),
        "draw_share": F.expr("int(ftr = 'D')"),
        **{f"mean_{market}": match_total(market) for market in TREND_MARKETS},
    }
    division_totals = (
        matches.filter(f"div_code IS NOT NULL AND {HAS_RESULT}")
        .groupBy(*DIVISION)
        .agg(
            F.count("*").alias("games"),
            *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
            *[
                F.count(value).alias(f"{name}_count")
                for name, value in measures.items()
            ],
        )
    )
    rollup_cols = ("season", "country", "div_code")
    return (
        division_totals.join(leagues.select("div_code", "country"), "div_code", "left")
        .rollup(*rollup_cols)
        .agg(
            _grain_column("division", "country", "season", "all"),
            F.sum("games").alias("games"),
            *[
                F.expr(f"try_divide(sum({x}_sum), sum({x}_count)) AS {x}")
                for x in measures
            ],
        )
        .select("grain", *rollup_cols, "games", *measures)
    )


def compute_referee_card_rates(matches: DataFrame) -> DataFrame:
    """Compute each referee's cards per game.

    ``strictness`` is the referee's yellow card rate divided by the division average.
    """
    referee_totals = materialize(
        matches.dropna(subset=["div_code", "hy", "ay", "hr", "ar"])
        .groupBy(*DIVISION, clean_name("referee").alias("referee"))
        .agg(
            F.count("*").alias("games"),
            F.sum(match_total("yellow_cards")).alias("yellows"),
            F.sum(match_total("red_cards")).alias("reds"),
        )
    )
    baselines = referee_totals.groupBy(*DIVISION).agg(
        F.expr("sum(yellows) / sum(games) AS usual")
    )
    return (
        referee_totals.filter("referee IS NOT NULL")
        .transform(join_lookup, baselines, DIVISION)
        .selectExpr(
            *DIVISION,
            "referee",
            "games",
            "yellows / games AS yellows_pg",
            "reds / games AS reds_pg",
            "try_divide(yellows / games, usual) AS strictness",
        )
    )


def estimate_total_quantiles(
    matches: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of match totals per division, for choosing betting lines."""
    percents_sql = f"array({', '.join(f'{percent:d}' for percent in percents)})"
    probabilities_sql = (
        f"array({', '.join(f'{percent / 100}D' for percent in percents)})"
    )
    market_structs_sql = ", ".join(
        f"struct('{market}' AS market, count({market}) AS games,"
        f" percentile_approx({market}, {probabilities_sql}, {QUANTILE_ACCURACY}) AS totals)"
        for market in QUANTILE_MARKETS
    )
    return (
        matches.filter("div_code IS NOT NULL")
        .withColumns({market: match_total(market) for market in QUANTILE_MARKETS})
        .groupBy(*DIVISION)
        .agg(F.expr(f"array({market_structs_sql}) AS markets"))
        .selectExpr(*DIVISION, "inline(markets)")
        .selectExpr(
            *DIVISION, "market", "games", "posexplode(totals) AS (index, total)"
        )
        .selectExpr(
            *DIVISION,
            "market",
            f"{percents_sql}[index] AS percent",
            "games",
            "try_cast(total AS int) AS total_value",
        )
    )


def estimate_coverage_counts(matches: DataFrame) -> DataFrame:
    """Estimate distinct team, pairing and referee counts by month, by season and overall.

    Builds monthly HyperLogLog sketches in a single pass, then merges them for the coarser grains.
    """
    sketch_cols = ("home_team", "away_team", "pairing", "referee")
    pairing_sql = "if(home_team IS NULL OR away_team IS NULL, NULL, xxhash64(home_team, away_team))"
    monthly_sketches = (
        strip_names(matches)
        .filter("match_date IS NOT NULL")
        .withColumns({"referee": clean_name("referee"), "pairing": F.expr(pairing_sql)})
        .groupBy("season", F.trunc("match_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("games"),
            *[F.hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in sketch_cols],
        )
    )
    home, away, pairings, referees = (F.hll_union_agg(name) for name in sketch_cols)
    sketches = {
        "teams": F.hll_union(home, away),
        "pairings": pairings,
        "referees": referees,
    }
    return (
        monthly_sketches.rollup("season", "month_start")
        .agg(
            _grain_column("month", "season", "all"),
            F.sum("games").alias("games"),
            *[
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in sketches.items()
            ],
        )
        .select("grain", "season", "month_start", "games", *sketches)
    )


def _grain_column(*grains_finest_first: str):
    return F.lit(list(grains_finest_first))[F.bit_count(F.grouping_id())].alias("grain")
