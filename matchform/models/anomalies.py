"""Detect likely feed errors: match statistics that are outliers for the teams and division."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.text import strip_names
from matchform.operators.team_results import SIDE_COUNTS, build_team_results
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import add_global_row_number
from matchform.schemas import COUNT_COLUMNS, DIVISION, MATCH_KEY, STATISTICS, TEAM

# Threshold in standard deviations. About 1 match in 10,000 exceeds it by chance.
MIN_SURPRISE = 4.5
# Anomaly score for a negative count, which is impossible under any Poisson rate.
MAX_SURPRISE = 99
PRIOR_GAMES = 10


def unusual_results(
    matches: DataFrame, min_surprise: float = MIN_SURPRISE
) -> DataFrame:
    """Rank outlier matches by their most anomalous count, with its observed and expected values.

    The expected count is the division mean, scaled by what the team typically records and what its
    opponent typically concedes. All three means exclude the match itself, so an error cannot
    inflate its own expected value. ``surprise`` is the absolute Poisson deviance residual.
    """
    # Totals follow COUNT_COLUMNS order from the home team's perspective: team, then opponent.
    team_agg = _sums_and_counts(
        (f"sum(greatest({x}, 0))", f"count_if({x} >= 0)") for x in SIDE_COUNTS
    )
    team_totals = materialize(
        build_team_results(matches).groupBy(*TEAM).agg(team_agg.alias("own"))
    )
    division_agg = _sums_and_counts(
        (f"sum(own.sums[{i}])", f"sum(own.games[{i}])") for i in range(len(SIDE_COUNTS))
    )
    division_totals = team_totals.groupBy(*DIVISION).agg(division_agg.alias("division"))
    home_totals = join_lookup(
        team_totals.toDF(*DIVISION, "home_team", "home"), division_totals, DIVISION
    )

    division_mean = _leave_one_out_mean(
        "division", "index", "greatest(observed, 1D)", prior_games=1
    )
    home_mean = _leave_one_out_mean("home", "index", "usual", PRIOR_GAMES)
    away_mean = _leave_one_out_mean("away", "index ^ 1", "usual", PRIOR_GAMES)
    deviance = "2 * (if(observed > 0, observed * ln(observed / expected), 0) - observed + expected)"
    statistic_names = ", ".join(
        f"'{side}_{x}'" for x in STATISTICS for side in ("home", "away")
    )
    anomalies = (
        strip_names(matches)
        .join(
            team_totals.toDF(*DIVISION, "away_team", "away"), [*DIVISION, "away_team"]
        )
        .transform(join_lookup, home_totals, [*DIVISION, "home_team"])
        .selectExpr(
            "*", f"posexplode(array({', '.join(COUNT_COLUMNS)})) AS (index, observed)"
        )
        .selectExpr("*", f"{division_mean} AS usual")
        # The single-element explode stops filter pushdown from duplicating this whole expression.
        .selectExpr(
            "*", f"explode(array({home_mean} * {away_mean} / usual)) AS expected"
        )
        .selectExpr(
            "*", f"if(observed < 0, {MAX_SURPRISE}D, sqrt(abs({deviance}))) AS surprise"
        )
        .filter(F.col("surprise") >= min_surprise)
        .groupBy("result_id", *MATCH_KEY)
        .agg(
            F.max(F.struct("surprise", "index", "observed", "expected")).alias("worst")
        )
        .select("result_id", *MATCH_KEY, "worst.*")
        .withColumn("statistic", F.expr(f"array({statistic_names})[index]"))
    )
    ranked = add_global_row_number(
        materialize(anomalies), [F.desc("surprise"), "result_id"], "review_no"
    )
    return ranked.select(
        "review_no",
        "result_id",
        *MATCH_KEY,
        "statistic",
        "observed",
        "expected",
        "surprise",
    )


def _sums_and_counts(aggregates: Iterable[tuple[str, str]]) -> Column:
    sum_exprs, count_exprs = (", ".join(exprs) for exprs in zip(*aggregates))
    return F.expr(f"struct(array({sum_exprs}) AS sums, array({count_exprs}) AS games)")


def _leave_one_out_mean(
    totals_col: str, index: str, prior_mean: str, prior_games: int
) -> str:
    sum_expr = f"{totals_col}.sums[{index}] - greatest(observed, 0)"
    count_expr = f"{totals_col}.games[{index}] - int(observed >= 0)"
    return f"(({sum_expr} + {prior_games} * {prior_mean}) / ({count_expr} + {prior_games}))"
