"""A Poisson goals model based on Maher, "Modelling association football scores" (1982).

A team's expected goals are the product of its division's base rate, the venue factor, its own
attack and its opponent's defence. Attack and defence are 1 for an average team; a higher defence
value means more goals conceded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.numbers import round_scaled
from matchform.operators.aliases import get_table_teams
from matchform.operators.board import join_both_sides
from matchform.operators.result_quality import get_latest_results
from matchform.operators.standings import table_order
from matchform.scaling.groups import (
    ARRAY_ROWS_FACTOR,
    max_group_rows,
    sort_partition_count,
)
from matchform.scaling.joins import broadcast_if_small, joins_in_place
from matchform.scaling.lineage import (
    kept_in_place,
    materialize,
    materialize_as_table,
    temporary_tables,
)
from matchform.scaling.ordering import add_row_number
from matchform.sources.store import Store

TEAM_STRENGTHS = "team_strengths"

HALF_LIFE_DAYS = 365
# Prior weights, in goals at the average rate, used to shrink estimates toward the average.
CLUB_PRIOR_GOALS = 15
DIVISION_PRIOR_GOALS = 100
# The assumed goals per side until there are results.
PRIOR_RATE = 1.3
# Convergence threshold: the maximum relative difference between a strength and its re-estimate.
TOLERANCE = 0.005

# Undamped updates would let the attack and defence estimates oscillate.
_DAMPING_FACTOR = 0.75
# A division is split into blocks if it exceeds the average partition size at this many per core.
_PARTITIONS_PER_CORE = 8


def fit_strengths(
    matches: DataFrame, teams: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate attack, defence and base goal rates per ``div_code`` and ``team`` in ``teams``.

    Every match with two non-negative goal counts is used as is. Teams are matched by name across
    seasons and divisions, and older games are down-weighted. Each iteration compares a team's goals
    scored and conceded with those expected given its opponents, until the strengths converge.
    """
    scores = get_latest_results(matches, ["fthg", "ftag"]).filter(
        "fthg >= 0 AND ftag >= 0"
    )
    scores = materialize_as_table(
        scores.drop("season", "loaded_at", "result_id", "versions")
    )
    home_rate, away_rate, reference_day, match_count = scores.selectExpr(
        f"(coalesce(sum(fthg), 0) + {PRIOR_RATE}D) / (count(1) + 1)",
        f"(coalesce(sum(ftag), 0) + {PRIOR_RATE}D) / (count(1) + 1)",
        "coalesce(percentile_approx(unix_date(match_date), 0.99), 0)",
        "count(1)",
    ).first()
    level_sql = _shrinkage_ratio_sql(
        "double(fthg) + ftag", f"{home_rate + away_rate}D", DIVISION_PRIOR_GOALS
    )
    # The narrow scores table compresses so well that its size alone would give too few partitions.
    spark = scores.sparkSession
    num_partitions = max(sort_partition_count(matches), sort_partition_count(scores))
    partition_rows = (
        match_count // (_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
        + 1
    )
    blocks_sql = f"ceil(count(1) / {min(partition_rows, max_group_rows(spark) * ARRAY_ROWS_FACTOR)}) AS blocks"
    divisions = scores.groupBy("div_code").agg(
        F.expr(f"{level_sql} AS level"), F.expr(blocks_sql)
    )
    division_stats = materialize_as_table(divisions)
    pair_hash = "xxhash64(least(home_team, away_team), greatest(home_team, away_team))"
    partitioned = (
        scores.join(broadcast_if_small(division_stats), "div_code")
        .withColumn("block", F.expr(f"hash(div_code, pmod({pair_hash}, blocks))"))
        .repartition(num_partitions, "block")
    )
    sides = partitioned.selectExpr(
        "block",
        f"pow(0.5, greatest({reference_day} - unix_date(match_date), 0) / {HALF_LIFE_DAYS}) AS weight",
        "level",
        f"stack(2, home_team, away_team, fthg, ftag, {home_rate}D, {away_rate}D,"
        f" away_team, home_team, ftag, fthg, {away_rate}D, {home_rate}D)"
        " AS (team, opponent, scored, conceded, rate, opponent_rate)",
    )
    return (
        teams.join(
            _iterate_until_converged(sides, num_partitions, tolerance), "team", "left"
        )
        .join(division_stats, "div_code", "left")
        .fillna(1.0, ["attack", "defence", "level"])
        .selectExpr(
            "div_code",
            "team",
            "attack",
            "defence",
            f"level * {home_rate}D AS home_rate",
            f"level * {away_rate}D AS away_rate",
        )
    )


def learn_strengths(store: Store, matches: DataFrame, season: str) -> None:
    """Fit the model on all ``matches`` and store the strengths of the teams in ``season``."""
    teams = get_table_teams(matches.filter(F.col("season") == season), "div_code")
    store.replace(
        TEAM_STRENGTHS, fit_strengths(matches, teams.toDF("div_code", "team"))
    )


def with_goal_probabilities(fixtures: DataFrame) -> DataFrame:
    """Add the probabilities of each outcome, and of three or more goals, from two Poisson means.

    A single fold over goal counts tracks each side's log probability of that count and cumulative
    probability of fewer. It is truncated eight standard deviations above the lower mean, where that
    side's tail is negligible; the remaining probability mass goes to the other side.
    """
    lower_mean = "least(home_goals, away_goals)"
    probabilities_sql = f"""aggregate(
        sequence(1, int({lower_mean} + 8 * sqrt({lower_mean})) + 8),
        struct(-home_goals AS home_log, -away_goals AS away_log, 0D AS home_fewer, 0D AS away_fewer,
               0D AS home, 0D AS draw, 0D AS away),
        (s, goals) -> struct(
            s.home_log + ln(home_goals / goals) AS home_log,
            s.away_log + ln(away_goals / goals) AS away_log,
            s.home_fewer + exp(s.home_log) AS home_fewer,
            s.away_fewer + exp(s.away_log) AS away_fewer,
            s.home + exp(s.away_log) * greatest(1 - s.home_fewer - exp(s.home_log), 0D) AS home,
            s.draw + exp(s.home_log + s.away_log) AS draw,
            s.away + exp(s.home_log) * greatest(1 - s.away_fewer - exp(s.away_log), 0D) AS away))"""
    scored = fixtures.selectExpr(
        "*", f"{probabilities_sql} AS chances", "home_goals + away_goals AS total"
    )
    return scored.selectExpr(
        *fixtures.columns,
        *[f"chances.{outcome} AS p_{outcome}" for outcome in ("home", "draw", "away")],
        "1 - exp(-total) * (1 + total + total * total / 2) AS p_over",
    )


def forecast_goals(store: Store, fixtures: DataFrame) -> DataFrame:
    """Predict goals and probabilities for resolved fixtures between teams with stored strengths."""
    strength_cols = ["attack", "defence", "home_rate", "away_rate"]
    rated = join_both_sides(
        fixtures, store.read(TEAM_STRENGTHS), strength_cols, scope=["div_code"]
    )
    expected_goals = rated.filter("home IS NOT NULL AND away IS NOT NULL").selectExpr(
        "fixture_id",
        "home.home_rate * home.attack * away.defence AS home_goals",
        "away.away_rate * away.attack * home.defence AS away_goals",
    )
    return with_goal_probabilities(expected_goals)


def project_standings(
    totals: DataFrame, fixtures: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Project each team's points and position by adding its expected points from ``fixtures``.

    ``totals`` must cover one season. Fixtures are deduplicated by division, date and teams.
    """
    matches = (
        fixtures.filter("home_team <> away_team")
        .groupBy("div_code", "match_date", "home_team", "away_team")
        .agg(F.min("fixture_id").alias("fixture_id"))
        .join(forecast, "fixture_id")
    )
    unpivot_sql = (
        "stack(2, home_team, 3 * p_home + p_draw, away_team, 3 * p_away + p_draw)"
    )
    expected_points = (
        matches.selectExpr("div_code", f"{unpivot_sql} AS (team, points)")
        .groupBy("div_code", "team")
        .agg(F.count("*").alias("fixtures"), F.sum("points").alias("points"))
    )
    projected = materialize(
        totals.join(expected_points, ["div_code", "team"], "left")
        .fillna(0, ["fixtures", "points"])
        .withColumn("projected_pts", round_scaled("pts + points"))
        .select("div_code", "team", "p", "pts", "gd", "f", "fixtures", "projected_pts")
    )
    order = [F.desc("projected_pts"), *table_order()]
    return add_row_number(projected, ["div_code"], order, "projected_pos")


def _iterate_until_converged(
    sides: DataFrame, num_partitions: int, tolerance: float
) -> DataFrame:
    """Re-estimate each team against its opponents until all errors are within ``tolerance``.

    ``sides`` must have ``num_partitions`` partitions by ``block`` and is never reshuffled. Each
    iteration replicates a team's strength to the few blocks it plays in and combines one partial
    sum from each.
    """
    measures = {
        "scored": "scored",
        "conceded": "conceded",
        "due_for": "level * rate",
        "due_against": "level * opponent_rate",
    }
    estimates = [
        F.expr(
            f"{_shrinkage_ratio_sql('scored', 'due_for * defence', CLUB_PRIOR_GOALS)} AS new_attack"
        ),
        F.expr(
            f"{_shrinkage_ratio_sql('conceded', 'due_against * attack', CLUB_PRIOR_GOALS)} AS new_defence"
        ),
    ]
    updates = [
        f"{x} * pow(new_{x} / {x}, {_DAMPING_FACTOR}) AS {x}"
        for x in ("attack", "defence")
    ]
    error_sql = "greatest(abs(ln(new_attack / attack)), abs(ln(new_defence / defence))) AS error"
    weighted_sums = [
        F.expr(f"sum(weight * {value}) AS {name}") for name, value in measures.items()
    ]
    spark = sides.sparkSession
    join_keys = ["block", "opponent"]
    aggregated = (
        sides.groupBy(*join_keys, "team")
        .agg(*weighted_sums)
        .sortWithinPartitions(*join_keys)
    )
    with kept_in_place(aggregated) as matchups, joins_in_place(spark), temporary_tables(
        spark
    ) as save_temp:
        team_blocks = matchups.groupBy("team").agg(
            F.collect_set("block").alias("blocks")
        )
        strengths = save_temp(
            team_blocks.selectExpr("*", "1D AS attack", "1D AS defence")
        )
        while True:
            replicated = strengths.selectExpr(
                "explode(blocks) AS block", "team AS opponent", "attack", "defence"
            )
            joined = matchups.join(
                replicated.repartition(num_partitions, "block").hint("merge"), join_keys
            )
            estimated = joined.groupBy("team").agg(*estimates).join(strengths, "team")
            strengths = save_temp(
                estimated.selectExpr("team", "blocks", *updates, error_sql)
            )
            if strengths.filter(F.col("error") > tolerance).isEmpty():
                return materialize_as_table(strengths.drop("blocks", "error"))


def _shrinkage_ratio_sql(actual: str, expected: str, prior_goals: float) -> str:
    return f"(sum({actual}) + {prior_goals}) / (sum({expected}) + {prior_goals})"
