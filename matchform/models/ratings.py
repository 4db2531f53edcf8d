"""Opponent-adjusted ratings: Elo (sequential updates) and Colley (one system over all matches).

Both take the output of ``get_decided_matches`` and rate each season and division independently.
Normal-sized divisions are solved in memory, in batches within tasks. Divisions too large for one
task are solved with iterative joins.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.scaling.groups import solve_by_group
from matchform.scaling.lineage import materialize_as_table
from matchform.schemas import DIVISION, MATCH_KEY, TEAM

ELO_INITIAL_RATING = 1500
ELO_K_FACTOR = 20
ELO_SCALE = 400
TOLERANCE = 1e-9

_TEAM_SCHEMA = "season string, div_code string, team string, games bigint"
_HOME_SCORE = "CASE ftr WHEN 'H' THEN 1D WHEN 'D' THEN 0.5D ELSE 0D END AS score"


def compute_elo_ratings(decided_matches: DataFrame) -> DataFrame:
    """Compute each team's final Elo rating. Matches on the same date use start-of-day ratings."""
    matches = decided_matches.selectExpr(*MATCH_KEY, _HOME_SCORE)
    schema = f"{_TEAM_SCHEMA}, elo double"
    return solve_by_group(
        matches, DIVISION, _compute_elo_in_memory, schema, _compute_elo_distributed
    )


def compute_colley_ratings(decided_matches: DataFrame) -> DataFrame:
    """Compute each team's ``strength`` by Colley's matrix method; each division averages 0.5.

    For every team, (2 + games) * strength - its opponents' strengths = 1 + (wins - losses) / 2.
    The conjugate gradient solver runs until every residual is within ``TOLERANCE``. The matrix is
    diagonally dominant by 2, so each strength is then accurate to half that tolerance.
    """
    matches = decided_matches.selectExpr(
        *DIVISION, "home_team", "away_team", _HOME_SCORE
    )
    schema = f"{_TEAM_SCHEMA}, wins bigint, losses bigint, strength double"
    return solve_by_group(
        matches,
        DIVISION,
        _compute_colley_in_memory,
        schema,
        _compute_colley_distributed,
    )


def _index_teams(matches: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return a batch's teams with game counts, and each match's home and away team indices."""
    by_team = pd.concat(
        [
            matches[[*DIVISION, side]].set_axis(TEAM, axis=1)
            for side in ("home_team", "away_team")
        ]
    ).groupby(list(TEAM), sort=False)
    home, away = by_team.ngroup().to_numpy().reshape(2, -1)
    return by_team.size().reset_index(name="games"), home, away


def _assign_team_ids(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return teams with a surrogate ``id`` and matches keyed by it, to avoid shuffling strings."""
    names = matches.selectExpr(
        *DIVISION, "stack(2, home_team, away_team) AS team"
    ).distinct()
    teams = materialize_as_table(
        names.withColumn("id", F.monotonically_increasing_id())
    )
    for side in ("home", "away"):
        join_keys = [*DIVISION, f"{side}_team"]
        matches = matches.join(teams.toDF(*join_keys, side), join_keys)
    return teams, matches.drop(*DIVISION, "home_team", "away_team")


def _compute_elo_in_memory(matches: pd.DataFrame) -> pd.DataFrame:
    teams, home, away = _index_teams(matches)
    score = matches["score"].to_numpy()
    elo = np.full(len(teams), float(ELO_INITIAL_RATING))
    for _, day_rows in sorted(matches.groupby("match_date").indices.items()):
        expected = 1 / (
            1 + 10 ** ((elo[away[day_rows]] - elo[home[day_rows]]) / ELO_SCALE)
        )
        gain = ELO_K_FACTOR * (score[day_rows] - expected)
        np.add.at(elo, home[day_rows], gain)
        np.subtract.at(elo, away[day_rows], gain)
    return teams.assign(elo=elo)


def _compute_elo_distributed(matches: DataFrame) -> DataFrame:
    """Solve for all rating gains by fixed-point iteration, instead of one job per match day.

    Each iteration sums the current gains into every team's start-of-day ratings, then recomputes
    the gains from those. After n iterations the first n days are exact. A gain depends only weakly
    on any single earlier gain, so a full season converges in about a dozen iterations.
    """

    def unpivot_gains(state: DataFrame) -> DataFrame:
        return state.selectExpr(
            "match_date", "stack(2, home, gain, away, -gain) AS (id, gain)"
        )

    prior_days_window = "PARTITION BY id ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    gain_sql = f"{ELO_K_FACTOR} * (score - 1 / (1 + pow(10, (away_lead - home_lead) / {ELO_SCALE})))"
    teams, matches = _assign_team_ids(matches)
    state = materialize_as_table(
        matches.selectExpr("*", f"{ELO_K_FACTOR} * (score - 0.5D) AS gain")
    )
    for _ in range(state.select("match_date").distinct().count() - 1):
        cumulative_gains = (
            unpivot_gains(state)
            .groupBy("id", "match_date")
            .agg(F.sum("gain").alias("gain"))
            .selectExpr(
                "id", "match_date", f"coalesce(sum(gain) OVER ({prior_days_window}), 0)"
            )
        )
        for side in ("home", "away"):
            state = state.join(
                cumulative_gains.toDF(side, "match_date", f"{side}_lead"),
                [side, "match_date"],
            )
        state = materialize_as_table(
            state.selectExpr(
                *matches.columns,
                f"{gain_sql} AS gain",
                f"abs({gain_sql} - gain) AS change",
            )
        )
        if state.where(F.col("change") > TOLERANCE).isEmpty():
            break
    aggregates = [
        F.count("*").alias("games"),
        (ELO_INITIAL_RATING + F.sum("gain")).alias("elo"),
    ]
    return teams.join(unpivot_gains(state).groupBy("id").agg(*aggregates), "id").drop(
        "id"
    )


def _compute_colley_in_memory(matches: pd.DataFrame) -> pd.DataFrame:
    teams, home, away = _index_teams(matches)

    def sum_by_team(home_values: np.ndarray, away_values: np.ndarray) -> np.ndarray:
        return np.bincount(home, home_values, len(teams)) + np.bincount(
            away, away_values, len(teams)
        )

    score = matches["score"].to_numpy()
    diagonal = 2.0 + teams["games"].to_numpy()
    wins = sum_by_team(score == 1, score == 0)
    losses = sum_by_team(score == 0, score == 1)
    strength = np.full(len(teams), 0.5)
    residual = (wins - losses) / 2
    direction = residual / diagonal
    while np.abs(residual).max() > TOLERANCE:
        matvec = diagonal * direction - sum_by_team(direction[away], direction[home])
        rho = residual @ (residual / diagonal)
        alpha = rho / (direction @ matvec)
        strength = strength + alpha * direction
        residual = residual - alpha * matvec
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    return teams.assign(
        wins=wins.astype("int64"), losses=losses.astype("int64"), strength=strength
    )


def _compute_colley_distributed(matches: DataFrame) -> DataFrame:
    """Run the conjugate gradient solver with vectors as columns: a join and five sums per step."""
    teams, matches = _assign_team_ids(matches)
    unpivot_sql = (
        "stack(2, home, away, score, away, home, 1 - score) AS (id, opponent, score)"
    )
    games = materialize_as_table(matches.selectExpr(unpivot_sql))
    team_records = games.groupBy("id").agg(
        F.count("*").alias("games"),
        F.expr("count_if(score = 1) AS wins"),
        F.expr("count_if(score = 0) AS losses"),
    )
    state = materialize_as_table(
        team_records.selectExpr(
            "*",
            "0.5D AS strength",
            "(wins - losses) / 2 AS residual",
            "(wins - losses) / 2 / (2 + games) AS direction",
        )
    )
    while True:
        opponent_sums = (
            games.join(state.select("id", "direction"), "id")
            .groupBy(F.col("opponent").alias("id"))
            .agg(F.sum("direction").alias("faced"))
        )
        matvec = F.expr("(2 + games) * direction - faced")
        state = materialize_as_table(
            state.join(opponent_sums, "id").withColumn("effect", matvec)
        )
        max_residual, rho, curvature, cross_term, matvec_norm_sq = state.selectExpr(
            "max(abs(residual))",
            "sum(residual * residual / (2 + games))",
            "sum(direction * effect)",
            "sum(residual * effect / (2 + games))",
            "sum(effect * effect / (2 + games))",
        ).first()
        if max_residual <= TOLERANCE:
            return teams.join(
                state.select(*team_records.columns, "strength"), "id"
            ).drop("id")
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq) / rho
        residual_sql = f"(residual - {alpha}D * effect)"
        state = state.selectExpr(
            *team_records.columns,
            f"strength + {alpha}D * direction AS strength",
            f"{residual_sql} AS residual",
            f"{residual_sql} / (2 + games) + {beta}D * direction AS direction",
        )
