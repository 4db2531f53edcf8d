"""Team profiles built from season rates, for similarity search and playing-style clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.standings import with_per_game_rates, aggregate_team_totals
from matchform.operators.team_results import (
    SEASON_GAMES,
    get_last_n_games,
    build_team_results,
)
from matchform.scaling.lineage import materialize
from matchform.scaling.neighbours import nearest_neighbours
from matchform.schemas import TEAM
from matchform.sources.store import Store

PROFILE_FEATURES = (
    "g_pg",
    "ga_pg",
    "sh_pg",
    "sha_pg",
    "c_pg",
    "ca_pg",
    "fouls_pg",
    "yc_pg",
)
MIN_GAMES = 6
STYLE_PROFILES = "style_profiles"

_MIN_STDDEV = 1e-9


def build_season_profiles(matches: DataFrame) -> DataFrame:
    """Return standardised rates per team and season in the array column ``point``.

    Teams with fewer than ``MIN_GAMES`` games, or from feeds without shots or fouls, are excluded.
    """
    totals = aggregate_team_totals(
        get_last_n_games(build_team_results(matches), SEASON_GAMES)
    )
    eligible = with_per_game_rates(
        totals.filter(f"p >= {MIN_GAMES} AND sh > 0 AND fouls > 0")
    )
    rates = materialize(eligible.select(*TEAM, *PROFILE_FEATURES))
    moments = rates.selectExpr(
        *[f"array(avg({x}), stddev_pop({x}))" for x in PROFILE_FEATURES]
    ).first()
    standardised = [
        _z_score_sql(rate, *moment) for rate, moment in zip(PROFILE_FEATURES, moments)
    ]
    return rates.selectExpr(*TEAM, f"array({', '.join(standardised)}) AS point")


def find_similar_teams(
    profiles: DataFrame, k: int = 5, reach: float = 1.0
) -> DataFrame:
    """Find each team's ``k`` nearest neighbours among one season's profiles.

    The search is exact at any size. A ``reach`` below 1 trades some recall for speed.
    """
    points = profiles.select(F.struct("div_code", "team").alias("id"), "point")
    return nearest_neighbours(points, len(PROFILE_FEATURES), k, reach).selectExpr(
        "id.*",
        "neighbour_no",
        "other.div_code AS other_div",
        "other.team AS other_team",
        "distance",
    )


def cluster_team_styles(
    store: Store, profiles: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each profile's k-means ``style`` and centroid distance, and store the centroids."""
    if profiles.isEmpty():
        return profiles.selectExpr(
            *TEAM, "int(NULL) AS style", "double(NULL) AS distance"
        )
    vectors = profiles.withColumn("features", array_to_vector("point"))
    k_means = KMeans(
        predictionCol="style", k=num_clusters, seed=seed, maxIter=40, tol=0.01
    )
    clustered = k_means.fit(vectors).transform(vectors)
    means = [
        F.expr(f"avg(point[{i}]) AS {rate}") for i, rate in enumerate(PROFILE_FEATURES)
    ]
    store.replace(
        STYLE_PROFILES,
        clustered.groupBy("style").agg(F.count("*").alias("teams"), *means),
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - {rate}, 2)" for i, rate in enumerate(PROFILE_FEATURES)
    )
    centroids = F.broadcast(store.read(STYLE_PROFILES))
    return clustered.join(centroids, "style").selectExpr(
        *TEAM, "style", f"sqrt({squared_distance}) AS distance"
    )


def _z_score_sql(rate: str, mean: float | None, stddev: float | None) -> str:
    if stddev is None or stddev < _MIN_STDDEV:
        return f"{rate} - {rate}"
    return f"({rate} - {mean}D) / {stddev}D"
