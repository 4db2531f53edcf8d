"""Queries for team ratings and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from matchform.models import anomalies, forecasts, goals, profiles, ratings
from matchform.operators.result_quality import get_decided_matches
from matchform.operators.standings import aggregate_team_totals
from matchform.operators.team_results import build_team_results
from matchform.plans.board import unordered_board
from matchform.plans.names import resolved_fixtures
from matchform.scaling.lineage import materialize_as_table
from matchform.schemas import CURRENT_SEASON
from matchform.sources.store import Store
from matchform.sources.tables import read_season, read_source


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating after its latest match of the season."""
    return ratings.compute_elo_ratings(
        get_decided_matches(read_source(spark, data_dir, "match_results"))
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings from match outcomes, solved jointly for the teams in each division."""
    return ratings.compute_colley_ratings(
        get_decided_matches(read_source(spark, data_dir, "match_results"))
    )


def similar_teams(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON, reach: float = 1.0
) -> DataFrame:
    """Find each team's five nearest neighbours by season profile, across all leagues."""
    team_profiles = profiles.build_season_profiles(read_season(spark, data_dir, season))
    return profiles.find_similar_teams(team_profiles, reach=reach)


def team_styles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster the teams' season profiles into six playing styles."""
    matches = read_source(spark, data_dir, "match_results")
    return profiles.cluster_team_styles(
        Store(spark, root), profiles.build_season_profiles(matches)
    )


def outcome_model(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and predict home, draw and away probabilities for ``season``."""
    matches = read_source(spark, data_dir, "match_results")
    return forecasts.learn_outcomes(Store(spark, root), matches, season)


def match_totals_model(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and predict totals for ``season``, alongside the tip formula."""
    matches = read_source(spark, data_dir, "match_results")
    return forecasts.learn_totals(Store(spark, root), matches, season)


def score_fixtures(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict match totals for each rated fixture, reusing stored models if ``train`` is false."""
    store = Store(spark, root)
    if train:
        matches = read_source(spark, data_dir, "match_results")
        prior_season_matches = matches.filter(matches["season"] < season)
        examples = forecasts.totals_examples(prior_season_matches)
        training_data = examples.select("market", "actual", *forecasts.TOTALS_FEATURES)
        forecasts.fit_totals(store, materialize_as_table(training_data))
    board = unordered_board(spark, data_dir, season)
    return forecasts.score_fixtures(store, board, read_season(spark, data_dir, season))


def rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well each of the rating's ten component ranks predicts the next six games."""
    return forecasts.rating_weights(read_source(spark, data_dir, "match_results"))


def fixture_goal_model(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Predict expected goals and outcome probabilities for fixtures where both teams are rated."""
    store = Store(spark, root)
    goals.learn_strengths(store, read_source(spark, data_dir, "match_results"), season)
    return goals.forecast_goals(store, resolved_fixtures(spark, data_dir))


def projected_standings(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    root: str | None = None,
) -> DataFrame:
    """Project the standings after the listed fixtures, using the goal model."""
    totals = aggregate_team_totals(
        build_team_results(read_season(spark, data_dir, season))
    )
    forecast = fixture_goal_model(spark, data_dir, season, root)
    return goals.project_standings(totals, resolved_fixtures(spark, data_dir), forecast)


def unusual_results(
    spark: SparkSession, data_dir: str, min_surprise: float = anomalies.MIN_SURPRISE
) -> DataFrame:
    """Flag matches with outlier statistics as possible feed errors, most anomalous first."""
    return anomalies.unusual_results(
        read_source(spark, data_dir, "match_results"), min_surprise
    )
