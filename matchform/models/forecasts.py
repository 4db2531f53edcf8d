"""Models trained on pre-match form: match outcome, match totals and rank weights.

To avoid leakage, a match's features come only from games on earlier dates. Its own statistics and
odds are not used.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.outcomes import HAS_RESULT, MARKET_RATES, MARKETS, match_total
from matchform.models import linear
from matchform.operators.backtests import unpivot_markets, pair_sides
from matchform.operators.board import BOARD_MARKETS
from matchform.operators.history import (
    FORM_MEASURES,
    compute_daily_history,
    with_form_rates,
    with_history,
)
from matchform.operators.standings import (
    RANKS,
    with_per_game_rates,
    rank_teams,
    build_total_aggregates,
)
from matchform.operators.team_results import (
    FORM_GAMES,
    SEASON_GAMES,
    get_latest_games,
    build_team_results,
)
from matchform.scaling.groups import max_group_rows, repartition_by_keys
from matchform.scaling.joins import join_as_of
from matchform.scaling.lineage import materialize, materialize_as_table
from matchform.schemas import DIVISION, TEAM
from matchform.sources.store import Store

OUTCOME_MODEL = "outcome_model"
OUTCOME_REPORT = "outcome_model_report"
TOTALS_MODEL = "totals_model"
TOTALS_REPORT = "totals_model_report"
TOTALS_MEANS = "totals_training_means"

OUTCOMES = {"H": "p_home", "D": "p_draw", "A": "p_away"}
# Scale of each team-minus-opponent margin, set to the size of a wide margin. Scaled margins are
# asinh-transformed, which is monotonic but stops one feed error from dominating a season.
MARGINS = {"goals": 4, "shots": 20, "shots_on_target": 10, "corners": 10}
OUTCOME_FEATURES = (*(f"{name}_edge" for name in MARGINS), "points_edge", "form_edge")
TOTALS_FEATURES = ("season_level", "division_level", "form_level")
# Prior weight, in games, used to shrink small-sample averages toward their baseline.
PRIOR_GAMES = 10

# Pairing needs one sort and no window, so a match day may be this multiple of the group row limit.
_DAY_FACTOR = 25
_SIDES = ("home", "away")
_WINDOWS = {"form": FORM_GAMES, "so_far": SEASON_GAMES}
# Each market's match total and its non-null indicator.
_TOTALS = {
    f"{market}_sum": f"bigint({market}) + {market}_opponent" for market in MARKETS
}
_TOTALS |= {
    f"{market}_games": f"int({_TOTALS[f'{market}_sum']} IS NOT NULL)"
    for market in MARKETS
}


def outcome_examples(matches: DataFrame) -> DataFrame:
    """Build home-minus-away features for decided matches between teams with a full form window."""
    measures = {
        name: f"asinh(coalesce(bigint({name}) - {name}_opponent, 0) / {scale})"
        for name, scale in MARGINS.items()
    }
    measures["points"] = "win - loss"
    results = build_team_results(matches, keep=("result_id", "ftr"))
    is_eligible = f"form.p = {FORM_GAMES} AND {HAS_RESULT}"
    sides = with_history(results, measures, _WINDOWS).filter(is_eligible)

    def build_edge_sql(window: str, measure: str) -> str:
        home, away = (
            f"{s}.{window}.{measure} / ({s}.{window}.p + {PRIOR_GAMES})" for s in _SIDES
        )
        return f"{home} - {away}"

    return pair_sides(sides, list(_WINDOWS), keep=["ftr"]).selectExpr(
        "result_id",
        "season",
        "ftr",
        *[f"{build_edge_sql('so_far', name)} AS {name}_edge" for name in measures],
        f"{build_edge_sql('form', 'goals')} AS form_edge",
    )


def score_outcomes(store: Store, examples: DataFrame) -> DataFrame:
    """Add home, draw and away probabilities from the stored outcome model."""
    probabilities = linear.class_probabilities(
        linear.read_weights(store.read(OUTCOME_MODEL))
    )
    return examples.withColumns(
        {name: probabilities[code] for code, name in OUTCOMES.items()}
    )


def learn_outcomes(store: Store, matches: DataFrame, test_season: str) -> DataFrame:
    """Fit on the seasons before ``test_season``, store the model, and predict that season.

    The stored report compares its log loss with a baseline that always predicts the training
    class frequencies.
    """
    examples = materialize(outcome_examples(matches))
    training = examples.filter(F.col("season") < test_season)
    model = linear.fit_logistic(training, OUTCOME_FEATURES, "ftr", list(OUTCOMES))
    store.replace(OUTCOME_MODEL, linear.weights_table(store.spark, model))

    scored = score_outcomes(store, examples.filter(F.col("season") == test_season))
    class_priors = training.selectExpr(
        *[f"(count_if(ftr = '{code}') + 1) / (count(1) + 3)" for code in OUTCOMES]
    ).first()

    def build_log_loss_sql(probabilities) -> str:
        cases = " ".join(
            f"WHEN '{code}' THEN {p}" for code, p in zip(OUTCOMES, probabilities)
        )
        return f"avg(-ln(CASE ftr {cases} END))"

    report = scored.selectExpr(
        "count(1) AS matches",
        f"{build_log_loss_sql(OUTCOMES.values())} AS log_loss",
        f"{build_log_loss_sql(f'{prior}D' for prior in class_priors)} AS baseline_log_loss",
    )
    store.replace(OUTCOME_REPORT, report)
    return scored.select("result_id", "ftr", *OUTCOMES.values())


def totals_examples(matches: DataFrame) -> DataFrame:
    """Build pre-match average-total features for each match and market in the tip backtest.

    The averages cover the whole division, both teams' seasons to date and their recent games.
    Unless a division has an oversized match day, pairing the sides and joining the division
    averages share one shuffle.
    """
    history = with_history(
        build_team_results(matches), FORM_MEASURES | _TOTALS, _WINDOWS
    )
    totals_only = {w: F.struct(*[f"{w}.{name}" for name in _TOTALS]) for w in _WINDOWS}
    sides = (
        with_form_rates(history)
        .filter(f"games = {FORM_GAMES}")
        .withColumns(totals_only)
    )
    day_keys = [*DIVISION, "match_date"]
    stat_cols = [*MARKETS, *MARKET_RATES, *_WINDOWS]
    division_means = materialize_as_table(_division_levels(matches, "1 PRECEDING"))
    max_daily_matches = max_group_rows(matches.sparkSession) * _DAY_FACTOR
    if division_means.filter(F.col("matches") > max_daily_matches).isEmpty():
        sides = repartition_by_keys(sides, *day_keys)
    pairs = pair_sides(sides, stat_cols, keep=["match_date"]).join(
        division_means, day_keys
    )
    return unpivot_markets(
        pairs, **{name: partial(_level, name) for name in TOTALS_FEATURES}
    )


def score_totals(store: Store, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` total, using the tip formula if a stored model or feature is missing."""
    predicted = F.col("formula")
    for market, weights in linear.read_weights(store.read(TOTALS_MODEL)).items():
        estimate = F.greatest(
            F.coalesce(linear.linear_score(weights), "formula"), F.lit(0.0)
        )
        predicted = F.when(F.col("market") == market, estimate).otherwise(predicted)
    return examples.withColumn("predicted", predicted)


def fit_totals(store: Store, training: DataFrame) -> None:
    """Fit and store one model per market on all the given materialized ``totals_examples``."""
    store.replace(
        TOTALS_MEANS, training.groupBy("market").agg(F.avg("actual").alias("mean"))
    )
    market_means = F.broadcast(store.read(TOTALS_MEANS))
    imputed = training.join(market_means, "market").withColumns(
        {name: F.coalesce(name, "mean") for name in TOTALS_FEATURES}
    )
    fits = linear.fit_ridge(
        imputed, TOTALS_FEATURES, "actual", 1.0, model=F.col("market")
    )
    models = {market: weights for market, (weights, _) in fits.items()}
    store.replace(TOTALS_MODEL, linear.weights_table(store.spark, models))


def score_fixtures(store: Store, board: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the stored models' predicted totals and the board's ``formula`` for rated fixtures.

    ``board`` must include each fixture's ``div_code``, and ``matches`` must cover one season.
    Features are taken as of the day before the fixture; undated fixtures use the latest values.
    A division with no earlier totals falls back to the training mean.
    """
    as_of_date = F.expr("coalesce(date_sub(match_date, 1), DATE '9999-12-31')")
    rated = board.filter("rank_diff IS NOT NULL").withColumn("match_date", as_of_date)
    division_means = _division_levels(matches, "CURRENT ROW").drop("season", "matches")
    fixtures = join_as_of(
        materialize(rated), division_means, ["div_code"], "match_date"
    )
    history = materialize(
        compute_daily_history(build_team_results(matches), _TOTALS, _WINDOWS)
    )
    for side in _SIDES:
        side_cols = [
            F.col("team").alias(f"{side}_team"),
            F.struct(*_WINDOWS).alias(side),
        ]
        side_history = history.select("div_code", "match_date", *side_cols)
        join_keys = ["div_code", f"{side}_team"]
        fixtures = join_as_of(
            materialize(fixtures), side_history, join_keys, "match_date"
        )
    for market, mean in store.read(TOTALS_MEANS).collect():
        fixtures = fixtures.fillna(mean, f"usual_{market}")
    market_structs = [
        F.struct(
            F.lit(name).alias("board_market"),
            F.lit(market).alias("market"),
            F.col(f"predicted_{name}").alias("formula"),
            *[_level(feature, market).alias(feature) for feature in TOTALS_FEATURES],
        )
        for name, market in BOARD_MARKETS.items()
    ]
    scored = score_totals(
        store, fixtures.select("fixture_id", F.inline(F.array(*market_structs)))
    )
    return scored.selectExpr(
        "fixture_id", "board_market AS market", "formula", "predicted"
    )


def learn_totals(store: Store, matches: DataFrame, test_season: str) -> DataFrame:
    """Fit and store per-market models on seasons before ``test_season``, and predict that season.

    The stored report compares their mean squared error with that of the tip formula.
    """
    examples = materialize_as_table(totals_examples(matches).drop("div_code"))
    fit_totals(store, examples.filter(F.col("season") < test_season))
    scored = score_totals(store, examples.filter(F.col("season") == test_season))
    report = scored.groupBy("market").agg(
        F.count("*").alias("matches"),
        F.expr("avg(pow(predicted - actual, 2)) AS squared_error"),
        F.expr("avg(pow(formula - actual, 2)) AS formula_squared_error"),
    )
    store.replace(TOTALS_REPORT, report)
    return scored.selectExpr(
        "result_id",
        "market",
        "try_cast(actual AS int) AS actual",
        "formula",
        "predicted",
    )


def rating_weights(matches: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Regress points per game over the latest ``games`` on the ranks from the preceding window.

    Ranks are scaled from 0 (best in the division) to 1 (worst), and the weights are fitted by
    ridge regression.
    """
    window_totals = materialize(
        get_latest_games(build_team_results(matches), 2 * games)
        .groupBy(*TEAM, (F.col("game_no") <= games).alias("is_latest"))
        .agg(*build_total_aggregates())
    )
    ranked = rank_teams(window_totals.filter("NOT is_latest"), keep=["p"])
    features = ranked.filter(f"p = {games:d} AND teams > 1").selectExpr(
        *TEAM, *[f"({rank} - 1) / (teams - 1) AS {rank}" for rank in RANKS]
    )
    targets = with_per_game_rates(window_totals.filter("is_latest")).select(
        *TEAM, "ppg"
    )
    fits = linear.fit_ridge(
        features.join(targets, list(TEAM)), RANKS, "ppg", 1.0, F.lit("ppg")
    )
    weights, example_count = fits.get("ppg", ({}, 0))
    table = linear.weights_table(matches.sparkSession, {"ppg": weights})
    return table.selectExpr("term", "weight", f"{example_count}L AS examples")


def _level(feature: str, market: str) -> Column:
    """Build one of the ``TOTALS_FEATURES`` from the division mean and both teams' histories."""
    if feature == "division_level":
        return F.col(f"usual_{market}")
    window = "form" if feature == "form_level" else "so_far"
    home, away = (
        f"(coalesce({side}.{window}.{market}_sum, 0) + {PRIOR_GAMES} * usual_{market})"
        f" / (coalesce({side}.{window}.{market}_games, 0) + {PRIOR_GAMES})"
        for side in _SIDES
    )
    return F.expr(f"({home} + {away}) / 2")


def _division_levels(matches: DataFrame, frame_end: str) -> DataFrame:
    """Compute each division's cumulative mean totals by match day, up to ``frame_end``.

    Means are null until the division has a total. The ``matches`` column counts that day only.
    """
    aggregates = [F.count("*").alias("matches")]
    select_exprs = ["matches"]
    window_spec = (
        f"PARTITION BY {', '.join(DIVISION)} ORDER BY match_date"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )
    for market in MARKETS:
        total = match_total(market)
        aggregates += [
            F.sum(total).alias(f"{market}_sum"),
            F.count(total).alias(f"{market}_games"),
        ]
        select_exprs.append(
            f"try_divide(sum({market}_sum) OVER ({window_spec}),"
            f" sum({market}_games) OVER ({window_spec})) AS usual_{market}"
        )
    by_day = matches.dropna(subset=["div_code", "match_date"]).groupBy(
        *DIVISION, "match_date"
    )
    return by_day.agg(*aggregates).selectExpr(*DIVISION, "match_date", *select_exprs)
