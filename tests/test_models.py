"""Test ratings against reference solutions and evaluate trained models on held-out results."""

import math
from collections import defaultdict
from datetime import date
from itertools import permutations
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.models import anomalies, forecasts, goals, profiles, ratings
from matchform.operators.standings import RANKS
from matchform.plans import (
    board_sql,
    history_sql,
    models,
    names_sql,
    results_sql,
    standings_sql,
)
from matchform.scaling import groups
from matchform.schemas import COUNT_COLUMNS, TEAM
from matchform.sources.store import Store
from matchform.sources.tables import read_season, read_source
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    select_columns,
    to_records,
    to_sorted_tuples,
)

VALID_RESULTS_SQL = f"""
    FROM ({results_sql.LATEST_RESULTS}) WHERE home_team <> away_team AND ftr IN ('H', 'D', 'A')"""


def expected_ratings(matches: list[dict]) -> list[dict]:
    rows = []
    for division, division_matches in brute_force.group_rows(
        matches, "season", "div_code"
    ).items():
        elo = brute_force.elo_ratings(division_matches)
        for team, strength in brute_force.colley_ratings(division_matches).items():
            outcomes = [
                "ADH".index(m["ftr"])
                for m in division_matches
                if m["home_team"] == team
            ]
            outcomes += [
                "HDA".index(m["ftr"])
                for m in division_matches
                if m["away_team"] == team
            ]
            record = {
                "games": len(outcomes),
                "wins": outcomes.count(2),
                "losses": outcomes.count(0),
            }
            key = dict(zip(TEAM, (*division, team)))
            rows.append({**key, **record, "elo": elo[team], "strength": strength})
    return rows


def standardised_profiles(data, condition: str = "true") -> dict[tuple, np.ndarray]:
    rows = data.sql(
        f"FROM ({standings_sql.SEASON_TABLE}) WHERE p >= 6 AND sh > 0 AND fouls > 0 AND {condition}"
    )
    features = np.array(
        [[row[name] for name in profiles.PROFILE_FEATURES] for row in rows]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    return {
        tuple(row[name] for name in TEAM): point for row, point in zip(rows, points)
    }


def test_elo_ratings_match_reference(spark, data):
    expected = select_columns(
        expected_ratings(data.sql(VALID_RESULTS_SQL)), *TEAM, "games", "elo"
    )
    assert_same_rows(models.elo_ratings(spark, data.path), expected)


def test_opponent_adjusted_ratings_match_reference(spark, data):
    expected = select_columns(
        expected_ratings(data.sql(VALID_RESULTS_SQL)),
        *TEAM,
        "games",
        "wins",
        "losses",
        "strength",
    )
    assert_same_rows(models.opponent_adjusted_ratings(spark, data.path), expected, 1e-9)


def test_ratings_handle_division_too_large_for_one_task(
    spark, data, crowded, monkeypatch
):
    monkeypatch.setattr(groups, "ARRAY_ROWS_FACTOR", 10)
    matches = data.sql(
        f"{VALID_RESULTS_SQL} AND season = '2425' AND div_code IN ('X1', 'X2')"
    )
    assert sum(
        match["div_code"] == "X1" for match in matches
    ) > 10 * groups.max_group_rows(spark)
    matches_df = create_df(spark, "match_results", matches)
    expected = expected_ratings(matches)
    assert_same_rows(
        ratings.compute_elo_ratings(matches_df),
        select_columns(expected, *TEAM, "games", "elo"),
        1e-10,
    )
    columns = (*TEAM, "games", "wins", "losses", "strength")
    assert_same_rows(
        ratings.compute_colley_ratings(matches_df),
        select_columns(expected, *columns),
        1e-9,
    )


def test_rating_weights_match_ridge_regression_solution(spark, data):
    last_twelve_sql = standings_sql.last_n_games_sql(standings_sql.TEAM_RESULTS, 12)
    prior_form_sql = f"FROM ({last_twelve_sql}) WHERE game_no > 6"
    examples = data.sql(f"""
        SELECT earlier.*, form.ppg AS target, count(*) OVER (PARTITION BY season, div_code) AS n
        FROM ({standings_sql.league_table_sql(prior_form_sql)}) earlier
        JOIN ({standings_sql.FORM_TABLE}) form USING (season, div_code, team)
        QUALIFY earlier.p = 6 AND n > 1""")
    features = [
        [1, *((row[rank] - 1) / (row["n"] - 1) for rank in RANKS)] for row in examples
    ]
    targets = [row["target"] for row in examples] + [0] * 10
    weights = np.linalg.lstsq(np.vstack([features, np.eye(11)[1:]]), targets)[
        0
    ].tolist()
    expected = [
        {"term": term, "weight": weight, "examples": len(examples)}
        for term, weight in zip(("intercept", *RANKS), weights)
    ]
    assert_same_rows(models.rating_weights(spark, data.path), expected, 1e-9)


def test_similar_teams_are_nearest_neighbours(spark, data):
    points = {
        key[1:]: p for key, p in standardised_profiles(data, "season = '2425'").items()
    }
    neighbours = brute_force.group_rows(
        to_records(models.similar_teams(spark, data.path)), "div_code", "team"
    )
    assert neighbours.keys() == points.keys()
    for team_key, rows in neighbours.items():
        distances = {
            key: math.dist(p, points[team_key])
            for key, p in points.items()
            if key != team_key
        }
        rows.sort(key=lambda row: row["neighbour_no"])
        neighbour_distances = [
            distances[row["other_div"], row["other_team"]] for row in rows
        ]
        assert [row["distance"] for row in rows] == pytest.approx(neighbour_distances)
        assert neighbour_distances == pytest.approx(sorted(distances.values())[:5])


def test_similar_teams_search_is_exact_across_cells(spark):
    points = np.random.default_rng(6).normal(
        size=(3000, len(profiles.PROFILE_FEATURES))
    )
    rows = [("X1", f"{index:04}", point) for index, point in enumerate(points.tolist())]
    teams_df = create_df(
        spark, "div_code string, team string, point array<double>", rows
    )
    assert to_sorted_tuples(
        profiles.find_similar_teams(teams_df), "team", "neighbour_no", "other_team"
    ) == [
        (f"{index:04}", rank, f"{neighbour:04}")
        for index, point in enumerate(points)
        for rank, neighbour in enumerate(
            np.linalg.norm(points - point, axis=1).argsort()[1:6], 1
        )
    ]


def test_team_styles_form_compact_clusters(spark, larger_data):
    points = standardised_profiles(larger_data)
    rows = models.team_styles(spark, larger_data.path).collect()
    assert sorted(row[:3] for row in rows) == sorted(points)
    features = np.array([points[row[:3]] for row in rows])
    styles = np.array([r.style for r in rows])
    assert set(styles) == set(range(6))
    centroids = np.array([features[styles == style].mean(axis=0) for style in range(6)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), styles]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances.tolist())
    assert (distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (assigned_distances**2).mean() <= 4.4


def test_outcome_model_beats_class_prior_baseline(spark, larger_data, tmp_path):
    store = Store(spark, tmp_path)
    matches_df = read_source(spark, larger_data.path, "match_results")
    predictions = to_records(forecasts.learn_outcomes(store, matches_df, "2425"))
    eligible_rows = larger_data.sql(f"""
        SELECT result_id, m.season, ftr FROM match_results m
        JOIN ({history_sql.PRE_MATCH_FORM}) USING (result_id)
        WHERE games = 6 AND ftr IN ('H', 'D', 'A') GROUP BY ALL HAVING count(*) = 2""")
    test_rows = select_columns(
        (row for row in eligible_rows if row["season"] == "2425"), "result_id", "ftr"
    )
    assert_same_rows(select_columns(predictions, "result_id", "ftr"), test_rows)
    for row in predictions:
        probabilities = [row[name] for name in forecasts.OUTCOMES.values()]
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) > 0

    train_labels = [row["ftr"] for row in eligible_rows if row["season"] < "2425"]
    class_priors = {
        label: train_labels.count(label) / len(train_labels) for label in "HDA"
    }
    log_loss = fmean(
        -math.log(row[forecasts.OUTCOMES[row["ftr"]]]) for row in predictions
    )
    baseline_loss = fmean(-math.log(class_priors[row["ftr"]]) for row in predictions)
    assert log_loss < 0.99 * baseline_loss
    report = store.read(forecasts.OUTCOME_REPORT).first()
    assert tuple(report) == pytest.approx(
        (len(predictions), log_loss, baseline_loss), rel=1e-4
    )


def test_totals_model_beats_formula_and_mean_baselines(spark, larger_data):
    predictions = to_records(models.match_totals_model(spark, larger_data.path))
    tips = larger_data.sql(history_sql.PAST_TIPS)
    columns = ("result_id", "market", "actual", "formula")
    test_rows = (tip for tip in tips if tip["season"] == "2425")
    assert_same_rows(
        select_columns(predictions, *columns), select_columns(test_rows, *columns)
    )
    for (market,), market_rows in brute_force.group_rows(predictions, "market").items():
        train_mean = fmean(
            t["actual"] for t in tips if t["market"] == market and t["season"] < "2425"
        )
        mse = fmean((row["predicted"] - row["actual"]) ** 2 for row in market_rows)
        assert mse < fmean((row["formula"] - row["actual"]) ** 2 for row in market_rows)
        assert mse < fmean((train_mean - row["actual"]) ** 2 for row in market_rows)


@pytest.mark.parametrize(
    "examples", [forecasts.outcome_examples, forecasts.totals_examples]
)
def test_features_do_not_leak_same_day_or_future_data(spark, data, examples):
    matches_df = read_season(spark, data.path, "2425")
    perturbed_df = matches_df.withColumns(
        {
            x: F.expr(f"if(match_date >= '2025-02-02', {x} * 2 + 1, {x})")
            for x in COUNT_COLUMNS
        }
    )
    ids_to_cutoff_df = matches_df.filter("match_date <= '2025-02-02'").select(
        "result_id"
    )
    assert_same_rows(
        *(
            examples(df).drop("actual").join(ids_to_cutoff_df, "result_id")
            for df in (perturbed_df, matches_df)
        )
    )


def test_models_fall_back_to_baselines_without_training_data(spark, data, tmp_path):
    store = Store(spark, tmp_path)
    matches_df = read_season(spark, data.path, "2425")
    probabilities = to_sorted_tuples(
        forecasts.learn_outcomes(store, matches_df, "2425"),
        "p_home",
        "p_draw",
        "p_away",
    )
    assert probabilities and np.allclose(probabilities, 1 / 3)
    totals = forecasts.learn_totals(store, matches_df, "2425").collect()
    assert totals and all(row.predicted == row.formula for row in totals)


def test_goal_model_beats_mean_baseline_on_future_results(spark, larger_data):
    predictions = to_records(models.fixture_goal_model(spark, larger_data.path))
    rated_fixtures_sql = f"SELECT fixture_id FROM ({board_sql.FIXTURE_BOARD}) WHERE rank_diff IS NOT NULL"
    assert_same_rows(
        select_columns(predictions, "fixture_id"), larger_data.sql(rated_fixtures_sql)
    )
    statement = f"""
        SELECT avg((home_goals - fthg) ** 2 + (away_goals - ftag) ** 2) AS model,
            avg((home_mean - fthg) ** 2 + (away_mean - ftag) ** 2) AS baseline
        FROM forecast JOIN ({names_sql.RESOLVED_FIXTURES}) USING (fixture_id)
        JOIN ({results_sql.LATEST_UPDATES}) USING (div_code, match_date, home_team, away_team),
            (SELECT avg(fthg) AS home_mean, avg(ftag) AS away_mean
             FROM ({results_sql.LATEST_RESULTS}) WHERE fthg >= 0 AND ftag >= 0)
        WHERE NOT voided"""
    [errors] = larger_data.sql(statement, forecast=predictions)
    assert errors["model"] < 0.99 * errors["baseline"]


def test_fit_strengths_converges_without_clipping_outliers(spark):
    def build_season(division: str, winning_goals: int) -> list[dict]:
        pairings = enumerate(
            permutations([f"{division} {team}" for team in "ABCD"], 2), 1
        )
        return [
            dict(
                season="2425",
                div_code=division,
                match_date=date(2025, 1, day),
                ftag=int(day > 1),
            )
            | dict(
                home_team=home, away_team=away, fthg=winning_goals if day == 1 else 1
            )
            for day, (home, away) in pairings
        ]

    matches_df = create_df(
        spark,
        "match_results",
        build_season("X", 1) + build_season("Y", 20) + build_season("Z", 21),
    )
    teams_df = create_df(
        spark, "div_code string, team string", [(x, f"{x} A") for x in "XYZ"]
    )
    fits = [
        goals.fit_strengths(matches_df, teams_df, tolerance)
        for tolerance in (goals.TOLERANCE, 1e-4)
    ]
    default_attack, precise_attack = (
        [attack for _, attack in to_sorted_tuples(fit, "team", "attack")]
        for fit in fits
    )
    assert default_attack[0] < 1.2 < default_attack[1] < default_attack[2]
    assert default_attack == pytest.approx(precise_attack, rel=goals.TOLERANCE)


def test_models_do_not_clip_extreme_counts(spark, tmp_path):
    def build_matches(first_match_goals: int):
        return create_df(
            spark,
            "match_results",
            [
                dict(
                    result_id=day,
                    season="2324",
                    div_code="X1",
                    match_date=date(2024, 1, day),
                )
                | dict(home_team="A", away_team="B", fthg=home_goals, ftag=0, ftr="H")
                for day, home_goals in enumerate(
                    [first_match_goals, 1, 1, 1, 1, 1, 2, 100], 1
                )
            ],
        )

    goal_edges = [
        to_sorted_tuples(forecasts.outcome_examples(build_matches(n)), "goals_edge")[0]
        for n in (30, 31)
    ]
    assert goal_edges[0] < goal_edges[1]
    examples_df = forecasts.totals_examples(build_matches(31))
    assert to_sorted_tuples(examples_df, "actual", "division_level") == [
        (2, 36 / 6),
        (100, 38 / 7),
    ]
    store = Store(spark, tmp_path)
    forecasts.fit_totals(store, examples_df)
    predictions = forecasts.score_totals(store, examples_df).collect()
    assert fmean(row.predicted for row in predictions) == pytest.approx(51)


def test_stored_models_beat_formula_baseline_on_fixtures(spark, larger_data, tmp_path):
    predictions = to_records(
        models.score_fixtures(spark, larger_data.path, root=str(tmp_path))
    )
    formulas = larger_data.sql(f"""
        SELECT fixture_id, replace(market, 'predicted_', '') AS market, formula
        FROM (UNPIVOT ({board_sql.FIXTURE_BOARD}) ON COLUMNS('predicted_.*')
              INTO NAME market VALUE formula)""")
    assert_same_rows(
        select_columns(predictions, "fixture_id", "market", "formula"), formulas
    )
    statement = f"""
        SELECT avg((predicted - actual) ** 2) AS model, avg((formula - actual) ** 2) AS formula
        FROM scored JOIN ({board_sql.SETTLED_TIPS}) USING (fixture_id, market) GROUP BY market"""
    errors = larger_data.sql(statement, scored=predictions)
    assert len(errors) == 4 and all(
        error["model"] < error["formula"] for error in errors
    )
    rescored_df = models.score_fixtures(
        spark, larger_data.path, root=str(tmp_path), train=False
    )
    assert_same_rows(rescored_df, predictions)
    assert Store(spark, tmp_path).superseded_folders() == []


def test_goal_probabilities_match_independent_poisson_model(spark):
    means = [(1.5, 1.1), (0.01, 0.02), (0.2, 9.0), (40.0, 3.0), (900.0, 880.0)]
    probabilities_df = goals.with_goal_probabilities(
        create_df(spark, "home_goals double, away_goals double", means)
    )
    counts = np.arange(1500)
    log_factorials = np.array([math.lgamma(count + 1) for count in counts])
    for row in probabilities_df.collect():
        joint_pmf = np.outer(
            *(np.exp(counts * math.log(m) - m - log_factorials) for m in row[:2])
        )
        p_over = joint_pmf[np.add.outer(counts, counts) >= 3].sum()
        expected = (
            np.tril(joint_pmf, -1).sum(),
            joint_pmf.trace(),
            np.triu(joint_pmf, 1).sum(),
            p_over,
        )
        assert row[2:] == pytest.approx(expected, abs=1e-7)


def test_projected_standings_add_expected_points(spark, data):
    predictions = {
        row.fixture_id: row
        for row in models.fixture_goal_model(spark, data.path).collect()
    }
    fixtures = data.sql(
        f"FROM ({names_sql.RESOLVED_FIXTURES}) WHERE home_team <> away_team"
    )
    expected_points = defaultdict(list)
    match_key = ("div_code", "home_team", "away_team", "match_date")
    for (division, home, away, _), [fixture, *_] in brute_force.group_rows(
        fixtures, *match_key
    ).items():
        if prediction := predictions.get(fixture["fixture_id"]):
            expected_points[division, home].append(
                3 * prediction.p_home + prediction.p_draw
            )
            expected_points[division, away].append(
                3 * prediction.p_away + prediction.p_draw
            )

    rows = to_records(models.projected_standings(spark, data.path))
    totals_sql = f"FROM ({standings_sql.team_totals_sql(standings_sql.TEAM_RESULTS)}) WHERE season = '2425'"
    columns = ("div_code", "team", "p", "pts")
    assert_same_rows(
        select_columns(rows, *columns), select_columns(data.sql(totals_sql), *columns)
    )
    for row in rows:
        fixture_points = expected_points[row["div_code"], row["team"]]
        assert row["fixtures"] == len(fixture_points)
        assert row["projected_pts"] == pytest.approx(
            row["pts"] + sum(fixture_points), abs=0.005001
        )
    for table in brute_force.group_rows(rows, "div_code").values():
        table.sort(
            key=itemgetter("projected_pts", "pts", "gd", "f", "team"), reverse=True
        )
        assert [row["projected_pos"] for row in table] == list(range(1, len(table) + 1))


def test_injected_feed_errors_rank_as_top_anomalies(spark):
    rng = np.random.default_rng(5)
    matches = [
        {"result_id": i, "season": "2425", "div_code": "X1"}
        | dict(
            zip(
                ("home_team", "away_team"),
                rng.choice(list("ABCDEFGH"), 2, replace=False),
            )
        )
        | dict(
            zip(
                ("fthg", "ftag", "hsh", "ash", "ac"), rng.poisson([1.5, 1.2, 12, 11, 5])
            )
        )
        for i in range(300)
    ]
    matches[10]["hsh"], matches[20]["ac"], matches[30]["ftag"] = 120, -5, 14
    anomalies_df = anomalies.unusual_results(create_df(spark, "match_results", matches))
    assert to_sorted_tuples(
        anomalies_df, "review_no", "result_id", "statistic", "observed"
    ) == [
        (1, 20, "away_corners", -5),
        (2, 10, "home_shots", 120),
        (3, 30, "away_goals", 14),
    ]
