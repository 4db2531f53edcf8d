"""Match previews: recent results, team comparisons, tips and head-to-head records.

Teams are looked up by name only, so any pairing can be previewed, whether or not it is scheduled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.outcomes import expected_total, result_letter
from matchform.functions.text import strip_names
from matchform.operators.board import join_both_sides
from matchform.operators.result_quality import get_latest_results
from matchform.operators.standings import with_per_game_rates, aggregate_team_totals
from matchform.operators.team_results import get_latest_games, form_string_agg
from matchform.scaling.joins import join_as_of, join_lookup
from matchform.scaling.lineage import materialize

RECENT_GAMES = 8
SEASON_TEAM_KEY = ("season", "team")
# Statistics used in team comparisons. Red cards are a total; the rest are per-game rates.
COMPARISON_STATS = (
    *("ppg", "g_pg", "ga_pg", "gd_pg", "yc_pg", "yca_pg", "rc"),
    *("sh_pg", "sha_pg", "sht_pg", "shta_pg", "c_pg", "ca_pg"),
)
COMPARISON_COLUMNS = tuple(
    f"{side}_{name}" for side in ("home", "away") for name in COMPARISON_STATS
)
TIP_MARKETS = ("shots_on_target", "yellow_cards", "corners")
TIP_COLUMNS = tuple(f"tip_{market}" for market in TIP_MARKETS)
MATCH_TOTAL_STATS = ("shots", "shots_on_target", "corners", "yellow_cards")
SCORELINE_COLUMNS = (
    *("match_date", "home_team", "home_goals", "away_goals", "away_team", "letter"),
    *(f"total_{name}" for name in MATCH_TOTAL_STATS),
)


def with_scoreline(results: DataFrame) -> DataFrame:
    """Add the home team, home goals, away goals and away team to team results."""
    return results.selectExpr(
        "*",
        "if(venue = 'Home', team, opponent) AS home_team",
        "if(venue = 'Home', goals, goals_opponent) AS home_goals",
        "if(venue = 'Home', goals_opponent, goals) AS away_goals",
        "if(venue = 'Home', opponent, team) AS away_team",
    )


def with_match_totals(results: DataFrame) -> DataFrame:
    """Add both teams' combined shots, shots on target, corners and yellow cards."""
    return results.selectExpr(
        "*",
        *[
            f"try_add({name}, {name}_opponent) AS total_{name}"
            for name in MATCH_TOTAL_STATS
        ],
    )


def get_recent_results(form_results: DataFrame, limit: int = RECENT_GAMES) -> DataFrame:
    """Return the latest ``limit`` form results per season and team name, across divisions."""
    recent_games = get_latest_games(
        form_results, limit, SEASON_TEAM_KEY, name="recent_no", scanned=False
    )
    scorelines = with_match_totals(with_scoreline(recent_games)).withColumn(
        "letter", result_letter()
    )
    return scorelines.selectExpr(
        "season", "team", "recent_no", "result_id", *SCORELINE_COLUMNS
    )


def compute_form_statistics(form_results: DataFrame) -> DataFrame:
    """Compute the comparison statistics per team and division. No ranking is required."""
    return with_per_game_rates(aggregate_team_totals(form_results)).selectExpr(
        "div_code", "team", *COMPARISON_STATS
    )


def team_stats(df: DataFrame, teams: DataFrame | Sequence[str]) -> DataFrame:
    """Filter to ``teams``, given as a list of names or a DataFrame with a ``team`` column."""
    if isinstance(teams, DataFrame):
        return join_lookup(df, teams.select("team"), ["team"], "left_semi").select(
            df.columns
        )
    return df.filter(F.col("team").isin(list(teams)))


def deduplicate_team_statistics(statistics: DataFrame) -> DataFrame:
    """Deduplicate statistics by team name, keeping the row with the lowest division code."""
    lowest_division_stats = F.expr(
        f"min_by(struct({', '.join(COMPARISON_STATS)}), div_code) AS lowest"
    )
    return (
        statistics.groupBy("team").agg(lowest_division_stats).select("team", "lowest.*")
    )


def compare_teams(pairs: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Join ``team_stats``, which has one row per ``team``, to both sides of each pair."""
    stat_columns = [column for column in team_stats.columns if column != "team"]
    return join_both_sides(pairs, team_stats, stat_columns).selectExpr(
        "*",
        *[
            f"{side}.{x} AS {side}_{x}"
            for side in ("home", "away")
            for x in stat_columns
        ],
    )


def with_match_tips(comparisons: DataFrame) -> DataFrame:
    """Add expected match totals, truncated to integers, to the output of ``compare_teams``."""
    return comparisons.withColumns(
        {
            f"tip_{market}": expected_total(market).try_cast("int")
            for market in TIP_MARKETS
        }
    )


def build_match_previews(pairs: DataFrame, form_results: DataFrame) -> DataFrame:
    """Build the form strings, comparison and tips for each pair from one season's form results."""
    form_strings = (
        get_recent_results(form_results)
        .groupBy("season", "team")
        .agg(form_string_agg("recent_no", F.col("letter")).alias("form"))
    )
    team_stats = deduplicate_team_statistics(
        compute_form_statistics(form_results)
    ).join(form_strings.drop("season"), "team")
    previews = with_match_tips(compare_teams(pairs, team_stats)).fillna(
        "", ["home_form", "away_form"]
    )
    return previews.selectExpr(
        *pairs.columns, "home_form", "away_form", *COMPARISON_COLUMNS, *TIP_COLUMNS
    )


def unpivot_teams(pairs: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each pair to one row per ``side`` with a non-empty ``team``, plus the ``keep`` columns."""
    stack_expr = "stack(2, 'Home', home_team, 'Away', away_team) AS (side, team)"
    return pairs.selectExpr(*keep, stack_expr).filter("team <> ''")


def get_preview_scorelines(
    pairs: DataFrame, form_results: DataFrame, pair_id: str
) -> DataFrame:
    """Return both teams' recent scorelines and match totals for each pair."""
    scorelines = unpivot_teams(pairs, pair_id).join(
        get_recent_results(form_results), "team"
    )
    return scorelines.selectExpr(
        pair_id, "side", "team", "recent_no", *SCORELINE_COLUMNS
    )


def compute_head_to_head(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record, at either venue, before each resolved fixture.

    Running totals are computed by date for each pair of teams, then as-of joined to each fixture
    on the day before the match.
    """
    pair_key = {
        "first": F.expr(
            "if(home_team <> away_team, least(home_team, away_team), NULL)"
        ),
        "second": F.expr("greatest(home_team, away_team)"),
    }
    aggregates = {
        "meetings": "count(1)",
        "first_wins": "count_if(if(home_team = first, fthg > ftag, fthg < ftag))",
        "second_wins": "count_if(if(home_team = first, fthg < ftag, fthg > ftag))",
        "goals": "sum(bigint(fthg) + ftag)",
    }
    cumulative_window = "PARTITION BY first, second ORDER BY day"
    keyed_fixtures = materialize(
        fixtures.withColumns({**pair_key, "day": F.date_sub("match_date", 1)})
    )
    fixture_pairs = keyed_fixtures.select(*pair_key).distinct()
    meetings = join_lookup(
        strip_names(matches).withColumns(pair_key),
        fixture_pairs,
        list(pair_key),
        "left_semi",
    )
    running_totals = (
        get_latest_results(meetings, ["fthg", "ftag"], scanned=False)
        .dropna(subset=["fthg", "ftag"])
        .withColumns(pair_key)
        .groupBy(*pair_key, F.col("match_date").alias("day"))
        .agg(
            *[
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            ]
        )
        .selectExpr(
            *pair_key,
            "day",
            "day AS last_met",
            *[
                f"sum({name}) OVER ({cumulative_window}) AS {name}"
                for name in aggregates
            ],
        )
    )
    head_to_head = join_as_of(
        keyed_fixtures, running_totals, list(pair_key), "day"
    ).fillna(0, list(aggregates))
    return head_to_head.selectExpr(
        "fixture_id",
        "home_team",
        "away_team",
        "meetings",
        "if(home_team = first, first_wins, second_wins) AS home_side_wins",
        "meetings - first_wins - second_wins AS draws",
        "if(home_team = first, second_wins, first_wins) AS away_side_wins",
        "try_divide(goals, meetings) AS mean_goals",
        "last_met",
    )
