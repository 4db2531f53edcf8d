"""Point-in-time backtests of tips and favourites, using only data available before each match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import week_start
from matchform.functions.numbers import round_scaled
from matchform.functions.outcomes import (
    HAS_RESULT,
    MARKET_RATES,
    MARKETS,
    expected_total,
    favourite_side,
)
from matchform.functions.text import strip_names
from matchform.operators import standings
from matchform.operators.board import join_both_sides
from matchform.operators.history import (
    forward_fill_weeks,
    with_pre_match_form,
    compute_weekly_form,
)
from matchform.operators.team_results import FORM_GAMES, build_team_results
from matchform.scaling.groups import Transform, max_group_rows, sort_partition_count
from matchform.scaling.joins import split_by_key_hashes
from matchform.scaling.lineage import materialize_as_table
from matchform.schemas import DIVISION

MAX_GAP_BUCKET = 10
# Array and map lookups are linear scans, so only use them for tables of up to this many teams.
MAX_MAPPED_TEAMS = 100

_DIVISION_WEEK_KEY = (*DIVISION, "week_start")


def pair_sides(
    sides: DataFrame, stat_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per match with ``home`` and ``away`` structs, dropping incomplete pairs."""
    struct_sql = f"struct({', '.join(stat_cols)})"
    return (
        sides.groupBy("result_id", *DIVISION, *keep)
        .agg(
            F.expr(f"first({struct_sql}) FILTER (WHERE venue = 'Home') AS home"),
            F.expr(f"first({struct_sql}) FILTER (WHERE venue = 'Away') AS away"),
        )
        .filter("home IS NOT NULL AND away IS NOT NULL")
    )


def unpivot_markets(pairs: DataFrame, **values) -> DataFrame:
    """Return one row per match and market with a non-null ``actual`` total and the tip ``formula``.

    Both side structs must contain the markets' counts and rates. ``values`` maps each extra column
    name to a function that builds the column for a given market.
    """
    market_structs = [
        F.struct(
            F.lit(market).alias("market"),
            F.expr(f"bigint(home.{market}) + away.{market} AS actual"),
            expected_total(market).alias("formula"),
            *[
                build_column(market).alias(name)
                for name, build_column in values.items()
            ],
        )
        for market in MARKETS
    ]
    unpivoted = pairs.select("result_id", *DIVISION, F.inline(F.array(*market_structs)))
    return unpivoted.filter("actual IS NOT NULL")


def backtest_tips(matches: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Measure tip accuracy per division and market, once both teams have played ``games`` games."""
    sides = with_pre_match_form(build_team_results(matches), games).filter(
        F.col("games") == games
    )
    return (
        unpivot_markets(pair_sides(sides, [*MARKETS, *MARKET_RATES]))
        .withColumn("error", F.expr("actual - bigint(formula)"))
        .groupBy(*DIVISION, "market")
        .agg(
            F.count("*").alias("tips"),
            F.expr("count_if(error >= 0) AS tips_reached"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
        )
    )


def backtest_ratings(matches: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute the favourites' wins and unit-stake returns per season and rating gap.

    Ratings come from the division's full form table as of the Monday of the match's week.
    """
    large_divisions, small_divisions = split_by_key_hashes(
        matches, DIVISION, _find_large_divisions(matches)
    )
    rating_gap = F.floor(round_scaled("abs(home.rating - away.rating)"))
    bets = (
        _rate_matches_colocated(small_divisions, games)
        .unionByName(_rate_matches_distributed(large_divisions, games))
        .withColumn("favourite", favourite_side("home.rating", "away.rating"))
        .filter("favourite IS NOT NULL")
        .select(
            "season",
            F.least(rating_gap, F.lit(MAX_GAP_BUCKET)).cast("int").alias("gap_band"),
            "ftr",
            F.expr("ftr = if(favourite = 'Home', 'H', 'A') AS won"),
            F.expr("if(favourite = 'Home', odds_home, odds_away) AS odds"),
        )
    )
    has_valid_odds = "odds > 1 AND odds < double('infinity')"
    return bets.groupBy("season", "gap_band").agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("favourite_wins"),
        F.expr("count_if(ftr = 'D') AS draws"),
        F.expr(f"count_if({has_valid_odds}) AS bets"),
        F.expr(f"sum(if(won AND {has_valid_odds}, odds, 0D)) AS returned"),
    )


def _find_large_divisions(matches: DataFrame) -> DataFrame:
    """Return the key hashes of divisions with too many teams for a map or games for one task."""
    divisions = build_team_results(matches).groupBy(F.xxhash64(*DIVISION).alias("hash"))
    sizes = divisions.agg(
        F.expr("count(DISTINCT hash(team)) AS teams"), F.expr("count(1) AS n")
    )
    large = sizes.filter(
        f"teams > {MAX_MAPPED_TEAMS} OR n > {max_group_rows(matches.sparkSession)}"
    )
    return materialize_as_table(large.select("hash"))


def _rate_matches_colocated(matches: DataFrame, games: int) -> DataFrame:
    """Return played matches with each side's rating in the ``home`` and ``away`` structs.

    Each division's games are colocated in one partition. Its much larger weekly tables are built,
    ranked and looked up within that partition, so they are never shuffled.
    """
    num_partitions = sort_partition_count(matches)
    played = _get_played_matches(matches)

    def repartition_by_division(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *DIVISION)

    rating_maps = (
        _compute_weekly_ratings(matches, games, repartition_by_division)
        .groupBy(*_DIVISION_WEEK_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(team, struct(rating)))) AS by_team"
            )
        )
        .groupBy(*DIVISION)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(week_start, by_team))) AS by_week"
            )
        )
    )
    team_map_sql = "try_element_at(by_week, week_start)"
    rating_exprs = [
        f"try_element_at({team_map_sql}, {side}_team) AS {side}"
        for side in ("home", "away")
    ]
    joined = repartition_by_division(played).join(
        rating_maps.hint("merge"), list(DIVISION)
    )
    return joined.selectExpr(*played.columns, *rating_exprs)


def _rate_matches_distributed(matches: DataFrame, games: int) -> DataFrame:
    """Return the same rows as ``_rate_matches_colocated`` for divisions of any size."""
    ratings = _compute_weekly_ratings(matches, games)
    return join_both_sides(
        _get_played_matches(matches), ratings, ["rating"], scope=_DIVISION_WEEK_KEY
    )


def _get_played_matches(matches: DataFrame) -> DataFrame:
    return (
        strip_names(matches)
        .filter(f"match_date IS NOT NULL AND {HAS_RESULT}")
        .withColumn("week_start", week_start("match_date"))
        .select(
            *_DIVISION_WEEK_KEY,
            "home_team",
            "away_team",
            "ftr",
            "odds_home",
            "odds_away",
        )
    )


def _compute_weekly_ratings(
    matches: DataFrame, games: int, repartition: Transform | None = None
) -> DataFrame:
    """Compute every team's rating as of the Monday of each week in which its division played."""
    metric_sources = standings.PERCENTAGES | standings.RATES
    totals = [
        metric_sources[metric]
        for metric in standings.ATTACK_METRICS + standings.DEFENCE_METRICS
    ]
    form = compute_weekly_form(build_team_results(matches), totals, games, repartition)
    weekly = forward_fill_weeks(
        form,
        _get_played_matches(matches).select(*_DIVISION_WEEK_KEY).distinct(),
        repartition,
    )
    return standings.rank_teams(
        weekly, _DIVISION_WEEK_KEY, gathered=repartition is not None
    )
