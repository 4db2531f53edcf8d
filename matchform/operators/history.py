"""Historical team metrics: pre-match form, weekly standings, streaks and division changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.dates import week_start
from matchform.functions.outcomes import MARKET_RATES, points_letter
from matchform.operators.standings import (
    RATES,
    TOTALS,
    with_per_game_rates,
    table_order,
    build_total_aggregates,
)
from matchform.operators.team_results import FORM_GAMES, get_latest_games, newest_first
from matchform.scaling import ordering
from matchform.scaling.counts import with_packed_counts
from matchform.scaling.groups import (
    Transform,
    transform_by_group_size,
    reduce_groups,
    repartition_by_keys,
)
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize
from matchform.schemas import DIVISION, TEAM, order_keys_for_sort

FORM_RATES = ("ppg", *MARKET_RATES)
FORM_MEASURES = {RATES[rate]: TOTALS[RATES[rate]] for rate in FORM_RATES}

_TEAM_PARTITION_CLAUSE = f"PARTITION BY {', '.join(order_keys_for_sort(TEAM))}"
_TEAM_DAY_KEY = (*TEAM, "match_date")


def with_history(
    results: DataFrame, measures: Mapping[str, str], windows: Mapping[str, int]
) -> DataFrame:
    """Add rolling totals from earlier days of the season to each dated team result.

    ``windows`` maps each new struct column to its window size in games. Each struct holds the game
    count ``p``, the ``last_played`` date and the sum of each SQL expression in ``measures``. For
    skewed team keys, history is computed from only the latest games of each day, since no others
    can fall within a window, then joined back to all rows by team and date.
    """

    def add_windowed_history(df: DataFrame) -> DataFrame:
        return _compute_history_windowed(df, measures, windows)

    def join_daily_history(df: DataFrame) -> DataFrame:
        latest_games = get_latest_games(
            df, max(windows.values()), _TEAM_DAY_KEY, name="day_no", scanned=False
        )
        daily_history = (
            add_windowed_history(latest_games)
            .filter("day_no = 1")
            .select(*_TEAM_DAY_KEY, *windows)
        )
        return df.join(daily_history, list(_TEAM_DAY_KEY))

    return transform_by_group_size(
        results.filter("match_date IS NOT NULL"),
        TEAM,
        add_windowed_history,
        join_daily_history,
    )


def compute_daily_history(
    results: DataFrame, measures: Mapping[str, str], windows: Mapping[str, int]
) -> DataFrame:
    """Compute each team's rolling sums of ``measures`` as of the end of each day it played.

    ``windows`` maps each struct column to its window size in games. Rolling sums are computed as
    the difference of two cumulative sums, because Spark re-aggregates a sliding frame for each row.
    """
    team_window = f"{_TEAM_PARTITION_CLAUSE} ORDER BY match_date, day_no DESC"
    cumulative_window = f"{team_window} ROWS UNBOUNDED PRECEDING"
    sums = ", ".join(
        f"sum(coalesce({expr}, 0)) OVER ({cumulative_window}) AS {name}"
        for name, expr in measures.items()
    )
    lag_exprs, history_exprs = [], []
    for window, games in windows.items():
        lag_exprs.append(f"lag(_sums, {games:d}) OVER ({team_window}) AS _{window}")
        fields = ", ".join(
            f"_sums.{x} - coalesce(_{window}.{x}, 0) AS {x}" for x in measures
        )
        history_exprs.append(f"struct({fields}) AS {window}")

    def compute_rolling_sums(df: DataFrame) -> DataFrame:
        return (
            get_latest_games(
                df, max(windows.values()), _TEAM_DAY_KEY, name="day_no", scanned=False
            )
            .selectExpr(*_TEAM_DAY_KEY, "day_no", f"struct({sums}) AS _sums")
            .selectExpr("*", *lag_exprs)
            .filter("day_no = 1")
            .selectExpr(*_TEAM_DAY_KEY, *history_exprs)
        )

    return reduce_groups(
        results.filter("match_date IS NOT NULL"), TEAM, compute_rolling_sums
    )


def with_form_rates(results: DataFrame, history_col: str = "form") -> DataFrame:
    """Unpack a history of ``FORM_MEASURES`` into ``games``, ``rest_days`` and rounded rates."""
    totals = results.selectExpr(
        "*", *[f"{history_col}.{name}" for name in ("p", *FORM_MEASURES)]
    )
    return with_per_game_rates(totals).selectExpr(
        *results.columns,
        "int(p) AS games",
        f"datediff(match_date, {history_col}.last_played) AS rest_days",
        *FORM_RATES,
    )


def with_pre_match_form(results: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Add each team's pre-match form, using only games played before the match date."""
    return with_form_rates(with_history(results, FORM_MEASURES, {"form": games}))


def forward_fill_weeks(
    snapshots: DataFrame, weeks: DataFrame, repartition: Transform | None = None
) -> DataFrame:
    """Forward-fill each team's snapshots across its division's ``weeks``.

    A snapshot is valid from its ``from_week`` until the next one. The division's weeks are joined
    as one array, bounded in size by the calendar, and filtered to that interval before exploding.
    If ``repartition`` has already partitioned the snapshots by division, only the weeks are shuffled.
    """
    intervals = snapshots.selectExpr(
        "*",
        f"lead(from_week) OVER ({_TEAM_PARTITION_CLAUSE} ORDER BY from_week) AS until",
    )
    calendars = weeks.groupBy(*DIVISION).agg(
        F.collect_set("week_start").alias("week_start")
    )
    weeks_in_interval = "filter(week_start, week -> week >= from_week AND (until IS NULL OR week < until))"
    if repartition:
        joined = intervals.join(
            repartition(calendars).hint("shuffle_hash"), list(DIVISION)
        )
    else:
        joined = join_lookup(intervals, calendars, DIVISION)
    return joined.withColumn("week_start", F.explode(F.expr(weeks_in_interval))).drop(
        "from_week", "until"
    )


def compute_weekly_form(
    results: DataFrame,
    totals: Sequence[str],
    games: int = FORM_GAMES,
    repartition: Transform | None = None,
) -> DataFrame:
    """Sum a team's ``totals`` over its last ``games``, effective the Monday after each week played.

    If every division is known to fit in one task, pass ``repartition`` to use a single shuffle by
    division for all teams.
    """
    dated_results = results.filter("match_date IS NOT NULL")
    rolling_window = f"{_TEAM_PARTITION_CLAUSE} ORDER BY week, week_no DESC ROWS {games - 1:d} PRECEDING"

    def compute_rolling_sums(df: DataFrame) -> DataFrame:
        df = df.withColumn("week", week_start("match_date"))
        latest_games = get_latest_games(
            df, games, (*TEAM, "week"), name="week_no", scanned=False
        )
        rolling_sums = latest_games.selectExpr(
            *TEAM,
            "week_no",
            "date_add(week, 7) AS from_week",
            f"count(1) OVER ({rolling_window}) AS p",
            *[
                f"sum(coalesce({TOTALS[name]}, 0)) OVER ({rolling_window}) AS {name}"
                for name in totals
            ],
        )
        return rolling_sums.filter("week_no = 1").drop("week_no")

    game_stats = dated_results.select(
        *_TEAM_DAY_KEY, "venue", "result_id", *[TOTALS[name] for name in totals]
    )
    if repartition:
        return compute_rolling_sums(
            with_packed_counts(game_stats, repartition, DIVISION)
        )
    return reduce_groups(game_stats, TEAM, compute_rolling_sums)


def compute_weekly_standings(results: DataFrame) -> DataFrame:
    """Compute each team's running totals, position and movement per week its division played."""
    totals = ("p", "f", "gd", "pts")
    weekly_totals = materialize(
        results.filter("match_date IS NOT NULL")
        .groupBy(*TEAM, week_start("match_date").alias("from_week"))
        .agg(*build_total_aggregates(totals[1:]))
    )
    running_totals = weekly_totals.selectExpr(
        *TEAM,
        "from_week",
        *[
            f"sum({name}) OVER ({_TEAM_PARTITION_CLAUSE} ORDER BY from_week) AS {name}"
            for name in totals
        ],
    )
    weeks = weekly_totals.selectExpr(*DIVISION, "from_week AS week_start").distinct()
    standings = materialize(forward_fill_weeks(running_totals, weeks))
    ranked = ordering.add_row_number(
        standings, (*DIVISION, "week_start"), table_order(), "pos"
    )
    return ranked.selectExpr(
        *DIVISION,
        "week_start",
        "team",
        *totals,
        "int(pos) AS pos",
        f"int(lag(pos) OVER ({_TEAM_PARTITION_CLAUSE} ORDER BY week_start) - pos) AS places_gained",
    )


def compute_team_streaks(results: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak.

    A typical team's games are sorted once, in a small task. Skewed team keys with too many rows
    for one task use distributed row numbering.
    """
    games = results.filter("match_date IS NOT NULL").select(
        *_TEAM_DAY_KEY, "venue", "result_id", points_letter().alias("letter")
    )
    return transform_by_group_size(
        games, TEAM, _compute_streaks_windowed, _compute_streaks_distributed
    )


def detect_division_changes(positions: DataFrame, leagues: DataFrame) -> DataFrame:
    """Find teams whose division changed since their previous season.

    ``positions`` has ``p`` and ``pos`` per team. A team that appears in several divisions in one
    season is assigned to the one where it played the most games.
    """
    primary_divisions = positions.groupBy("team", "season").agg(
        F.expr("min(struct(-p, div_code, pos)) AS now")
    )
    season_window = Window.partitionBy("team").orderBy("season")
    changes = primary_divisions.select(
        "team",
        "season",
        F.lag("season").over(season_window).alias("from_season"),
        F.lag("now.div_code").over(season_window).alias("from_div"),
        F.col("now.div_code").alias("to_div"),
        F.lag("now.pos").over(season_window).alias("from_pos"),
        F.col("now.pos").alias("to_pos"),
    ).filter("from_div <> to_div")
    tiers = leagues.select("div_code", F.struct("country", "tier"))
    return (
        changes.join(tiers.toDF("from_div", "old"), "from_div", "left")
        .join(tiers.toDF("to_div", "new"), "to_div", "left")
        .selectExpr(
            *changes.columns,
            "CASE WHEN old.country = new.country AND new.tier < old.tier THEN 'promoted'"
            " WHEN old.country = new.country AND new.tier > old.tier THEN 'relegated'"
            " ELSE 'other' END AS move_kind",
        )
    )


def _compute_streaks_windowed(games: DataFrame) -> DataFrame:
    """Compute streak lengths as each game's row offset from the last streak-breaking game."""
    team_window = Window.partitionBy(*order_keys_for_sort(TEAM)).orderBy(
        *newest_first()
    )
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    break_conditions = {letter: f"letter <> '{letter}'" for letter in "WDL"} | {
        "U": "letter = 'L'"
    }
    streak_lengths = {
        kind: F.col("game_no")
        - F.max(F.expr(f"if({condition}, game_no, 0)")).over(cumulative_window)
        for kind, condition in break_conditions.items()
    }
    longest_aggs = [F.max(kind).alias(kind) for kind in "WUL"]
    current_aggs = [F.expr(f"max(if({x} = game_no, {x}, 0)) AS now_{x}") for x in "WDL"]
    return (
        repartition_by_keys(games, *TEAM)
        .withColumn("game_no", F.row_number().over(team_window))
        .withColumns(streak_lengths)
        .groupBy(*TEAM)
        .agg(*longest_aggs, *current_aggs)
        .selectExpr(
            *TEAM,
            "W AS longest_winning",
            "U AS longest_unbeaten",
            "L AS longest_losing",
            "CASE WHEN now_W > 0 THEN 'W' WHEN now_D > 0 THEN 'D' ELSE 'L' END AS current_outcome",
            "greatest(now_W, now_D, now_L) AS current_length",
        )
    )


def _compute_streaks_distributed(games: DataFrame) -> DataFrame:
    """Compute streaks using gaps-and-islands with distributed row numbering.

    Games are numbered per team and again per team and ``kind``; the difference is constant within
    a streak. ``kind`` is ``W``, ``D``, ``L``, or ``U`` for unbeaten.
    """
    games_by_kind = ordering.add_row_number_distributed(
        games, TEAM, newest_first(), "game_no"
    ).selectExpr(
        *TEAM,
        "game_no",
        "explode(if(letter = 'L', array('L'), array(letter, 'U'))) AS kind",
    )
    streaks = (
        ordering.add_row_number_distributed(
            games_by_kind, (*TEAM, "kind"), ["game_no"], "kind_no"
        )
        .groupBy(*TEAM, "kind", F.expr("game_no - kind_no AS run"))
        .agg(F.expr("int(count(1)) AS length"))
    )
    current_streak_filter = "FILTER (WHERE run = 0 AND kind <> 'U')"
    return streaks.groupBy(*TEAM).agg(
        F.expr("max(if(kind = 'W', length, 0)) AS longest_winning"),
        F.expr("max(if(kind = 'U', length, 0)) AS longest_unbeaten"),
        F.expr("max(if(kind = 'L', length, 0)) AS longest_losing"),
        F.expr(f"max(kind) {current_streak_filter} AS current_outcome"),
        F.expr(f"max(length) {current_streak_filter} AS current_length"),
    )


def _compute_history_windowed(
    results: DataFrame, measures: Mapping[str, str], windows: Mapping[str, int]
) -> DataFrame:
    """Compute rolling sums over preceding games, as of each day's first game.

    Each is the cumulative sum before the game minus its value ``games`` rows earlier. All three
    window specs share one shuffle and one sort.
    """
    measures = {"p": "1", **measures}
    intraday_order = "venue, result_id DESC"
    team_window = f"{_TEAM_PARTITION_CLAUSE} ORDER BY match_date, {intraday_order}"
    preceding_window = f"{team_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sums = ", ".join(
        f"coalesce(sum({expr}) OVER ({preceding_window}), 0) AS {name}"
        for name, expr in measures.items()
    )
    lagged = results.selectExpr("*", f"struct({sums}) AS _sums").selectExpr(
        "*",
        f"lag(match_date) OVER ({team_window}) AS last_played",
        *[
            f"lag(_sums, {games:d}) OVER ({team_window}) AS _{w}"
            for w, games in windows.items()
        ],
    )
    day_window = f"{_TEAM_PARTITION_CLAUSE}, match_date ORDER BY {intraday_order} ROWS UNBOUNDED PRECEDING"
    history_exprs = []
    for window in windows:
        fields = ", ".join(
            f"_sums.{x} - coalesce(_{window}.{x}, 0) AS {x}" for x in measures
        )
        history_exprs.append(
            f"first(struct(last_played, {fields})) OVER ({day_window}) AS {window}"
        )
    return lagged.selectExpr(*results.columns, *history_exprs)
