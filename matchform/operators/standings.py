"""League tables: totals, per-game rates, position, ten metric ranks and a composite rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.numbers import round_for_report, round_scaled
from matchform.functions.outcomes import MARKET_RATES
from matchform.operators.team_results import (
    FORM_GAMES,
    SEASON_GAMES,
    build_game_windows,
    get_last_n_games,
    build_team_results,
)
from matchform.scaling.groups import (
    transform_by_group_size,
    is_large_input,
    repartition_by_keys,
    partition_count,
)
from matchform.scaling.lineage import materialize
from matchform.scaling.ordering import (
    add_row_number_distributed,
    add_row_number_windowed,
    add_row_number,
    rank_across_tasks,
    rank_in_arrays,
    rank_in_windows,
)
from matchform.schemas import DIVISION, TEAM

# Maps each total to the team-result column it sums.
TOTALS = {
    "w": "win",
    "d": "draw",
    "l": "loss",
    "f": "goals",
    "a": "goals_opponent",
    "gd": "goal_difference",
    "pts": "points",
    "sh": "shots",
    "sha": "shots_opponent",
    "sht": "shots_on_target",
    "shta": "shots_on_target_opponent",
    "fouls": "fouls",
    "foulsa": "fouls_opponent",
    "c": "corners",
    "ca": "corners_opponent",
    "yc": "yellow_cards",
    "yca": "yellow_cards_opponent",
    "rc": "red_cards",
    "rca": "red_cards_opponent",
}
# Maps each percentage and per-game rate to the total it is derived from.
PERCENTAGES = {"w_perc": "w", "d_perc": "d", "l_perc": "l"}
RATES = {
    "g_pg": "f",
    "ga_pg": "a",
    **{
        f"{x}_pg": x
        for x in "gd sh sha sht shta fouls foulsa c ca yc yca rc rca".split()
    },
    "ppg": "pts",
}
# Metrics used in the rating: higher is better for attack, lower is better for defence.
ATTACK_METRICS = ("w_perc", "g_pg", "gd_pg", "sh_pg", "sht_pg", "c_pg")
DEFENCE_METRICS = ("l_perc", "ga_pg", "shta_pg", "ca_pg")
RANKS = tuple(f"{metric}_rank" for metric in ATTACK_METRICS + DEFENCE_METRICS)
# Approximate cap on teams per task, since ranking sorts one row per team and metric.
TEAMS_PER_TASK = 25_000

TABLE_ORDER = ("pts", "gd", "f", "team")
RECORD_COLUMNS = ("p", "w", "d", "l", "f", "a", "gd", "pts")
TABLE_COLUMNS = (
    *(*DIVISION, "pos", "team", "p", *TOTALS, "table_games"),
    *(*PERCENTAGES, *RATES, *RANKS, "rating"),
)
REPORT_RATES = ("rating", "sh_pg", "sht_pg", "c_pg", "yc_pg")
REPORT_COLUMNS = ("pos", *RECORD_COLUMNS, "sh_pg", "sht_pg", "c_pg", "yc_pg")
STANDINGS_KEY = ("table_kind", *DIVISION)


def build_total_aggregates(names: Sequence[str] = tuple(TOTALS)) -> list[Column]:
    """Build aggregates for games played (``p``) and the named totals, treating nulls as 0."""
    sums = [f"sum(coalesce({TOTALS[name]}, 0)) AS {name}" for name in names]
    return [F.expr(aggregate) for aggregate in ("count(1) AS p", *sums)]


def aggregate_team_totals(
    results: DataFrame, by: Sequence[str] = DIVISION
) -> DataFrame:
    """Aggregate games played and all ``TOTALS`` for each team in each ``by`` group."""
    return results.groupBy(*by, "team", "table_games").agg(*build_total_aggregates())


def with_outcome_percentages(totals: DataFrame) -> DataFrame:
    """Add win, draw and loss percentages for the totals that are present."""
    columns = set(totals.columns)
    return totals.withColumns(
        {
            name: round_scaled(f"({x} / p) * 100")
            for name, x in PERCENTAGES.items()
            if x in columns
        }
    )


def with_per_game_rates(totals: DataFrame) -> DataFrame:
    """Add a per-game rate for each total present. The denominator includes games with null counts."""
    columns = set(totals.columns)
    return totals.withColumns(
        {
            name: round_scaled(f"try_divide({x}, p)")
            for name, x in RATES.items()
            if x in columns
        }
    )


def table_order() -> list[Column]:
    """Return the table sort order: points, goal difference, goals and team name, all descending."""
    return [F.desc(column) for column in TABLE_ORDER]


def with_league_position(table: DataFrame, by: Sequence[str] = DIVISION) -> DataFrame:
    """Add ``pos``, each team's position within its ``by`` group."""
    numbered = add_row_number(materialize(table), by, table_order(), "pos")
    return numbered.withColumn("pos", F.col("pos").cast("int"))


def with_composite_rating(table: DataFrame) -> DataFrame:
    """Add ``rating``, the mean of the ``_rank`` columns. Lower is better."""
    ranks = [
        f"double({column})" for column in table.columns if column.endswith("_rank")
    ]
    return table.withColumn(
        "rating", round_scaled(f"({' + '.join(ranks)}) / {len(ranks)}")
    )


def rank_teams(
    totals: DataFrame,
    by: Sequence[str] = DIVISION,
    keep: Sequence[str] = (),
    attack: Sequence[str] = ATTACK_METRICS,
    defence: Sequence[str] = DEFENCE_METRICS,
    gathered: bool = False,
) -> DataFrame:
    """Rank teams per metric within each ``by`` group, adding ``rating`` and the ``teams`` count.

    ``keep`` lists additional output columns: any column of ``totals``, the rates, or the position
    ``pos``. Other columns are pruned before the shuffle. A typical division is shuffled once and
    ranked with window functions in one task. A division too large for that is ranked using
    histograms of its rounded rates, with positions assigned by a range sort. Set ``gathered`` when
    each group is known to be small and already in a single partition, to rank it there using arrays.
    """
    scores = {f"{metric}_rank": f"0 - {metric}" for metric in attack}
    scores |= {f"{metric}_rank": metric for metric in defence}
    include_position = "pos" in keep
    row_id = "pos" if include_position else "team"
    required_columns = dict.fromkeys(
        [*by, "team", *keep, *(TABLE_ORDER if include_position else ())]
    )
    scored = with_per_game_rates(with_outcome_percentages(totals)).selectExpr(
        *[column for column in required_columns if column != "pos"],
        *[f"{score} AS {name}" for name, score in scores.items()],
    )

    def maybe_add_position(df: DataFrame) -> DataFrame:
        return (
            add_row_number_windowed(df, by, table_order(), "pos")
            if include_position
            else df
        )

    def rank_small_groups(df: DataFrame) -> DataFrame:
        min_partitions = df.count() // TEAMS_PER_TASK if is_large_input(totals) else 0
        repartitioned = df.repartition(max(partition_count(df), min_partitions), *by)
        return rank_in_windows(
            maybe_add_position(repartitioned), by, row_id, list(scores), "teams"
        )

    def rank_large_groups(df: DataFrame) -> DataFrame:
        if include_position:
            df = add_row_number_distributed(df, by, table_order(), "pos")
        else:
            df = repartition_by_keys(df, "team")
        return rank_across_tasks(df, by, row_id, list(scores), "teams")

    if gathered:
        ranked = rank_in_arrays(maybe_add_position(scored), by, list(scores), "teams")
    else:
        ranked = transform_by_group_size(
            materialize(scored), by, rank_small_groups, rank_large_groups
        )
    if include_position:
        ranked = ranked.withColumn("pos", F.col("pos").cast("int"))
    return with_composite_rating(ranked)


def build_league_table(results: DataFrame) -> DataFrame:
    """Build each division's league table from the given team results.

    Rates are derived from the totals, so they are added after ranking to avoid shuffling them.
    """
    ranked = rank_teams(
        aggregate_team_totals(results), keep=("pos", "p", *TOTALS, "table_games")
    )
    return with_per_game_rates(with_outcome_percentages(ranked)).selectExpr(
        *TABLE_COLUMNS
    )


def compute_form_ratings(
    matches: DataFrame, num_games: int | None = FORM_GAMES
) -> DataFrame:
    """Compute each team's rating over its last ``num_games``, with the rates that predict match totals."""
    return rank_teams(
        aggregate_team_totals(get_last_n_games(build_team_results(matches), num_games)),
        keep=MARKET_RATES,
    )


def build_form_and_season_tables(
    matches: DataFrame, keep: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Build form and season tables in one ``rank_teams`` pass, distinguished by ``table_kind``."""
    totals = aggregate_team_totals(
        build_game_windows(build_team_results(matches), (FORM_GAMES, SEASON_GAMES))
    )
    table_kind = F.expr(f"if(table_games = '{FORM_GAMES}', 'form', 'season')")
    return rank_teams(totals.withColumn("table_kind", table_kind), STANDINGS_KEY, keep)


def build_venue_tables(
    matches: DataFrame, num_games: int | None = FORM_GAMES
) -> DataFrame:
    """Build home-only and away-only tables from each team's last ``num_games`` at that venue."""
    by = (*DIVISION, "venue")
    rates = (
        "ppg",
        "g_pg",
        "ga_pg",
        "sht_pg",
        "shta_pg",
        "c_pg",
        "ca_pg",
        "yc_pg",
        "yca_pg",
    )
    results = get_last_n_games(
        build_team_results(matches), num_games, per=(*by, "team")
    )
    table = rank_teams(
        aggregate_team_totals(results, by), by, keep=("pos", *RECORD_COLUMNS, *rates)
    )
    return table.select(*by, "pos", "team", *RECORD_COLUMNS, *rates, "rating")


def with_league_name(table: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add each division's ``league`` name, or null if the division is not in ``leagues``."""
    return table.join(leagues.select("div_code", "league"), "div_code", "left")


def build_standings_report(tables: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add league names and leaders to ``build_form_and_season_tables``, rounding rates to one decimal."""
    standings = materialize(
        tables.select(
            *STANDINGS_KEY, "pos", "team", *RECORD_COLUMNS, *REPORT_RATES, "teams"
        )
    )
    leaders = standings.filter("pos = 1").selectExpr(
        *STANDINGS_KEY, "team AS leader", "p AS leader_games"
    )
    return standings.join(
        with_league_name(leaders, leagues), list(STANDINGS_KEY)
    ).withColumns({rate: round_for_report(rate) for rate in REPORT_RATES})


def get_league_standings(
    report: DataFrame,
    table_kind: str,
    league: str | None = None,
    teams: Sequence[str] = (),
) -> DataFrame:
    """Return sorted ``form`` or ``season`` standings for one or all leagues, flagging ``teams``."""
    standings = report.filter(F.col("table_kind") == table_kind)
    if league is not None:
        standings = standings.filter(F.col("league") == league)
    return standings.withColumn("marked", F.col("team").isin(list(teams))).orderBy(
        *DIVISION, "pos"
    )


def compare_form_to_season(matches: DataFrame) -> DataFrame:
    """Compare each team's recent form with its season performance. Positive gains are better."""
    tables = build_form_and_season_tables(matches, keep=("pos", "ppg"))
    pivoted = tables.groupBy(*TEAM).agg(
        F.expr(
            "first(struct(pos, ppg, rating)) FILTER (WHERE table_kind = 'form') AS recent"
        ),
        F.expr(
            "first(struct(pos, ppg, rating)) FILTER (WHERE table_kind = 'season') AS overall"
        ),
    )
    return pivoted.selectExpr(
        *TEAM,
        "recent.pos AS form_pos",
        "overall.pos AS season_pos",
        "overall.pos - recent.pos AS places_gained",
        "recent.ppg AS form_ppg",
        "overall.ppg AS season_ppg",
        "recent.ppg - overall.ppg AS ppg_gain",
        "overall.rating - recent.rating AS rating_gain",
    ).withColumns({gain: round_scaled(gain) for gain in ("ppg_gain", "rating_gain")})
