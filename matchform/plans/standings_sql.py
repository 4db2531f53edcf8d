"""DuckDB SQL queries for team results and league tables, independent of the library's definitions."""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def clean_name_sql(expr: str) -> str:
    """Return SQL that trims a name and converts blank values to null."""
    return f"nullif({strip_whitespace_sql(expr)}, '')"


def round_2dp_sql(expr: str) -> str:
    """Return SQL that multiplies a double by 100, rounds half to even and divides by 100."""
    return f"(round_even(({expr})::DOUBLE * 100, 0) / 100)"


def round_1dp_sql(expr: str) -> str:
    """Return SQL that rounds a double to one decimal place based on its exact binary value."""
    return f"printf('%.1f', {expr})::DOUBLE"


def match_sides_sql(matches_table: str, id_columns: str) -> str:
    """Return SQL that unpivots each match into a home row and an away row."""

    def side_sql(venue: str, team_side: str, opponent_side: str) -> str:
        own, opp = team_side[0], opponent_side[0]
        return f"""
        SELECT {id_columns}, season, div_code, {clean_name_sql(f"{team_side}_team")} AS team, '{venue}' AS venue,
            match_date, kick_off, {clean_name_sql(f"{opponent_side}_team")} AS opponent,
            ft{own}g AS goals, ft{opp}g AS goals_opponent,
            ht{own}g AS half_time_goals, ht{opp}g AS half_time_goals_opponent,
            {own}sh AS shots, {opp}sh AS shots_opponent,
            {own}st AS shots_on_target, {opp}st AS shots_on_target_opponent,
            {own}f AS fouls, {opp}f AS fouls_opponent, {own}c AS corners, {opp}c AS corners_opponent,
            {own}y AS yellow_cards, {opp}y AS yellow_cards_opponent,
            {own}r AS red_cards, {opp}r AS red_cards_opponent,
            CASE ftr WHEN '{venue[0]}' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
        FROM {matches_table}"""

    return f"{side_sql('Home', 'home', 'away')} UNION ALL {side_sql('Away', 'away', 'home')}"


def team_results_sql(matches_table: str, id_columns: str = "result_id") -> str:
    """Return SQL for per-team results and outcomes, excluding rows with a null team or division."""
    return f"""
    SELECT *, 'ALL' AS table_games, goals - goals_opponent AS goal_difference,
        (points = 3)::INT AS win, (points = 1)::INT AS draw, (points = 0)::INT AS loss
    FROM ({match_sides_sql(matches_table, id_columns)})
    WHERE team IS NOT NULL AND div_code IS NOT NULL"""


def last_n_games_sql(
    results_query: str,
    games: int,
    tiebreaker: str = "result_id",
    group: str = "season, div_code",
) -> str:
    """Return SQL that selects each team's latest ``games`` results."""
    return f"""
    SELECT * REPLACE ('{games}' AS table_games), (row_number() OVER (
        PARTITION BY {group}, team ORDER BY match_date DESC NULLS LAST, venue DESC, {tiebreaker}
    ))::INT AS game_no
    FROM ({results_query}) QUALIFY game_no <= {games}"""


def team_totals_sql(results_query: str, group: str = "season, div_code") -> str:
    """Return SQL that aggregates games played and 19 stat totals per team."""
    sum_columns = dict(w="win", d="draw", l="loss", f="goals", a="goals_opponent")
    sum_columns |= dict(gd="goal_difference", pts="points")
    paired_columns = dict(sh="shots", sht="shots_on_target", fouls="fouls", c="corners")
    paired_columns |= dict(yc="yellow_cards", rc="red_cards")
    for name, column in paired_columns.items():
        sum_columns |= {name: column, f"{name}a": f"{column}_opponent"}
    sum_exprs = ", ".join(
        f"coalesce(sum({col}), 0)::BIGINT AS {name}"
        for name, col in sum_columns.items()
    )
    return f"SELECT {group}, team, table_games, count(*) AS p, {sum_exprs} FROM ({results_query}) GROUP BY ALL"


def team_rates_sql(results_query: str, group: str = "season, div_code") -> str:
    """Return SQL for each team's totals, outcome percentages and per-game rates."""
    rates = {f"{outcome}_perc": f"({outcome} / p) * 100" for outcome in "wdl"}
    rates |= {"g_pg": "f / p", "ga_pg": "a / p", "gd_pg": "gd / p", "ppg": "pts / p"}
    for name in ("sh", "sht", "fouls", "c", "yc", "rc"):
        rates |= {f"{name}_pg": f"{name} / p", f"{name}a_pg": f"{name}a / p"}
    rate_exprs = ", ".join(
        f"{round_2dp_sql(expr)} AS {name}" for name, expr in rates.items()
    )
    return f"SELECT *, {rate_exprs} FROM ({team_totals_sql(results_query, group)})"


def league_table_sql(results_query: str, group: str = "season, div_code") -> str:
    """Return SQL for the full league table."""
    sort_directions = dict.fromkeys(
        ("w_perc", "g_pg", "gd_pg", "sh_pg", "sht_pg", "c_pg"), "DESC"
    )
    sort_directions |= dict.fromkeys(("l_perc", "ga_pg", "shta_pg", "ca_pg"), "ASC")
    rank_exprs = ", ".join(
        f"(rank() OVER (PARTITION BY {group} ORDER BY {metric} {direction})"
        f" + (count(*) OVER (PARTITION BY {group}, {metric}) - 1) // 2)::INT AS {metric}_rank"
        for metric, direction in sort_directions.items()
    )
    mean_rank = (
        "(" + " + ".join(f"{metric}_rank" for metric in sort_directions) + ") / 10"
    )
    return f"""
    SELECT *, {round_2dp_sql(mean_rank)} AS rating FROM (
        SELECT *, {rank_exprs}, (row_number() OVER (
            PARTITION BY {group} ORDER BY pts DESC, gd DESC, f DESC, team DESC))::INT AS pos
        FROM ({team_rates_sql(results_query, group)}))"""


TEAM_RESULTS = team_results_sql("match_results")
FORM_RESULTS = last_n_games_sql(TEAM_RESULTS, 6)
FORM_TABLE = league_table_sql(FORM_RESULTS)
SEASON_TABLE = league_table_sql(last_n_games_sql(TEAM_RESULTS, 50))

STANDINGS_REPORT = f"""
SELECT table_kind, season, div_code, league, pos, team, p, w, d, l, f, a, gd, pts,
    {round_1dp_sql("rating")} AS rating, {round_1dp_sql("sh_pg")} AS sh_pg, {round_1dp_sql("sht_pg")} AS sht_pg,
    {round_1dp_sql("c_pg")} AS c_pg, {round_1dp_sql("yc_pg")} AS yc_pg,
    first_value(p) OVER (PARTITION BY table_kind, season, div_code ORDER BY pos) AS leader_games
FROM (SELECT 'form' AS table_kind, * FROM ({FORM_TABLE})
      UNION ALL SELECT 'season', * FROM ({SEASON_TABLE}))
LEFT JOIN leagues USING (div_code)"""

OPEN_LEAGUE_STANDINGS = f"""
SELECT season, league, div_code, pos, team, p, w, d, l, f, a, gd, pts, ppg, rating
FROM ({FORM_TABLE}) JOIN leagues USING (div_code) WHERE league = 'All-Comers Open League'"""

_VENUE_KEY = "season, div_code, venue"
VENUE_TABLES = f"""
SELECT season, div_code, venue, pos, team, p, w, d, l, f, a, gd, pts,
    ppg, g_pg, ga_pg, sht_pg, shta_pg, c_pg, ca_pg, yc_pg, yca_pg, rating
FROM ({league_table_sql(last_n_games_sql(TEAM_RESULTS, 6, group=_VENUE_KEY), _VENUE_KEY)})"""

FORM_VERSUS_SEASON = f"""
SELECT season, div_code, team, r.pos AS form_pos, s.pos AS season_pos,
    s.pos - r.pos AS places_gained, r.ppg AS form_ppg, s.ppg AS season_ppg,
    {round_2dp_sql("r.ppg - s.ppg")} AS ppg_gain, {round_2dp_sql("s.rating - r.rating")} AS rating_gain
FROM ({FORM_TABLE}) r JOIN ({SEASON_TABLE}) s USING (season, div_code, team)"""
