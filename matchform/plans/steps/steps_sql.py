"""DuckDB SQL queries for the intermediate pipeline steps."""

from matchform.plans import board_sql
from matchform.plans.names_sql import FIXTURE_TEAMS, RESOLVED_FIXTURES, UNMAPPED_TEAMS
from matchform.plans.results_sql import clean_team_names_sql
from matchform.plans.standings_sql import (
    FORM_RESULTS,
    SEASON_TABLE,
    STANDINGS_REPORT,
    TEAM_RESULTS,
    last_n_games_sql,
    league_table_sql,
    match_sides_sql,
    team_totals_sql,
)

CLEAN_NAMES = f"SELECT result_id, home_team, away_team FROM {clean_team_names_sql('match_results')}"

_SIDES = match_sides_sql("match_results", "result_id, ftr")
BOTH_VIEWS = f"""
SELECT * EXCLUDE (ftr, season, div_code, match_date, kick_off, points) FROM ({_SIDES})"""
HOME_VIEW = f"{BOTH_VIEWS} WHERE venue = 'Home'"
AWAY_VIEW = f"{BOTH_VIEWS} WHERE venue = 'Away'"
POINTS = f"SELECT result_id, venue, ftr, points FROM ({_SIDES})"
OUTCOME_FLAGS = f"""
SELECT *, (points = 3)::INT AS win, (points = 1)::INT AS draw, (points = 0)::INT AS loss
FROM ({POINTS})"""
GOAL_DIFFERENCES = f"""
SELECT result_id, venue, goals - goals_opponent AS goal_difference FROM ({_SIDES})"""

SEASON_RESULTS = last_n_games_sql(TEAM_RESULTS, 50)
WINDOW_TAGS = " UNION ALL ".join(
    f"SELECT result_id, venue, table_games FROM ({results_query})"
    for results_query in (FORM_RESULTS, SEASON_RESULTS, TEAM_RESULTS)
)

ALL_GAMES_TOTALS = team_totals_sql(TEAM_RESULTS)
ALL_GAMES_TABLE = league_table_sql(TEAM_RESULTS)


def _select_from_league_table(columns: str) -> str:
    return f"SELECT season, div_code, team, {columns} FROM ({ALL_GAMES_TABLE})"


PERCENTAGES = _select_from_league_table("w_perc, d_perc, l_perc")
RATES = _select_from_league_table("COLUMNS('pg$')")
POSITIONS = _select_from_league_table("pts, gd, f, pos")
ATTACK_RANKS = _select_from_league_table(
    "w_perc_rank, g_pg_rank, gd_pg_rank, sh_pg_rank, sht_pg_rank, c_pg_rank"
)
DEFENCE_RANKS = _select_from_league_table(
    "l_perc_rank, ga_pg_rank, shta_pg_rank, ca_pg_rank"
)
RATINGS = _select_from_league_table("COLUMNS('_rank$'), rating")
NAMED_TEAMS = (
    f"{_select_from_league_table('league')} LEFT JOIN leagues USING (div_code)"
)

ALIAS_ROWS = "SELECT alias_name, team FROM team_aliases"
LEAGUE_LEADERS = f"""
SELECT season, div_code, league, team, pts
FROM ({SEASON_TABLE}) LEFT JOIN leagues USING (div_code) WHERE pos = 1"""

FIXTURE_NAMES = f"SELECT DISTINCT team_name FROM ({FIXTURE_TEAMS})"
TABLE_NAMES = f"SELECT DISTINCT team AS team_name FROM ({TEAM_RESULTS})"
UNMAPPED_FIXTURE_NAMES = (
    f"SELECT team_name FROM ({UNMAPPED_TEAMS}) WHERE origin = 'fixture'"
)
UNMAPPED_TABLE_NAMES = (
    f"SELECT team_name FROM ({UNMAPPED_TEAMS}) WHERE origin = 'table'"
)
RESOLVED_NAMES = f"""
SELECT fixture_id, r.home_team, r.away_team, home_resolved, away_resolved,
    listed.home_team AS home_listed, listed.away_team AS away_listed
FROM ({RESOLVED_FIXTURES}) r JOIN fixture_list listed USING (fixture_id)"""


def _select_from_board(columns: str) -> str:
    return f"SELECT fixture_id, {columns} FROM ({board_sql.FIXTURE_BOARD})"


FIXTURE_RATINGS = _select_from_board("home_team, away_team, home_rank, away_rank")
RATING_GAPS = _select_from_board("rank_diff, rank_diff_chart")
FAVOURITES = _select_from_board("home_team, away_team, favourite")
PREDICTIONS = _select_from_board("COLUMNS('^predicted_')")
DISPLAY_AND_RAW_VALUES = _select_from_board(
    f"{board_sql.DISPLAY_COLUMNS}, home_rank, away_rank"
)
BOARD_BY_GAP = _select_from_board(
    "* EXCLUDE (fixture_id, board_no),"
    " row_number() OVER (ORDER BY rank_diff DESC NULLS LAST, fixture_id) AS board_no"
)
LISTED_LEAGUES = "SELECT league, count(*) AS fixtures FROM fixture_list GROUP BY ALL"
LISTED_DATES = "SELECT match_date, count(*) AS fixtures FROM fixture_list GROUP BY ALL"
OPEN_LEAGUE_FIXTURES = (
    "SELECT * FROM fixture_list WHERE league = 'All-Comers Open League'"
)

FORM_STANDINGS, SEASON_STANDINGS = (
    f"""
    SELECT *, count(*) OVER (PARTITION BY div_code) AS teams, false AS marked,
        first_value(team) OVER (PARTITION BY div_code ORDER BY pos) AS leader
    FROM ({STANDINGS_REPORT}) WHERE season = '2425' AND table_kind = '{kind}'"""
    for kind in ("form", "season")
)

_RESULTS_MATCH_JOIN = f"""(SELECT result_id, venue FROM ({TEAM_RESULTS}))
JOIN {clean_team_names_sql("match_results")} USING (result_id)"""
SCORELINES = f"""
SELECT result_id, venue, home_team, fthg AS home_goals, ftag AS away_goals, away_team
FROM {_RESULTS_MATCH_JOIN}"""
MATCH_TOTALS = f"""
SELECT result_id, venue, hsh + ash AS total_shots, hst + ast AS total_shots_on_target,
    hc + ac AS total_corners, hy + ay AS total_yellow_cards
FROM {_RESULTS_MATCH_JOIN}"""
RESULT_LETTERS = f"""
SELECT result_id, venue, coalesce('LDW'[sign(goal_difference) + 2], 'L') AS letter, points
FROM ({TEAM_RESULTS})"""

FORM_STATISTICS = f"""
SELECT div_code, team, {", ".join(board_sql.STATISTICS)} FROM ({board_sql.CURRENT_FORM})
WHERE team IN (SELECT unnest([home_team, away_team]) FROM page_requests)"""
REQUESTED_PREVIEWS = board_sql.previews_sql(
    "SELECT DISTINCT home_team, away_team FROM page_requests WHERE '' NOT IN (home_team, away_team)"
)
REQUESTED_COMPARISONS = f"SELECT COLUMNS('(team|pg|rc)$') FROM ({REQUESTED_PREVIEWS})"
REQUESTED_TIPS = f"SELECT COLUMNS('team$|^tip_') FROM ({REQUESTED_PREVIEWS})"
