"""DuckDB reference queries for history, backtests and trends, using self-joins, not running sums."""

from matchform.plans.board_sql import expected_total_sql
from matchform.plans.standings_sql import (
    SEASON_TABLE,
    TEAM_RESULTS,
    clean_name_sql,
    last_n_games_sql,
    league_table_sql,
    team_rates_sql,
    round_2dp_sql,
)

_DATED_RESULTS_CTE = f"""dated AS (
    SELECT *, date_trunc('week', match_date)::DATE AS monday FROM ({TEAM_RESULTS})
    WHERE match_date IS NOT NULL),
weeks AS (SELECT DISTINCT season, div_code, monday AS week_start FROM dated)"""

WEEKLY_STANDINGS = f"""
WITH {_DATED_RESULTS_CTE},
so_far AS (
    SELECT season, div_code, week_start, team, count(*) AS p, coalesce(sum(goals), 0)::BIGINT AS f,
        coalesce(sum(goal_difference), 0)::BIGINT AS gd, sum(points)::BIGINT AS pts
    FROM dated JOIN weeks USING (season, div_code) WHERE monday <= week_start GROUP BY ALL),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY season, div_code, week_start
        ORDER BY pts DESC, gd DESC, f DESC, team DESC))::INT AS pos
    FROM so_far)
SELECT *, lag(pos) OVER (PARTITION BY season, div_code, team ORDER BY week_start) - pos
    AS places_gained
FROM placed"""

_MATCH_DAY_KEY = "season, div_code, match_day"
PRE_MATCH_FORM = f"""
WITH {_DATED_RESULTS_CTE},
earlier AS (
    SELECT * FROM dated
    JOIN (SELECT DISTINCT season, div_code, team, match_date AS match_day FROM dated)
        USING (season, div_code, team)
    WHERE match_date < match_day),
form AS (
    SELECT * FROM ({team_rates_sql(last_n_games_sql("FROM earlier", 6, group=_MATCH_DAY_KEY), _MATCH_DAY_KEY)})
    JOIN (SELECT {_MATCH_DAY_KEY}, team, max(match_date) AS last_played FROM earlier GROUP BY ALL)
        USING ({_MATCH_DAY_KEY}, team))
SELECT result_id, venue, season, div_code, team, match_date, coalesce(p, 0)::INT AS games,
    (match_date - last_played)::INT AS rest_days,
    ppg, g_pg, ga_pg, sht_pg, shta_pg, yc_pg, yca_pg, c_pg, ca_pg
FROM (SELECT *, match_date AS match_day FROM dated) LEFT JOIN form USING ({_MATCH_DAY_KEY}, team)"""

PAST_TIPS = f"""
WITH sides AS (SELECT * FROM ({PRE_MATCH_FORM}) WHERE games = 6)
SELECT * FROM (
    SELECT result_id, m.season, m.div_code,
        unnest(['goals', 'shots_on_target', 'yellow_cards', 'corners']) AS market,
        unnest([fthg + ftag, hst + ast, hy + ay, hc + ac]) AS actual,
        unnest([{expected_total_sql("g_pg", "ga_pg")}, {expected_total_sql("sht_pg", "shta_pg")},
                {expected_total_sql("yc_pg", "yca_pg")}, {expected_total_sql("c_pg", "ca_pg")}]) AS formula
    FROM match_results m JOIN sides h USING (result_id) JOIN sides v USING (result_id)
    WHERE h.venue = 'Home' AND v.venue = 'Away')
WHERE actual IS NOT NULL"""

TIPS_BACKTEST = f"""
SELECT season, div_code, market, count(*) AS tips,
    count(*) FILTER (actual >= trunc(formula)) AS tips_reached,
    avg(actual - trunc(formula)) AS mean_error, avg(abs(actual - trunc(formula))) AS mean_abs_error
FROM ({PAST_TIPS}) GROUP BY ALL"""

_WEEK_KEY = "season, div_code, week_start"
RATING_BACKTEST = f"""
WITH {_DATED_RESULTS_CTE},
earlier AS (SELECT * FROM dated JOIN weeks USING (season, div_code) WHERE monday < week_start),
ratings AS ({league_table_sql(last_n_games_sql("FROM earlier", 6, group=_WEEK_KEY), _WEEK_KEY)}),
backed AS (
    SELECT season, least(floor({round_2dp_sql("abs(h.rating - v.rating)")}), 10)::INT AS gap_band, ftr,
        ftr = if(h.rating < v.rating, 'H', 'A') AS won,
        if(h.rating < v.rating, odds_home, odds_away) AS odds
    FROM (SELECT *, date_trunc('week', match_date)::DATE AS week_start FROM match_results)
    JOIN ratings h USING ({_WEEK_KEY}) JOIN ratings v USING ({_WEEK_KEY})
    WHERE h.team = {clean_name_sql("home_team")} AND v.team = {clean_name_sql("away_team")}
        AND h.rating <> v.rating AND ftr IN ('H', 'D', 'A'))
SELECT season, gap_band, count(*) AS games, count(*) FILTER (won) AS favourite_wins,
    count(*) FILTER (ftr = 'D') AS draws, count(*) FILTER (isfinite(odds) AND odds > 1) AS bets,
    coalesce(sum(odds) FILTER (won AND isfinite(odds) AND odds > 1), 0) AS returned
FROM backed GROUP BY ALL"""

TEAM_STREAKS = f"""
WITH {_DATED_RESULTS_CTE}
SELECT season, div_code, team,
    list_max([len(run) FOR run IN regexp_split_to_array(form, '[DL]')])::INT AS longest_winning,
    list_max([len(run) FOR run IN regexp_split_to_array(form, 'L')])::INT AS longest_unbeaten,
    list_max([len(run) FOR run IN regexp_split_to_array(form, '[WD]')])::INT AS longest_losing,
    form[1] AS current_outcome, (len(form) - len(ltrim(form, form[1])))::INT AS current_length
FROM (SELECT season, div_code, team, string_agg('LD-W'[points + 1], ''
          ORDER BY match_date DESC, venue DESC, result_id) AS form
      FROM dated GROUP BY ALL)"""

DIVISION_MOVES = f"""
WITH main AS (
    SELECT * FROM ({SEASON_TABLE})
    QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY p DESC, div_code) = 1),
moves AS (
    SELECT team, season, lag(season) OVER seasons AS from_season,
        lag(div_code) OVER seasons AS from_div, div_code AS to_div,
        lag(pos) OVER seasons AS from_pos, pos AS to_pos
    FROM main WINDOW seasons AS (PARTITION BY team ORDER BY season))
SELECT moves.*, CASE sign(if(a.country = b.country, a.tier - b.tier, 0))
    WHEN 1 THEN 'promoted' WHEN -1 THEN 'relegated' ELSE 'other' END AS move_kind
FROM moves LEFT JOIN leagues a ON a.div_code = from_div LEFT JOIN leagues b ON b.div_code = to_div
WHERE from_div <> to_div"""

_SWING_COUNTS = ", ".join(
    f"count(*) FILTER (at_half = {half_time_code} AND at_end = {full_time_code}) AS {state}_{outcome}"
    for half_time_code, state in enumerate(("behind", "level", "ahead"), 1)
    for full_time_code, outcome in enumerate(("lost", "drawn", "won"), 1)
)
HALF_TIME_SWINGS = f"""
SELECT season, div_code, team, {_SWING_COUNTS},
    sum([0, 1, 3][at_end] - [0, 1, 3][at_half])::BIGINT AS points_swing
FROM (SELECT *, sign(half_time_goals - half_time_goals_opponent) + 2 AS at_half,
          sign(goal_difference) + 2 AS at_end FROM ({TEAM_RESULTS}))
WHERE at_half + at_end IS NOT NULL GROUP BY ALL"""

TEAM_MARKET_RATES = f"""
SELECT season, div_code, team, count(*) AS games,
    avg((goals + goals_opponent > 2.5)::INT) AS over_goals,
    avg((least(goals, goals_opponent) > 0)::INT) FILTER (goal_difference IS NOT NULL)
        AS both_scored,
    avg((goals_opponent = 0)::INT) FILTER (goal_difference IS NOT NULL) AS clean_sheets,
    avg((corners + corners_opponent > 9.5)::INT) AS over_corners,
    avg((yellow_cards + yellow_cards_opponent > 3.5)::INT) AS over_cards
FROM ({TEAM_RESULTS}) GROUP BY ALL"""

LEAGUE_TRENDS = """
SELECT CASE grouping(season, country, div_code)
        WHEN 0 THEN 'division' WHEN 1 THEN 'country' WHEN 3 THEN 'season' ELSE 'all' END AS grain,
    season, country, div_code, count(*) AS games,
    avg((ftr = 'H')::INT) AS home_win_share, avg((ftr = 'D')::INT) AS draw_share,
    avg(fthg + ftag) AS mean_goals, avg(hst + ast) AS mean_shots_on_target,
    avg(hc + ac) AS mean_corners, avg(hy + ay) AS mean_yellow_cards
FROM match_results LEFT JOIN leagues USING (div_code)
WHERE div_code IS NOT NULL AND ftr IN ('H', 'D', 'A')
GROUP BY ROLLUP (season, country, div_code) HAVING count(*) > 0"""

REFEREE_CARDS = f"""
SELECT season, div_code, referee, count(*) AS games, avg(yellows) AS yellows_pg,
    avg(reds) AS reds_pg, avg(yellows) / nullif(max(usual), 0) AS strictness
FROM (SELECT season, div_code, {clean_name_sql("referee")} AS referee, hy + ay AS yellows, hr + ar AS reds,
          avg(hy + ay) OVER (PARTITION BY season, div_code) AS usual
      FROM match_results WHERE div_code IS NOT NULL AND hy + ay + hr + ar IS NOT NULL)
WHERE referee IS NOT NULL GROUP BY ALL"""
