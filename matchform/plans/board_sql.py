"""DuckDB reference queries for the fixture board and match previews."""

from matchform.plans.names_sql import RESOLVED_FIXTURES
from matchform.plans.results_sql import LATEST_RESULTS, clean_team_names_sql
from matchform.plans.standings_sql import (
    FORM_RESULTS,
    FORM_TABLE,
    round_1dp_sql,
    round_2dp_sql,
)

CURRENT_FORM = f"SELECT * FROM ({FORM_TABLE}) WHERE season = '2425'"
STATISTICS = "ppg g_pg ga_pg gd_pg yc_pg yca_pg rc sh_pg sha_pg sht_pg shta_pg c_pg ca_pg".split()


def expected_total_sql(for_col: str, against_col: str) -> str:
    """Build SQL for the expected match total from form rows aliased ``h`` and ``v``."""
    return f"((h.{for_col} + h.{against_col}) + (v.{for_col} + v.{against_col})) / 2"


_RATING_GAP = round_2dp_sql("abs(h.rating - v.rating)")
FIXTURE_BOARD = f"""
WITH form AS (SELECT *, count(*) OVER (PARTITION BY div_code) AS teams FROM ({CURRENT_FORM}))
SELECT fixture_id, league, match_date, kick_off, home_team, away_team,
    row_number() OVER (ORDER BY match_date NULLS FIRST, kick_off NULLS FIRST, fixture_id)
        AS board_no,
    h.rating AS home_rank, v.rating AS away_rank, {_RATING_GAP} AS rank_diff,
    {round_2dp_sql(f"100 * {_RATING_GAP} / greatest(h.teams - 1, 1)")} AS rank_diff_chart,
    CASE sign(h.rating - v.rating) WHEN -1 THEN 'Home' WHEN 1 THEN 'Away' END AS favourite,
    {expected_total_sql("g_pg", "ga_pg")} AS predicted_goals,
    {expected_total_sql("sht_pg", "shta_pg")} AS predicted_shots_on_target,
    {expected_total_sql("yc_pg", "yca_pg")} AS predicted_cards,
    {expected_total_sql("c_pg", "ca_pg")} AS predicted_corners
FROM ({RESOLVED_FIXTURES}) x
LEFT JOIN form h ON h.div_code = x.div_code AND h.team = home_team
LEFT JOIN form v ON v.div_code = x.div_code AND v.team = away_team"""

BOARD_ORDERINGS = f"""
SELECT fixture_id, board_no AS by_match_date,
    row_number() OVER (ORDER BY rank_diff DESC NULLS LAST, fixture_id) AS by_rank_diff,
    row_number() OVER (ORDER BY home_rank NULLS FIRST, fixture_id) AS by_home_rank,
    row_number() OVER (ORDER BY away_rank NULLS FIRST, fixture_id) AS by_away_rank
FROM ({FIXTURE_BOARD})"""

DISPLAY_COLUMNS = f"""match_date::VARCHAR AS date_text, kick_off, league, home_team, away_team,
    favourite, {round_1dp_sql("home_rank")} AS home_rating, {round_1dp_sql("away_rank")} AS away_rating,
    trunc(predicted_goals)::INT AS goals, trunc(predicted_shots_on_target)::INT AS shots_on_target,
    trunc(predicted_cards)::INT AS cards, trunc(predicted_corners)::INT AS corners"""
BOARD_REPORT = f"SELECT fixture_id, {DISPLAY_COLUMNS} FROM ({FIXTURE_BOARD})"

FIXTURE_MENUS = """
SELECT 'league' AS menu, league AS choice, count(*) AS fixtures FROM fixture_list GROUP BY league
UNION ALL SELECT 'date', match_date::VARCHAR, count(*) FROM fixture_list GROUP BY match_date"""

SCHEDULE_STRENGTH = f"""
WITH rated AS (
    SELECT DISTINCT league, match_date, home_team, away_team, home_rank, away_rank
    FROM ({FIXTURE_BOARD}) WHERE home_rank + away_rank IS NOT NULL AND home_team <> away_team)
SELECT league, team, count(*) AS fixtures, sum(at_home)::BIGINT AS home_fixtures,
    avg(rating) AS mean_opponent_rating,
    first(opponent ORDER BY rating, opponent) AS toughest_opponent
FROM (SELECT league, home_team AS team, 1 AS at_home, away_team AS opponent, away_rank AS rating
      FROM rated UNION ALL SELECT league, away_team, 0, home_team, home_rank FROM rated)
GROUP BY ALL"""

DAILY_TOP_TIPS = f"""
WITH listed AS (
    SELECT * FROM ({FIXTURE_BOARD}) WHERE match_date IS NOT NULL AND predicted_goals IS NOT NULL
    QUALIFY fixture_id = min(fixture_id) OVER (
        PARTITION BY league, match_date, home_team, away_team)),
tips AS (
    SELECT match_date, fixture_id, league, home_team, away_team,
        unnest(['goals', 'shots_on_target', 'cards', 'corners']) AS market,
        round(unnest([predicted_goals, predicted_shots_on_target, predicted_cards,
                      predicted_corners]), 3) AS predicted
    FROM listed)
SELECT *, (row_number() OVER (
    PARTITION BY match_date, market ORDER BY predicted DESC, fixture_id))::INT AS place
FROM tips QUALIFY place <= 10"""

RECENT_RESULTS = f"""
SELECT season, team, result_id, match_date,
    (row_number() OVER (PARTITION BY season, team
        ORDER BY match_date DESC NULLS LAST, venue DESC, result_id))::INT AS recent_no,
    CASE venue WHEN 'Home' THEN team ELSE opponent END AS home_team,
    CASE venue WHEN 'Home' THEN goals ELSE goals_opponent END AS home_goals,
    CASE venue WHEN 'Away' THEN goals ELSE goals_opponent END AS away_goals,
    CASE venue WHEN 'Away' THEN team ELSE opponent END AS away_team,
    CASE sign(goal_difference) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS letter,
    shots + shots_opponent AS total_shots,
    shots_on_target + shots_on_target_opponent AS total_shots_on_target,
    corners + corners_opponent AS total_corners,
    yellow_cards + yellow_cards_opponent AS total_yellow_cards
FROM ({FORM_RESULTS}) QUALIFY recent_no <= 8"""


def previews_sql(pairs_query: str) -> str:
    """Build SQL that previews each team pair returned by ``pairs_query``."""
    return f"""
    WITH clubs AS (
        SELECT * FROM ({CURRENT_FORM})
        JOIN (SELECT team, string_agg(letter, '' ORDER BY recent_no) AS form
              FROM ({RECENT_RESULTS}) WHERE season = '2425' GROUP BY ALL) USING (team)
        QUALIFY div_code = min(div_code) OVER (PARTITION BY team))
    SELECT pairs.*, coalesce(h.form, '') AS home_form, coalesce(v.form, '') AS away_form,
        {", ".join(f"h.{x} AS home_{x}, v.{x} AS away_{x}" for x in STATISTICS)},
        trunc({expected_total_sql("sht_pg", "shta_pg")})::INT AS tip_shots_on_target,
        trunc({expected_total_sql("yc_pg", "yca_pg")})::INT AS tip_yellow_cards,
        trunc({expected_total_sql("c_pg", "ca_pg")})::INT AS tip_corners
    FROM ({pairs_query}) pairs
    LEFT JOIN clubs h ON h.team = home_team LEFT JOIN clubs v ON v.team = away_team"""


MATCH_PREVIEWS = previews_sql(
    f"SELECT fixture_id, home_team, away_team FROM ({RESOLVED_FIXTURES})"
)

HEAD_TO_HEAD = f"""
SELECT fixture_id, x.home_team, x.away_team, count(result_id) AS meetings,
    count(*) FILTER (winner = x.home_team) AS home_side_wins,
    count(*) FILTER (fthg = ftag) AS draws,
    count(*) FILTER (winner = x.away_team) AS away_side_wins,
    avg(fthg + ftag) AS mean_goals, max(m.match_date) AS last_met
FROM ({RESOLVED_FIXTURES}) x LEFT JOIN (
    SELECT *, CASE sign(fthg - ftag) WHEN 1 THEN home_team WHEN -1 THEN away_team END AS winner
    FROM ({LATEST_RESULTS}) WHERE fthg + ftag IS NOT NULL AND home_team <> away_team) m
ON least(m.home_team, m.away_team) = least(x.home_team, x.away_team)
    AND greatest(m.home_team, m.away_team) = greatest(x.home_team, x.away_team)
    AND m.match_date < x.match_date
GROUP BY ALL"""

PREVIEW_SCORELINES = f"""
SELECT * EXCLUDE (season, result_id)
FROM (SELECT fixture_id, unnest(['Home', 'Away']) AS side, unnest([home_team, away_team]) AS team
      FROM ({RESOLVED_FIXTURES}))
JOIN ({RECENT_RESULTS}) USING (team) WHERE season = '2425'"""

FIXTURE_CLASHES = f"""
WITH listed AS MATERIALIZED (
    SELECT league, match_date, home_team, away_team, min(fixture_id) AS fixture_id
    FROM ({RESOLVED_FIXTURES}) WHERE league IS NOT NULL AND match_date IS NOT NULL GROUP BY ALL)
SELECT league, match_date, team, count(*) AS matches, min(fixture_id) AS first_fixture_id,
    max(fixture_id) AS last_fixture_id
FROM (SELECT *, home_team AS team FROM listed UNION SELECT *, away_team FROM listed)
WHERE team IS NOT NULL GROUP BY ALL HAVING matches > 1"""

SETTLED_TIPS = f"""
SELECT fixture_id, market, tip, if(voided, NULL, total)::BIGINT AS actual,
    CASE WHEN voided THEN 'void' WHEN total IS NULL THEN 'open' WHEN total < tip THEN 'missed'
        ELSE 'reached' END AS outcome
FROM (
    SELECT fixture_id, voided, unnest(['goals', 'shots_on_target', 'cards', 'corners']) AS market,
        unnest([goals, shots_on_target, cards, corners]) AS tip,
        unnest([fthg + ftag, hst + ast, hy + ay, hc + ac]) AS total
    FROM ({BOARD_REPORT}) JOIN leagues USING (league)
    LEFT JOIN (
        SELECT DISTINCT ON (div_code, match_date, home_team, away_team) *,
            match_date::VARCHAR AS date_text
        FROM {clean_team_names_sql("result_updates")} ORDER BY sent_at DESC, update_id DESC)
    USING (div_code, date_text, home_team, away_team))
WHERE tip IS NOT NULL"""
