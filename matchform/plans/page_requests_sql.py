"""DuckDB SQL queries for page request responses."""

from matchform.plans.board_sql import BOARD_ORDERINGS, CURRENT_FORM, STATISTICS
from matchform.plans.standings_sql import STANDINGS_REPORT

REQUESTED_BOARD_ROWS = f"""
SELECT request_id, sort_used, fixture_id,
    CASE sort_used WHEN 'Match_Date' THEN by_match_date WHEN 'Rank_Diff' THEN by_rank_diff
        WHEN 'Home_Rank' THEN by_home_rank WHEN 'Away_Rank' THEN by_away_rank END AS place
FROM (
    SELECT request_id, filter_league, filter_date,
        CASE WHEN coalesce(sort_by, '') = '' THEN 'Match_Date'
            WHEN sort_by IN ('Match_Date', 'Rank_Diff', 'Home_Rank', 'Away_Rank') THEN sort_by
        END AS sort_used
    FROM page_requests)
LEFT JOIN (SELECT * FROM ({BOARD_ORDERINGS}) JOIN fixture_list USING (fixture_id))
    ON coalesce(filter_league, 'All') IN ('All', league)
    AND coalesce(filter_date, 'All') IN ('All', match_date::VARCHAR)"""

BOARD_REQUESTS = f"""
SELECT request_id, count(fixture_id) AS fixtures, sort_used,
    arg_min(fixture_id, place) AS first_fixture_id
FROM ({REQUESTED_BOARD_ROWS}) GROUP BY ALL"""

REQUESTED_STANDINGS = f"""
SELECT request_id, table_kind, team, pos, p, gd, pts, teams, leader, leader_games
FROM page_requests JOIN (
    SELECT *, count(*) OVER (PARTITION BY table_kind, div_code) AS teams,
        first_value(team) OVER (PARTITION BY table_kind, div_code ORDER BY pos) AS leader
    FROM ({STANDINGS_REPORT}) WHERE season = '2425') USING (league)
WHERE league <> '' AND team IN (home_team, away_team)"""

REQUESTED_TEAM_STATS = f"""
SELECT request_id, side, div_code, league, team, {", ".join(STATISTICS)}
FROM (SELECT request_id, 'Home' AS side, home_team AS team FROM page_requests
      UNION ALL SELECT request_id, 'Away', away_team FROM page_requests)
JOIN ({CURRENT_FORM}) USING (team) LEFT JOIN leagues USING (div_code)"""
