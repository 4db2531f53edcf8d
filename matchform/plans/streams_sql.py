"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from matchform.plans.names_sql import FIXTURE_TEAMS, RESOLVED_FIXTURES
from matchform.plans.results_sql import clean_team_names_sql
from matchform.plans.standings_sql import (
    FORM_RESULTS,
    FORM_TABLE,
    TEAM_RESULTS,
    team_totals_sql,
)

SEASON_TOTALS = f"""
SELECT * EXCLUDE (table_games) FROM ({team_totals_sql(TEAM_RESULTS)})
JOIN (SELECT season, div_code, team, max(match_date) AS last_played
      FROM ({TEAM_RESULTS}) GROUP BY ALL) USING (season, div_code, team)"""

LIVE_FORM_TABLE = f"""
SELECT season, div_code, pos, team, p, w, d, l, f, a, gd, pts, ppg, rating, form_letters
FROM ({FORM_TABLE})
JOIN (SELECT season, div_code, team,
          string_agg('LD-W'[points + 1], '' ORDER BY game_no) AS form_letters
      FROM ({FORM_RESULTS}) GROUP BY ALL) USING (season, div_code, team)"""

UPDATE_DELAYS = """
SELECT sent_at::DATE AS sent_day, div_code, count(*) AS messages, count(*) FILTER (voided) AS voids,
    count(*) FILTER (delay > 3600) AS late_messages, max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT *, trunc((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::BIGINT AS delay
      FROM result_updates)
GROUP BY ALL"""

UNMAPPED_NAMES = f"""
SELECT team_name, count(*) AS mentions, min(listed_at) AS first_listed,
    first(fixture_id ORDER BY listed_at, fixture_id) AS first_fixture_id
FROM ({FIXTURE_TEAMS}) ANTI JOIN team_aliases ON alias_name = team_name GROUP BY ALL"""

SETTLEMENTS = f"""
SELECT DISTINCT fixture_id, update_id, voided, fthg, ftag, hst + ast AS total_shots_on_target,
    hy + ay AS total_yellow_cards, hc + ac AS total_corners
FROM ({RESOLVED_FIXTURES})
JOIN (SELECT fixture_id, listed_at FROM fixture_list) USING (fixture_id)
JOIN {clean_team_names_sql("result_updates")} USING (div_code, match_date, home_team, away_team)
WHERE sent_at BETWEEN listed_at AND listed_at + INTERVAL 60 DAY"""
