"""DuckDB SQL queries for validating and merging match results."""

from matchform.plans.standings_sql import (
    clean_name_sql,
    last_n_games_sql,
    league_table_sql,
    team_results_sql,
)

MATCH_KEY = "season, div_code, match_date, home_team, away_team"
COUNT_COLUMNS = (
    "fthg, ftag, hthg, htag, hsh, ash, hst, ast, hf, af, hc, ac, hy, ay, hr, ar"
)
MATCH_COLUMNS = f"{MATCH_KEY}, kick_off, ftr, htr, {COUNT_COLUMNS}"
HAS_COMPLETE_KEY = (
    "(div_code IS NOT NULL AND match_date IS NOT NULL"
    " AND home_team IS NOT NULL AND away_team IS NOT NULL)"
)


def clean_team_names_sql(table: str) -> str:
    """Return a subquery over ``table`` with the home and away team names cleaned."""
    replacements = f"{clean_name_sql('home_team')} AS home_team, {clean_name_sql('away_team')} AS away_team"
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


LATEST_RESULTS = f"""
SELECT result_id, {MATCH_COLUMNS}, count(*) OVER (PARTITION BY {MATCH_KEY}) AS versions
FROM {clean_team_names_sql("match_results")} WHERE {HAS_COMPLETE_KEY}
QUALIFY row_number() OVER (PARTITION BY {MATCH_KEY} ORDER BY loaded_at DESC, result_id DESC) = 1"""

LATEST_UPDATES = f"""
SELECT {MATCH_COLUMNS}, voided, update_id, count(*) OVER (PARTITION BY {MATCH_KEY}) AS messages
FROM (SELECT DISTINCT * FROM {clean_team_names_sql("result_updates")}) WHERE {HAS_COMPLETE_KEY}
QUALIFY row_number() OVER (PARTITION BY {MATCH_KEY} ORDER BY sent_at DESC, update_id DESC) = 1"""

RESULT_FAULTS = f"""
WITH m AS {clean_team_names_sql("match_results")}
SELECT result_id, 'missing_key' AS fault FROM m WHERE NOT {HAS_COMPLETE_KEY}
UNION ALL SELECT result_id, 'same_team' FROM m WHERE home_team = away_team
UNION ALL SELECT result_id, 'missing_score' FROM m WHERE fthg IS NULL OR ftag IS NULL
UNION ALL SELECT result_id, 'unknown_result' FROM m WHERE coalesce(ftr, '') NOT IN ('H', 'D', 'A')
UNION ALL SELECT result_id, 'result_mismatch' FROM m
    WHERE ftr = 'H' AND fthg <= ftag OR ftr = 'D' AND fthg <> ftag OR ftr = 'A' AND fthg >= ftag
UNION ALL SELECT result_id, 'negative_count' FROM m WHERE list_min([{COUNT_COLUMNS}]) < 0
UNION ALL SELECT result_id, 'half_time_exceeds' FROM m WHERE hthg > fthg OR htag > ftag
UNION ALL SELECT result_id, 'on_target_exceeds' FROM m WHERE hst > hsh OR ast > ash
UNION ALL SELECT result_id, 'superseded' FROM m
    WHERE {HAS_COMPLETE_KEY} AND result_id NOT IN (SELECT result_id FROM ({LATEST_RESULTS}))"""

MERGED_MATCHES = f"""
WITH loaded AS ({LATEST_RESULTS}), sent AS ({LATEST_UPDATES})
SELECT {MATCH_COLUMNS}, 'kept' AS change_kind, NULL::BIGINT AS update_id
FROM loaded ANTI JOIN sent USING ({MATCH_KEY})
UNION ALL
SELECT {MATCH_COLUMNS}, 'updated', update_id FROM sent SEMI JOIN loaded USING ({MATCH_KEY}) WHERE NOT voided
UNION ALL
SELECT {MATCH_COLUMNS}, 'inserted', update_id FROM sent ANTI JOIN loaded USING ({MATCH_KEY}) WHERE NOT voided"""

UPDATED_FORM_TABLE = f"""
WITH merged AS ({MERGED_MATCHES})
SELECT * REPLACE (touched IS NOT NULL AS touched)
FROM ({league_table_sql(last_n_games_sql(team_results_sql("merged", "update_id"), 6, "opponent"))})
LEFT JOIN (SELECT DISTINCT season, div_code, true AS touched FROM ({LATEST_UPDATES}))
    USING (season, div_code)"""
