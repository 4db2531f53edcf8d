"""DuckDB reference queries for alias resolution and validation."""

from matchform.plans.results_sql import clean_team_names_sql
from matchform.plans.standings_sql import TEAM_RESULTS

_ALIAS_LOOKUP = """(SELECT alias_name, min(team) AS team FROM team_aliases
    WHERE alias_name IS NOT NULL AND team IS NOT NULL GROUP BY ALL)"""

RESOLVED_FIXTURES = f"""
SELECT fixture_id, league, div_code, match_date, kick_off,
    coalesce(h.team, home_team) AS home_team, coalesce(a.team, away_team) AS away_team,
    h.team IS NOT NULL AS home_resolved, a.team IS NOT NULL AS away_resolved
FROM {clean_team_names_sql("fixture_list")}
LEFT JOIN (SELECT league, min(div_code) AS div_code FROM leagues GROUP BY ALL) USING (league)
LEFT JOIN {_ALIAS_LOOKUP} h ON h.alias_name = home_team
LEFT JOIN {_ALIAS_LOOKUP} a ON a.alias_name = away_team"""

FIXTURE_TEAMS = f"""
SELECT * FROM (
    SELECT fixture_id, league, listed_at, unnest([home_team, away_team]) AS team_name
    FROM {clean_team_names_sql("fixture_list")})
WHERE team_name IS NOT NULL"""

UNMAPPED_TEAMS = f"""
SELECT * FROM (
    SELECT 'fixture' AS origin, team_name FROM ({FIXTURE_TEAMS})
    UNION SELECT 'table', team FROM ({TEAM_RESULTS}))
ANTI JOIN team_aliases ON alias_name = team_name"""

ALIAS_CONFLICTS = r"""
WITH a AS (SELECT * FROM team_aliases WHERE alias_name IS NOT NULL)
SELECT * FROM (
    SELECT alias_name, 'repeated' AS fault FROM a GROUP BY alias_name, team HAVING count(*) > 1
    UNION SELECT alias_name, 'ambiguous' FROM a GROUP BY 1 HAVING count(DISTINCT team) > 1
    UNION SELECT alias_name, 'no_team' FROM a WHERE team IS NULL
    UNION SELECT a.alias_name, 'chained' FROM a JOIN a b ON a.team = b.alias_name
        WHERE a.team <> a.alias_name AND b.team <> b.alias_name
    UNION SELECT alias_name, 'padded' FROM a
        WHERE regexp_matches(alias_name, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$'))
JOIN (SELECT alias_name, count(*) AS alias_rows FROM a GROUP BY ALL) USING (alias_name)"""

ALIAS_CHAINS = f"""
WITH RECURSIVE moves AS (SELECT * FROM {_ALIAS_LOOKUP} WHERE alias_name <> team),
walks(origin, here, seen) AS (
    SELECT alias_name, alias_name, [alias_name] FROM {_ALIAS_LOOKUP}
    UNION ALL
    SELECT origin, team, list_append(seen, team) FROM walks JOIN moves ON alias_name = here
    WHERE NOT list_contains(seen, team))
SELECT alias_name, here AS final_team, (len(seen) - 1)::INT AS hops, here IS NULL AS circular
FROM {_ALIAS_LOOKUP}
LEFT JOIN (SELECT * FROM walks ANTI JOIN moves ON alias_name = here) ON origin = alias_name"""

CLUB_NAME_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT alias_name AS one, team AS other FROM team_aliases
    UNION SELECT team, alias_name FROM team_aliases),
reached(team_name, member) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION SELECT team_name, other FROM reached JOIN links ON one = member WHERE other IS NOT NULL)
SELECT team_name, min(member) AS group_name, count(*) AS group_size, count(team) AS table_teams
FROM reached LEFT JOIN (SELECT DISTINCT team FROM ({TEAM_RESULTS})) ON team = member
GROUP BY ALL"""
