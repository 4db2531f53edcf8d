"""Source table schemas and column groups shared by the operators."""

from collections.abc import Iterable

CURRENT_SEASON = "2425"
EARLIER_SEASON = "2324"

DIVISION = ("season", "div_code")
TEAM = (*DIVISION, "team")
MATCH_KEY = (*DIVISION, "match_date", "home_team", "away_team")
FIXTURE_KEY = ("league", "match_date", "home_team", "away_team")
RESULT_FILE = ("season", "file_div")
FILE_LINE = ("file_id", "line_no")

# Match statistic -> (home column, away column).
STATISTICS = {
    "goals": ("fthg", "ftag"),
    "half_time_goals": ("hthg", "htag"),
    "shots": ("hsh", "ash"),
    "shots_on_target": ("hst", "ast"),
    "fouls": ("hf", "af"),
    "corners": ("hc", "ac"),
    "yellow_cards": ("hy", "ay"),
    "red_cards": ("hr", "ar"),
}
COUNT_COLUMNS = tuple(column for pair in STATISTICS.values() for column in pair)

# The 23 core result file headers, in file order, mapped to match column names.
CORE_HEADERS = {
    "Div": "div_code",
    "Date": "match_date",
    "Time": "kick_off",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "HTHG": "hthg",
    "HTAG": "htag",
    "HTR": "htr",
    "HS": "hsh",
    "AS": "ash",
    "HST": "hst",
    "AST": "ast",
    "HF": "hf",
    "AF": "af",
    "HC": "hc",
    "AC": "ac",
    "HY": "hy",
    "AY": "ay",
    "HR": "hr",
    "AR": "ar",
}
MATCH_COLUMNS = tuple(CORE_HEADERS.values())

_SCORE_DDL = (
    "season string, div_code string, match_date date, kick_off string, home_team string, "
    "away_team string, fthg int, ftag int, ftr string, hthg int, htag int, htr string"
)
_MATCH_STATS_DDL = (
    "hsh int, ash int, hst int, ast int, hf int, af int, hc int, ac int, "
    "hy int, ay int, hr int, ar int"
)

SOURCE_SCHEMAS = {
    "match_results": (
        f"result_id bigint, {_SCORE_DDL}, referee string, {_MATCH_STATS_DDL}, "
        "odds_home double, odds_draw double, odds_away double, loaded_at timestamp_ntz"
    ),
    "result_files": (
        "file_id bigint, season string, file_div string, fetched_at timestamp_ntz, csv_bytes binary"
    ),
    "result_updates": (
        "update_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, voided boolean, "
        f"{_SCORE_DDL}, {_MATCH_STATS_DDL}"
    ),
    "fixture_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "fixture_list": (
        "fixture_id bigint, league string, match_date date, kick_off string, home_team string, "
        "away_team string, listed_at timestamp_ntz"
    ),
    "team_aliases": "alias_name string, team string",
    "leagues": "div_code string, league string, country string, tier int",
    "page_requests": (
        "request_id bigint, requested_at timestamp_ntz, league string, home_team string, "
        "away_team string, filter_league string, filter_date string, sort_by string"
    ),
}


def order_keys_for_sort(keys: Iterable[str]) -> list[str]:
    """Move team columns to the front of the grouping keys to speed up sorting.

    Spark compares a prefix of the first sort key before comparing full rows, and team names have
    much higher cardinality than seasons.
    """
    return sorted(keys, key=lambda key: not key.endswith("team"))
