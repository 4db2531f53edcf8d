"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from matchform.plans import (
    board,
    board_sql,
    history,
    history_sql,
    names,
    names_sql,
    page_requests,
    page_requests_sql,
    results,
    results_sql,
    standings,
    standings_sql,
    streams,
    streams_sql,
)
from matchform.plans.steps import board_steps, name_steps, steps_sql, table_steps
from tests.helpers import assert_same_rows

REFERENCE_QUERIES = {
    results.validate_results: results_sql.RESULT_FAULTS,
    results.latest_results: results_sql.LATEST_RESULTS,
    results.merge_result_updates: results_sql.MERGED_MATCHES,
    results.incremental_form_table: results_sql.UPDATED_FORM_TABLE,
    standings.team_results: standings_sql.TEAM_RESULTS,
    standings.form_results: standings_sql.FORM_RESULTS,
    standings.form_table: standings_sql.FORM_TABLE,
    standings.season_table: standings_sql.SEASON_TABLE,
    standings.standings_report: standings_sql.STANDINGS_REPORT,
    standings.query_stored_standings: standings_sql.OPEN_LEAGUE_STANDINGS,
    standings.venue_tables: standings_sql.VENUE_TABLES,
    standings.form_versus_season: standings_sql.FORM_VERSUS_SEASON,
    names.resolved_fixtures: names_sql.RESOLVED_FIXTURES,
    names.unmapped_teams: names_sql.UNMAPPED_TEAMS,
    names.alias_conflicts: names_sql.ALIAS_CONFLICTS,
    names.alias_chains: names_sql.ALIAS_CHAINS,
    names.club_name_groups: names_sql.CLUB_NAME_GROUPS,
    board.fixture_board: board_sql.FIXTURE_BOARD,
    board.board_orderings: board_sql.BOARD_ORDERINGS,
    board.board_report: board_sql.BOARD_REPORT,
    board.fixture_menus: board_sql.FIXTURE_MENUS,
    board.schedule_strength: board_sql.SCHEDULE_STRENGTH,
    board.daily_top_tips: board_sql.DAILY_TOP_TIPS,
    board.recent_results: board_sql.RECENT_RESULTS,
    board.match_previews: board_sql.MATCH_PREVIEWS,
    board.head_to_head: board_sql.HEAD_TO_HEAD,
    board.preview_scorelines: board_sql.PREVIEW_SCORELINES,
    board.fixture_clashes: board_sql.FIXTURE_CLASHES,
    board.settled_tips: board_sql.SETTLED_TIPS,
    page_requests.board_requests: page_requests_sql.BOARD_REQUESTS,
    page_requests.requested_standings: page_requests_sql.REQUESTED_STANDINGS,
    page_requests.requested_team_stats: page_requests_sql.REQUESTED_TEAM_STATS,
    history.weekly_standings: history_sql.WEEKLY_STANDINGS,
    history.pre_match_form: history_sql.PRE_MATCH_FORM,
    history.team_streaks: history_sql.TEAM_STREAKS,
    history.division_moves: history_sql.DIVISION_MOVES,
    history.tips_backtest: history_sql.TIPS_BACKTEST,
    history.rating_backtest: history_sql.RATING_BACKTEST,
    history.half_time_swings: history_sql.HALF_TIME_SWINGS,
    history.team_market_rates: history_sql.TEAM_MARKET_RATES,
    history.league_trends: history_sql.LEAGUE_TRENDS,
    history.referee_cards: history_sql.REFEREE_CARDS,
    streams.stream_league_totals: streams_sql.SEASON_TOTALS,
    streams.stream_form_table: streams_sql.LIVE_FORM_TABLE,
    streams.stream_result_updates: results_sql.LATEST_UPDATES,
    streams.stream_update_delays: streams_sql.UPDATE_DELAYS,
    streams.stream_unmapped_names: streams_sql.UNMAPPED_NAMES,
    streams.stream_fixture_settlement: streams_sql.SETTLEMENTS,
    table_steps.strip_names: steps_sql.CLEAN_NAMES,
    table_steps.home_perspective: steps_sql.HOME_VIEW,
    table_steps.away_perspective: steps_sql.AWAY_VIEW,
    table_steps.stack_perspectives: steps_sql.BOTH_VIEWS,
    table_steps.match_points: steps_sql.POINTS,
    table_steps.outcome_flags: steps_sql.OUTCOME_FLAGS,
    table_steps.goal_difference: steps_sql.GOAL_DIFFERENCES,
    table_steps.last_n_games: steps_sql.SEASON_RESULTS,
    table_steps.tag_window: steps_sql.WINDOW_TAGS,
    table_steps.team_totals: steps_sql.ALL_GAMES_TOTALS,
    table_steps.outcome_percentages: steps_sql.PERCENTAGES,
    table_steps.per_game_rates: steps_sql.RATES,
    table_steps.league_position: steps_sql.POSITIONS,
    table_steps.attack_ranks: steps_sql.ATTACK_RANKS,
    table_steps.defence_ranks: steps_sql.DEFENCE_RANKS,
    table_steps.composite_rating: steps_sql.RATINGS,
    table_steps.league_table: steps_sql.ALL_GAMES_TABLE,
    table_steps.name_leagues: steps_sql.NAMED_TEAMS,
    table_steps.write_table: standings_sql.TEAM_RESULTS,
    table_steps.read_table: steps_sql.ALIAS_ROWS,
    table_steps.query_tables: steps_sql.LEAGUE_LEADERS,
    name_steps.fixture_teams: steps_sql.FIXTURE_NAMES,
    name_steps.distinct_table_teams: steps_sql.TABLE_NAMES,
    name_steps.unmapped_fixture_teams: steps_sql.UNMAPPED_FIXTURE_NAMES,
    name_steps.unmapped_table_teams: steps_sql.UNMAPPED_TABLE_NAMES,
    name_steps.resolve_aliases: steps_sql.RESOLVED_NAMES,
    board_steps.rate_fixtures: steps_sql.FIXTURE_RATINGS,
    board_steps.rating_gap: steps_sql.RATING_GAPS,
    board_steps.favourite_side: steps_sql.FAVOURITES,
    board_steps.predicted_totals: steps_sql.PREDICTIONS,
    board_steps.report_values: steps_sql.DISPLAY_AND_RAW_VALUES,
    board_steps.distinct_leagues: steps_sql.LISTED_LEAGUES,
    board_steps.distinct_dates: steps_sql.LISTED_DATES,
    board_steps.filter_fixtures: steps_sql.OPEN_LEAGUE_FIXTURES,
    board_steps.sort_fixtures: steps_sql.BOARD_BY_GAP,
    board_steps.form_standings: steps_sql.FORM_STANDINGS,
    board_steps.season_standings: steps_sql.SEASON_STANDINGS,
    board_steps.scoreline: steps_sql.SCORELINES,
    board_steps.result_letter: steps_sql.RESULT_LETTERS,
    board_steps.match_totals: steps_sql.MATCH_TOTALS,
    board_steps.team_stats: steps_sql.FORM_STATISTICS,
    board_steps.compare_teams: steps_sql.REQUESTED_COMPARISONS,
    board_steps.match_tips: steps_sql.REQUESTED_TIPS,
    board_steps.match_preview: steps_sql.REQUESTED_PREVIEWS,
}
SENSITIVE_TO_GROUP_SIZE = [
    standings.form_table,
    board.fixture_board,
    history.weekly_standings,
    history.pre_match_form,
    history.team_streaks,
    history.rating_backtest,
]


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_sql(spark, data, query):
    assert_same_rows(query(spark, data.path), data.sql(REFERENCE_QUERIES[query]))


@pytest.mark.parametrize("query", SENSITIVE_TO_GROUP_SIZE)
def test_query_matches_sql_with_large_groups(spark, data, crowded, query):
    assert_same_rows(query(spark, data.path), data.sql(REFERENCE_QUERIES[query]))
