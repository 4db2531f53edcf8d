"""Test reports on small synthetic seasons against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from matchform.plans import board, history, names
from tests.helpers import to_sorted_tuples, write_tables


def day(offset: int) -> date:
    """Return the date `offset` days after Monday 2025-01-06."""
    return date(2025, 1, 6) + timedelta(offset)


def make_match(
    day_offset: int,
    home_team: str,
    home_goals: int,
    away_goals: int,
    away_team: str,
    **overrides
) -> dict:
    ftr = "H" if home_goals > away_goals else "A" if home_goals < away_goals else "D"
    match = dict(season="2425", div_code="X1", match_date=day(day_offset), ftr=ftr)
    return (
        match
        | dict(
            home_team=home_team, away_team=away_team, fthg=home_goals, ftag=away_goals
        )
        | overrides
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes matches and any extra tables, runs a query and sorts its rows."""

    def run_query(query, matches: list[dict], *columns: str, **tables) -> list[tuple]:
        matches_with_ids = [
            {**match, "result_id": result_id} for result_id, match in enumerate(matches)
        ]
        leagues = [("X1", "Oak", "Woodland", 1), ("X2", "Pine", "Woodland", 2)]
        data_dir = write_tables(
            tmp_path, match_results=matches_with_ids, leagues=leagues, **tables
        )
        return to_sorted_tuples(query(spark, data_dir), *columns)

    return run_query


# All three teams tie at rank 2 on the five missing metrics. A, B and C rank 1, 2 and 3 on the other
# five, giving ratings of 1.5, 2.0 and 2.5. Their matches average 3.5, 2.5 and 3 total goals.
ROUND_ROBIN = [
    make_match(0, "A", 2, 1, "B"),
    make_match(1, "B", 2, 0, "C"),
    make_match(2, "C", 0, 4, "A"),
]
FIXTURES = [
    (1, "Oak", day(12), "15:00", "B", "A"),
    (2, "Oak", day(12), "17:00", "B", "A"),
    (3, "Oak", day(12), "15:00", "A", "C"),
    (4, "Oak", day(13), "15:00", "C", "B"),
    (5, "Oak", day(13), "15:00", "C", "Unknown"),
]


def test_weekly_standings_forward_fill_idle_teams_and_skip_empty_weeks(run):
    matches = [make_match(6, "A", 1, 0, "B"), make_match(14, "B", 3, 0, "C")]
    columns = ("week_start", "pos", "team", "p", "f", "gd", "pts", "places_gained")
    assert run(history.weekly_standings, matches, *columns) == [
        (day(0), 1, "A", 1, 1, 1, 3, None),
        (day(0), 2, "B", 1, 0, -1, 0, None),
        (day(14), 1, "B", 2, 3, 2, 3, 1),
        (day(14), 2, "A", 1, 1, 1, 3, -1),
        (day(14), 3, "C", 1, 0, -3, 0, None),
    ]


def test_rating_backtest_picks_favourite_as_of_week_start(run):
    next_week = [
        make_match(7, "B", 0, 1, "A", odds_home=4.0, odds_away=1.5),
        make_match(8, "C", 9, 0, "B", odds_home=5.0, odds_away=2.0),
        make_match(9, "A", 1, 1, "C", odds_home=1.0),
    ]
    assert run(history.rating_backtest, ROUND_ROBIN + next_week) == [
        ("2425", 0, 2, 1, 0, 2, 1.5),
        ("2425", 1, 1, 0, 1, 0, 0.0),
    ]


def test_tips_backtest_starts_at_the_seventh_game(run):
    # The tips are 3 goals, then 2.67 truncated to 2. The input has no stats for other markets.
    matches = [make_match(day_offset, "A", 2, 1, "B") for day_offset in range(6)]
    matches += [make_match(6, "A", 1, 0, "B"), make_match(7, "B", 3, 2, "A")]
    assert run(history.tips_backtest, matches) == [
        ("2425", "X1", "goals", 2, 1, 0.5, 2.5)
    ]


def test_division_moves(run):
    matches = [
        make_match(0, "A", 1, 0, "B", season="2223", div_code="X2"),
        make_match(0, "C", 1, 0, "D", season="2324"),
        make_match(0, "C", 1, 0, "A"),
        make_match(0, "D", 1, 0, "E", div_code="X2"),
        make_match(0, "B", 1, 0, "F", div_code="X9"),
    ]
    assert run(history.division_moves, matches) == [
        ("A", "2425", "2223", "X2", "X1", 1, 2, "promoted"),
        ("B", "2425", "2223", "X2", "X9", 2, 1, "other"),
        ("D", "2425", "2324", "X1", "X2", 2, 1, "relegated"),
    ]


def test_head_to_head_counts_each_earlier_meeting_once(run):
    matches = [
        make_match(0, "A", 0, 0, "B"),
        make_match(0, "A", 2, 1, "B"),
        make_match(1, "B", 1, 1, "A"),
    ]
    matches += [
        make_match(2, "B", 0, 4, "A", div_code="X2"),
        make_match(12, "B", 5, 0, "A"),
    ]
    assert run(
        board.head_to_head, matches, fixture_list=[FIXTURES[0], FIXTURES[2]]
    ) == [
        (1, "B", "A", 3, 0, 1, 2, 3.0, day(2)),
        (3, "A", "C", 0, 0, 0, 0, None, None),
    ]


def test_half_time_swings(run):
    matches = [
        make_match(0, "A", 1, 2, "B", hthg=1, htag=0),
        make_match(1, "B", 0, 1, "A", hthg=0, htag=0),
    ]
    assert run(history.half_time_swings, [*matches, make_match(2, "A", 5, 0, "C")]) == [
        ("2425", "X1", "A", 0, 0, 1, 1, 0, 0, 0, 0, 0, -1),
        ("2425", "X1", "B", 0, 0, 0, 0, 0, 1, 1, 0, 0, 2),
    ]


def test_league_trends_are_weighted_by_match_count(run):
    matches = [*ROUND_ROBIN, make_match(0, "D", 0, 0, "E", div_code="X9")]
    columns = (
        "grain",
        "country",
        "div_code",
        "games",
        "home_win_share",
        "draw_share",
        "mean_goals",
    )
    assert run(history.league_trends, matches, *columns) == [
        ("all", None, None, 4, 0.5, 0.25, 2.25),
        ("country", None, None, 1, 0, 1, 0),
        ("country", "Woodland", None, 3, 2 / 3, 0, 3),
        ("division", None, "X9", 1, 0, 1, 0),
        ("division", "Woodland", "X1", 3, 2 / 3, 0, 3),
        ("season", None, None, 4, 0.5, 0.25, 2.25),
    ]


def test_referee_cards_are_compared_to_division_average(run):
    cards = [(" Ash", 3, 1), ("Ash", 5, 0), (None, 1, 0), ("Yew", None, 0)]
    matches = [
        make_match(0, "A", 0, 0, "B", referee=referee, hy=yellows, ay=0, hr=0, ar=reds)
        for referee, yellows, reds in cards
    ]
    assert run(history.referee_cards, matches) == [
        ("2425", "X1", "Ash", 2, 4.0, 0.5, 4 / 3)
    ]


def test_alias_conflicts(run):
    aliases = [("A", "A"), ("a", "A"), ("a", "A"), ("b", "a"), ("b", "B")]
    aliases += [("c ", None), (None, "A")]
    assert run(names.alias_conflicts, [], team_aliases=aliases) == [
        ("a", "repeated", 2),
        ("b", "ambiguous", 2),
        ("b", "chained", 2),
        ("c ", "no_team", 1),
        ("c ", "padded", 1),
    ]


def test_schedule_strength(run):
    assert run(board.schedule_strength, ROUND_ROBIN, fixture_list=FIXTURES) == [
        ("Oak", "A", 2, 1, 2.25, "B"),
        ("Oak", "B", 2, 1, 2.0, "A"),
        ("Oak", "C", 2, 1, 1.75, "A"),
    ]


def test_daily_top_tips(run):
    columns = ("market", "match_date", "place", "fixture_id", "predicted")
    tips = run(board.daily_top_tips, ROUND_ROBIN, *columns, fixture_list=FIXTURES)
    assert len(tips) == 12 and tips[3:9] == [
        ("corners", day(12), 1, 1, 0),
        ("corners", day(12), 2, 3, 0),
        ("corners", day(13), 1, 4, 0),
        ("goals", day(12), 1, 3, 3.25),
        ("goals", day(12), 2, 1, 3.0),
        ("goals", day(13), 1, 4, 2.75),
    ]


def test_tips_are_settled_by_latest_update(run):
    results = [
        make_match(12, "B", 0, 0, "A"),
        make_match(12, "B", 2, 1, "A"),
        make_match(12, "A", 1, 1, "C"),
    ]
    updates = [
        {
            **result,
            "update_id": hour,
            "sent_at": datetime(2025, 2, 1, hour),
            "voided": hour == 3,
        }
        for hour, result in enumerate([*results, make_match(13, "C", 9, 9, "B")])
    ]
    tips = run(
        board.settled_tips, ROUND_ROBIN, fixture_list=FIXTURES, result_updates=updates
    )
    assert (1, "cards", 0, None, "open") in tips
    assert [tip for tip in tips if tip[1] == "goals"] == [
        (1, "goals", 3, 3, "reached"),
        (2, "goals", 3, 3, "reached"),
        (3, "goals", 3, 2, "missed"),
        (4, "goals", 2, None, "void"),
    ]


def test_fixture_clashes_ignore_duplicate_fixtures(run):
    assert run(board.fixture_clashes, [], fixture_list=FIXTURES) == [
        ("Oak", day(12), "A", 2, 1, 3),
        ("Oak", day(13), "C", 2, 4, 5),
    ]
