"""Tests for the possession rules on a hand-labeled synthetic game."""

import pytest

from hooplake.analytics.possessions import build_possessions
from hooplake.plans.possessions import flag_events, infer_sides
from hooplake.plans.staging import stage_play_feed
from tests.rows import make_box_score, make_event, make_feed_df, values

HOSTS, GUESTS = 100, 200
TRICODES = {HOSTS: "HOM", GUESTS: "AWY", 0: ""}

# Period, clock, team, side, type, description, score; then the expected team, rebound, home, clutch and end flags.
GAME_EVENTS = [
    (1, "12M00.00", 0, "", "period", "Start", "0-0", None, 0, 0, 0, 0),
    (1, "11M43.00", HOSTS, "h", "Made Shot", "Layup", "2-0", HOSTS, 0, 1, 0, 1),
    (1, "11M20.00", GUESTS, "v", "Missed Shot", "MISS Jumper", "-", GUESTS, 0, 0, 0, 0),
    (1, "11M18.00", GUESTS, "v", "Rebound", "Rebound", "-", GUESTS, 1, 0, 0, 0),
    (1, "11M15.00", GUESTS, "v", "Made Shot", "Dunk", "2-2", GUESTS, 0, 0, 0, 0),
    (1, "11M15.00", HOSTS, "h", "Foul", "Shooting foul", "-", HOSTS, 0, 1, 0, 0),
    (1, "11M15.00", GUESTS, "v", "Free Throw", "1 of 1", "2-3", GUESTS, 0, 0, 0, 1),
    (1, "11M00.00", HOSTS, "h", "Made Shot", "Hook", "4-3", HOSTS, 0, 1, 0, 1),
    (1, "10M50.00", GUESTS, "v", "Foul", "Charge", "-", GUESTS, 0, 0, 0, 0),
    (1, "10M50.00", GUESTS, "v", "Turnover", "Charge", "-", GUESTS, 0, 0, 0, 1),
    (4, "05M00.00", HOSTS, "h", "Free Throw", "MISS 1 of 2", "-", HOSTS, 0, 1, 0, 0),
    (4, "05M00.00", 0, "h", "Rebound", "Team rebound", "-", HOSTS, 1, 1, 0, 0),
    (4, "05M00.00", HOSTS, "h", "Free Throw", "2 of 2", "5-3", HOSTS, 0, 1, 0, 0),
    (4, "05M00.00", GUESTS, "v", "Substitution", "Sub", "-", GUESTS, 0, 0, 0, 0),
    (4, "04M59.00", GUESTS, "v", "Missed Shot", "MISS Layup", "-", GUESTS, 0, 0, 1, 1),
    (4, "04M59.00", HOSTS, "h", "", "Oak BLOCK", "-", HOSTS, 0, 1, 1, 0),
    (4, "04M57.00", GUESTS, "v", "Rebound", "Rebound", "-", GUESTS, 0, 0, 1, 0),
    (4, "04M50.00", GUESTS, "v", "Free Throw", "Technical", "5-4", GUESTS, 0, 0, 1, 0),
    (4, "00M03.50", GUESTS, "v", "Turnover", "Bad pass", "-", GUESTS, 0, 0, 1, 1),
    (4, "00M03.50", HOSTS, "h", "", "Oak STEAL", "-", HOSTS, 0, 1, 1, 0),
    (5, "04M00.00", HOSTS, "h", "Missed Shot", "MISS Jumper", "-", HOSTS, 0, 1, 0, 1),
    (5, "03M58.00", GUESTS, "v", "Rebound", "Rebound", "-", GUESTS, 0, 0, 0, 0),
    (5, "00M00.00", GUESTS, "v", "Missed Shot", "MISS Heave", "-", GUESTS, 0, 0, 0, 0),
]


def make_staged_plays(spark, plays):
    return stage_play_feed(
        make_feed_df(spark, "gamelog_feed", [make_box_score("01", HOSTS)]),
        make_feed_df(spark, "play_feed", plays),
    )


@pytest.fixture
def games(spark, either_limits):
    plays = []
    for action_number, (
        period,
        clock,
        team_id,
        side,
        action_type,
        description,
        score,
        *_,
    ) in enumerate(GAME_EVENTS, start=1):
        home_score, away_score = score.split("-")
        event_fields = {
            "period": period,
            "clock": f"PT{clock}S",
            "description": description,
            "shotvalue": 2,
        }
        team_fields = {
            "teamid": team_id,
            "teamtricode": TRICODES[team_id],
            "scorehome": home_score,
            "scoreaway": away_score,
        }
        plays.append(
            make_event(
                "01", action_number, action_type, side, **event_fields, **team_fields
            )
        )
    return make_staged_plays(spark, plays[::-1] + plays[:5])


def test_flags_events_for_full_game(games):
    flag_columns = (
        "team_id",
        "is_oreb",
        "is_home_team",
        "is_clutch",
        "is_possession_end",
    )
    flagged_rows = values(
        flag_events(games).rows(),
        "action_number",
        "home_team_id",
        "away_team_id",
        *flag_columns,
    )
    assert flagged_rows == [
        (action_number, HOSTS, GUESTS, *row[7:])
        for action_number, row in enumerate(GAME_EVENTS, start=1)
    ]


def test_builds_possessions_for_full_game(games):
    columns = (
        "start_action_number",
        "end_action_number",
        "team_id",
        "points",
        "origin",
        "has_second_chance",
    )
    assert values(build_possessions(games), *columns) == [
        (1, 2, HOSTS, 2, "Start", False),
        (3, 7, GUESTS, 3, "Made Shot", True),
        (8, 8, HOSTS, 2, "Free Throw", False),
        (9, 10, GUESTS, 0, "Made Shot", False),
        (11, 15, GUESTS, 0, "Turnover", True),
        (16, 19, GUESTS, 1, "Missed Shot", False),
        (20, 21, HOSTS, 0, "Turnover", False),
    ]


def test_action_number_ties_are_broken_by_action_id(spark):
    plays = [
        make_event("01", 1, "Rebound", actionid=9),
        make_event("01", 1, "Missed Shot", actionid=2),
    ]
    assert values(
        flag_events(make_staged_plays(spark, plays)).rows(), "action_id", "is_oreb"
    ) == [(2, 0), (9, 1)]


def test_infer_sides_compares_scores_as_strings_and_returns_null_for_scoreless_side(
    spark,
):
    plays = [
        make_event("01", 1, teamid=7, scorehome="2", scoreaway="0"),
        make_event("01", 2, teamid=8, scorehome="10", scoreaway=""),
    ]
    assert values(
        infer_sides(make_staged_plays(spark, plays).rows()),
        "home_team_id",
        "away_team_id",
    ) == [(8, None)]
