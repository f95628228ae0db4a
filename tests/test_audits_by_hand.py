"""Test each audit against hand-computed results, using small synthetic inputs with deliberate data quality issues."""

from datetime import date, datetime

from hooplake.quality import queries
from tests.rows import (
    make_box_score,
    make_event,
    events,
    with_fetch_time,
    make_game,
    make_event_sequence,
)

DAY = "2025-01-10"


def test_validate_gamelogs(expect):
    valid_stats = {
        "fgm": 3,
        "fga": 3,
        "fg3m": 1,
        "fg3a": 1,
        "ftm": 2,
        "fta": 2,
        "pts": 9,
        "oreb": 1,
        "dreb": 2,
        "reb": 3,
    }
    box_scores = [
        make_box_score("01", 1, wl="W", **valid_stats),
        make_box_score("01", 2, wl="L", **valid_stats | {"pts": 8, "reb": 4, "fta": 1}),
        make_box_score("02", 1, "2025-02-30", wl="W", pts=5),
        make_box_score("02", 2, wl="L ", pts=5),
        make_box_score("03", 1, None, wl="W"),
    ]
    expected = [("01", 2, rule) for rule in ("points", "rebounds", "attempts")]
    expected += [("02", 1, rule) for rule in ("date", "winner", "split_date")]
    expected += [
        ("02", 2, "result"),
        ("02", 2, "split_date"),
        ("03", 1, "date"),
        ("03", 1, "unpaired"),
    ]
    expect(
        queries.validate_gamelogs, expected, gamelog_feed=box_scores + box_scores[-1:]
    )


def test_validate_plays(expect):
    plays = [
        make_event("01", 1, clock="PT09M00.00S", scorehome="10", scoreaway="8"),
        make_event("01", 1, clock="9:30", actionid=2, scorehome="0", scoreaway="0"),
        make_event("01", 3, clock="PT09M00.01S", scorehome="9", scoreaway="12"),
        make_event(
            "01", 4, clock="PT12M00.00S", period=2, scorehome="9", scoreaway="12"
        ),
        make_event("02", 1, clock=None),
    ]
    expected = [("01", 5, 4, 1, 1, 1, 1, 1), ("02", 1, 1, 0, 1, 0, 0, 0)]
    expect(
        queries.validate_plays,
        expected,
        gamelog_feed=[make_box_score("01", 1, None)],
        play_feed=plays + plays[:1],
    )


def test_play_corrections(expect):
    latest_plays = [
        make_event("01", 1),
        make_event("01", 2, period=2, description=""),
        make_event("01", 4),
    ]
    expected_changes = [
        (2, "changed", "description,period"),
        (3, "removed", None),
        (4, "added", None),
    ]
    expect(
        queries.play_corrections,
        [
            ("01", n, n, *change, datetime(2026, 5, 2))
            for n, *change in expected_changes
        ],
        play_feed=events("01", 3) + events("02", 1),
        play_refetch=with_fetch_time(events("01", 9), 1)
        + with_fetch_time(latest_plays * 2, 2),
    )


def test_action_type_catalog(expect):
    plays = make_event_sequence(
        "01",
        ("Block", "h"),
        ("", "h", {"description": "BLK"}),
        ("", "h"),
        (None, "h", {"subtype": ""}),
    )
    plays += make_event_sequence("02", ("Block", "v")) + make_event_sequence(
        "undated", ("Block", "v")
    )
    first_date = date(2025, 1, 2)
    last_date = date(2025, 1, 10)
    expected = [
        ("Block", None, 3, 2, first_date, last_date, 1),
        ("", None, 1, 1, last_date, last_date, 0),
        (None, "", 1, 1, last_date, last_date, 0),
    ]
    expect(
        queries.action_type_catalog,
        expected,
        gamelog_feed=[make_box_score("01", 1), make_box_score("02", 1, "2025-01-02")],
        play_feed=plays * 2,
    )


def test_frequent_action_sequences(expect):
    # With 400 sequences, two occurrences exactly meet the 0.5% threshold and one falls below it.
    plays = (
        make_event_sequence("01", *[("Foul", "h")] * 397, *[(None, "h")] * 4)
        + events("02", 3)
        + events("03", 2)
    )
    expected = [("Foul", "Foul", "Foul", 396, 400), ("", "", "", 2, 400)]
    expect(
        queries.frequent_action_sequences,
        expected,
        gamelog_feed=[make_box_score(f"0{n}", 1) for n in (1, 2, 3)],
        play_feed=plays,
    )


def test_reconcile_box_scores(expect):
    shot_fields = {"teamid": 1, "shotvalue": 3}
    plays = make_event_sequence(
        "01",
        ("Made Shot", "h", shot_fields),
        ("Missed Shot", "h", shot_fields),
        ("Free Throw", "h", shot_fields),
    )
    box_scores = [
        make_box_score("01", 1, pts=4, fgm=1, fga=2, fta=1),
        make_box_score("01", 2, pts=0, fgm=0, fga=0),
        make_box_score("02", 1, pts=1),
    ]
    expected = [
        ("01", 1, 4, 4, 1, 1, 2, 2, 1, 1, 1),
        ("01", 2, 0, 0, 0, 0, 0, 0, None, 0, 0),
    ]
    expect(
        queries.reconcile_box_scores,
        expected,
        gamelog_feed=box_scores,
        play_feed=plays * 2,
    )


def test_reconcile_possessions(expect):
    plays = make_event_sequence(
        "01", *[("Turnover", "h", {"teamid": 1})] * 2, ("Made Shot", "v", {"teamid": 2})
    )
    box_scores = [
        make_box_score("01", 1, fga=4, oreb=2, tov=1, fta=25),
        make_box_score("01", 2, fga=1),
    ]
    expected = [("01", 1, 2, 14.0, -12.0), ("01", 2, 1, None, None)]
    expect(
        queries.reconcile_possessions,
        expected,
        gamelog_feed=box_scores,
        play_feed=plays,
    )


def test_verify_game_sides(expect):
    home_shot = ("Made Shot", "h", {"teamid": 1, "scorehome": "2", "scoreaway": "0"})
    away_shot = ("Made Shot", "v", {"teamid": 2, "scorehome": "2", "scoreaway": "3"})
    box_scores = (
        make_game("01", DAY)
        + make_game("02", DAY, winner=2, loser=1)
        + make_game("03", DAY)
        + make_game("04", DAY, matchup="A @ B")
    )
    plays = (
        make_event_sequence("01", home_shot, away_shot)
        + make_event_sequence("02", home_shot, away_shot)
        + make_event_sequence("03", home_shot)
        + make_event_sequence("04", home_shot, away_shot)
    )
    expected = [
        ("01", 1, 2, 1, 2, "agree"),
        ("02", 1, 2, 2, 1, "disagree"),
        ("03", 1, None, 1, 2, "not_inferred"),
    ]
    expect(
        queries.verify_game_sides,
        [*expected, ("04", 1, 2, None, None, "unlisted")],
        gamelog_feed=box_scores,
        play_feed=plays,
    )


def test_season_code_coverage(expect):
    box_scores = [
        make_box_score("01", 1, code=52024),
        make_box_score("01", 2, code=62024),
        *make_game("02", DAY, code=52024),
        make_box_score("03", 1, "", 22024),
    ]
    expected = [
        ("2024-25", "5", 2, 1, 1, 0, 2),
        ("2024-25", "6", 1, 1, 1, 1, 0),
        (None, "2", 1, 1, 0, 0, 0),
    ]
    expect(
        queries.season_code_coverage,
        [*expected, ("2023-24", None, 1, 0, 0, 0, 0)],
        gamelog_feed=[*box_scores, make_box_score("04", 1, "2024-09-30", None)],
        play_feed=events("01", 2) + events("03", 1),
    )


def test_audit_game_files(expect):
    def make_key(game_id, game_date=DAY):
        return f"plays/2024-25/regular_season/{game_date}/{game_id}.parquet"

    previous_day = "2025-01-09"
    next_day = "2025-01-11"
    size_by_key = {make_key("02"): 0} | dict.fromkeys(
        [
            make_key("01"),
            make_key("03", next_day),
            make_key("03", previous_day),
            make_key("04"),
            make_key("04", next_day),
            make_key("05"),
        ],
        9,
    )
    listing = [
        {"object_key": key, "size_bytes": size, "modified_at": datetime(2025, 2, 1)}
        for key, size in size_by_key.items()
    ]
    expected = [
        ("02", "missing", make_key("02"), 0, None),
        ("03", "misfiled", make_key("03"), 2, make_key("03", previous_day)),
        ("04", "doubled", make_key("04"), 2, make_key("04", next_day)),
        ("05", "unknown", None, 1, make_key("05")),
    ]
    expect(
        queries.audit_game_files,
        expected,
        gamelog_feed=[make_box_score(f"0{n}", 1) for n in range(1, 5)],
        lake_objects=listing,
    )


def test_rows_behind_high_water(expect):
    late_box_scores = [
        *make_game("01", "2025-01-03"),
        make_box_score("02", 1),
        make_box_score("09", 1, "2025-01-03", 62024),
    ]
    expect(
        queries.rows_behind_high_water,
        [
            ("gamelogs", date(2025, 1, 3), date(2025, 1, 10), 7, 1, 2),
            ("plays", date(2025, 1, 3), date(2025, 1, 4), 1, 1, 3),
        ],
        gamelog_feed=[
            make_box_score("01", 1, "2025-01-03"),
            make_box_score("02", 1),
            make_box_score("03", 1, "2025-01-04"),
        ],
        gamelog_refetch=with_fetch_time(late_box_scores, 1)
        + with_fetch_time(late_box_scores, 2),
        play_feed=events("03", 1),
        play_refetch=with_fetch_time(
            events("01", 3) + events("03", 1) + events("77", 1), 1
        )
        + with_fetch_time(events("01", 2), 2),
    )
