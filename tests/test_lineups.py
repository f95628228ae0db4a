"""Tests for lineup reconstruction and player impact estimates on synthetic games with known ground truth."""

from random import Random

import numpy as np
import pytest

from hooplake.analytics import lineups
from hooplake.analytics.queries import lineup_stints
from hooplake.learning.queries import adjusted_plus_minus
from hooplake.learning.ratings import estimate_player_impact
from hooplake.plans.staging import stage_play_feed
from tests.compare import assert_same_rows, run_named_statement
from tests.rows import make_box_score, make_event, make_feed_df, values

ROSTERS = {"h": range(1, 10), "v": range(11, 20)}
TEAMS = {"h": 100, "v": 200}


def compute_stints(spark, plays):
    gamelogs = [
        make_box_score(game_id, 100) for game_id in {play["gameid"] for play in plays}
    ]
    staged_plays = stage_play_feed(
        make_feed_df(spark, "gamelog_feed", gamelogs),
        make_feed_df(spark, "play_feed", plays),
    )
    return lineups.build_lineup_stints(staged_plays)


def make_player_event(
    game_id,
    action_number,
    player_id,
    kind="Rebound",
    entrant=None,
    surname=None,
    **overrides,
):
    side = "h" if player_id in ROSTERS["h"] else "v"
    player_fields = {
        "personid": player_id,
        "playernamei": f"A. {surname or f'Name{player_id}'}",
        "teamid": TEAMS[side],
    }
    description = f"SUB: {entrant} FOR Name{player_id}" if entrant else ""
    return make_event(
        game_id,
        action_number,
        "Substitution" if entrant else kind,
        side,
        description=description,
        **player_fields,
        **overrides,
    )


def simulate_game(rng, game_id, num_stints):
    """Return simulated events and expected lineups. Every on-court player has an event in each stint."""
    on_court = {side: rng.sample(roster, 5) for side, roster in ROSTERS.items()}
    plays, expected = [], []
    for stint in range(num_stints):
        period = 1 + 4 * stint // num_stints
        if plays and plays[-1]["period"] == period:
            for side in rng.choices("hv", k=rng.randint(1, 3)):
                slot = rng.randrange(5)
                player_in = rng.choice(sorted({*ROSTERS[side]} - {*on_court[side]}))
                player_out, on_court[side][slot] = on_court[side][slot], player_in
                plays.append(
                    make_player_event(
                        game_id,
                        len(plays),
                        player_out,
                        entrant=f"NAME{player_in}",
                        period=period,
                    )
                )
        else:
            on_court = {side: rng.sample(roster, 5) for side, roster in ROSTERS.items()}
        for player_id in rng.sample(on_court["h"] + on_court["v"], 10):
            plays.append(
                make_player_event(game_id, len(plays), player_id, period=period)
            )
        expected.append(
            (game_id, stint + 1, sorted(on_court["h"]), sorted(on_court["v"]))
        )
    return plays, expected


def test_reconstructs_lineups_despite_duplicate_events(spark, either_limits):
    (game1_plays, game1_expected), (game2_plays, game2_expected) = simulate_game(
        Random(1), "01", 20
    ), simulate_game(Random(2), "02", 5)
    stints_df = compute_stints(spark, game1_plays + game2_plays * 2)
    assert (
        values(stints_df, "game_id", "stint_no", "home_players", "away_players")
        == game1_expected + game2_expected
    )


@pytest.mark.parametrize("periods", [1, 4])
def test_lineups_team_ids_and_durations_stay_correct_across_300_stints(
    spark, either_limits, periods
):
    """Nine players have events only at the start. After that, players 5 and 6 sub for each other every two seconds."""
    plays = []
    expected = []
    active_player = 5
    bench_player = 6
    for stint in range(300):
        period_index, stint_in_period = divmod(stint, 300 // periods)
        time_fields = {
            "period": period_index + 1,
            "clock": "PT{:02}M{:02}.00S".format(*divmod(720 - 2 * stint_in_period, 60)),
        }
        if stint_in_period:
            plays.append(
                make_player_event(
                    "01",
                    len(plays),
                    active_player,
                    entrant=f"Name{bench_player}",
                    **time_fields,
                )
            )
            active_player, bench_player = bench_player, active_player
        for player_id in [active_player] if stint else [*range(1, 6), *range(11, 16)]:
            plays.append(make_player_event("01", len(plays), player_id, **time_fields))
        seconds = 0.0 if stint_in_period + 1 == 300 // periods else 2.0
        expected.append(
            (
                stint + 1,
                [1, 2, 3, 4, active_player],
                [11, 12, 13, 14, 15],
                100,
                200,
                seconds,
            )
        )
    columns = (
        "stint_no",
        "home_players",
        "away_players",
        "home_team_id",
        "away_team_id",
        "seconds",
    )
    assert values(compute_stints(spark, plays), *columns) == expected


def test_handles_players_without_events_shared_surnames_and_bench_technicals(spark):
    def make_time_fields(minutes, period=1):
        return {"clock": f"PT{minutes:02d}M00.00S", "period": period}

    event_specs = [
        (1, {"surname": "Twin", **make_time_fields(12)}),
        (2, {"kind": "Made Shot", "shotvalue": 3, **make_time_fields(11)}),
        (9, {"kind": "Foul", "subtype": "Technical", **make_time_fields(10)}),
        (3, {"entrant": "Twin", **make_time_fields(8)}),
        (6, {"surname": "Twin", "period": None, "clock": "broken"}),
        (4, make_time_fields(5)),
        (5, make_time_fields(0)),
        *(
            (player_id, make_time_fields(minutes, period=2))
            for player_id, minutes in ((1, 12), (2, 9), (3, 6), (7, 2))
        ),
    ]
    stints_df = compute_stints(
        spark,
        [
            make_player_event("01", action_number, player_id, **overrides)
            for action_number, (player_id, overrides) in enumerate(event_specs)
        ],
    )
    columns = (
        "stint_no",
        "quarter",
        "seconds",
        "home_players",
        "home_possessions",
        "margin",
        "is_complete",
    )
    assert values(stints_df, *columns) == [
        (1, 1, 240.0, [1, 2, 3, 4, 5], 1, 3, 0),
        (2, 1, 480.0, [1, 2, 4, 5, 6], 0, 0, 0),
        (3, 2, 600.0, [1, 2, 3, 4, 7], 0, 0, 0),
    ]


@pytest.mark.parametrize("feeds", ["rough_feeds", "medium_feeds"])
def test_stints_account_for_every_point_and_possession(spark, request, feeds):
    feed_dir = request.getfixturevalue(feeds)
    expected = {}
    for play in run_named_statement("flagged_plays", feed_dir):
        totals = expected.setdefault(play["game_id"], np.zeros((2, 2), int))
        if play["location"] in ("h", "v"):
            totals["hv".index(play["location"])] += (
                play["points"],
                play["is_possession_end"],
            )
    stints_df = lineup_stints(spark, feed_dir)
    game_totals_df = stints_df.groupBy("game_id").sum(
        "home_points", "home_possessions", "away_points", "away_possessions"
    )
    assert_same_rows(
        game_totals_df.collect(),
        [(game_id, *totals.ravel().tolist()) for game_id, totals in expected.items()],
    )
    assert stints_df.where(
        "seconds < 0 OR size(array_distinct(home_players)) <> size(home_players)"
    ).isEmpty()


def test_realistic_feed_yields_mostly_complete_stints_and_rates_their_players(
    spark, small_feeds
):
    stints_pdf = lineup_stints(spark, small_feeds).toPandas()
    assert stints_pdf["is_complete"].mean() > 0.95
    ratings_pdf = adjusted_plus_minus(spark, small_feeds).toPandas()
    complete_pdf = stints_pdf[stints_pdf["is_complete"] == 1]
    assert (
        ratings_pdf["possessions"].sum()
        == 5
        * (complete_pdf["home_possessions"] + complete_pdf["away_possessions"]).sum()
    )
    assert ratings_pdf["player_id"].is_unique and ratings_pdf.notna().all(axis=None)


def test_adjusted_plus_minus_recovers_true_effects_controlling_for_teammates(spark):
    rng = np.random.default_rng(4)
    # Player 1 is average, but is mostly on court with the star, player 0.
    true_effects = np.concatenate([[20.0, 0.0], rng.normal(0, 3, 28)])
    true_effects[2:] -= true_effects.sum() / 28
    rows = []
    for _ in range(3000):
        player_ids = rng.permutation(30)
        if 0 in player_ids[:5] and 1 not in player_ids[:10] and player_ids[0] != 0:
            player_ids[0] = 1
        margin = (
            true_effects[player_ids[:5]].sum()
            - true_effects[player_ids[5:10]].sum()
            + 3
        ) / 2 + rng.normal(0, 3)
        rows.append(
            (
                player_ids[:5].tolist(),
                player_ids[5:10].tolist(),
                50,
                50,
                int(np.rint(margin)),
                1,
            )
        )
    rows.append(([1], [0], 50, 50, 10_000, 0))
    schema = """home_players array<bigint>, away_players array<bigint>, home_possessions bigint,
        away_possessions bigint, margin bigint, is_complete int"""
    ratings_pdf = (
        estimate_player_impact(spark.createDataFrame(rows, schema))
        .orderBy("player_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        ratings_pdf["adjusted_plus_minus"], true_effects, atol=1.2
    )
    assert ratings_pdf["raw_plus_minus"][1] > 3
