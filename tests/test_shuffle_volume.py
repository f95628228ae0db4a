"""Check how many times each job shuffles the events. Events that stay in their table partition need no shuffle."""

from base64 import b64encode
from datetime import date
from random import Random

from hooplake import Feeds
from hooplake.ingest.games import get_partitioned_events, index_games
from hooplake.plans import queries as models
from hooplake.plans import steps
from hooplake.session import MAX_BROADCAST_ROWS, scoped_settings
from hooplake.sources.warehouse import RAW_PLAYS
from hooplake.streaming.landing import land_new_plays
from tests.rows import (
    make_box_score,
    write_inbox_file,
    make_event,
    with_fetch_time,
    values,
    write_feeds,
)
from tests.usage import get_shuffle_write_bytes, usage

MON, TUE = "2025-01-06", "2025-01-07"
BOX_SCORES = [
    make_box_score("01", 1, MON),
    make_box_score("02", 1, TUE),
    make_box_score("03", 1, TUE),
]

# Large random descriptions defeat shuffle compression and dominate the row size.
PLAYS = [
    make_event(
        game_id,
        event_number,
        description=b64encode(
            Random(f"{game_id} {event_number}").randbytes(3000)
        ).decode(),
    )
    for game_id in ("01", "02")
    for event_number in range(50)
]
LATE_GAME = [make_event("03", 1, description="late")]
FEEDS = {
    "gamelog_feed": BOX_SCORES,
    "play_feed": PLAYS,
    "play_refetch": with_fetch_time(LATE_GAME, 1),
}


def get_shuffle_ratio(metrics):
    """Return the ratio of shuffle write bytes to the total size of the descriptions in `PLAYS`."""
    return get_shuffle_write_bytes(metrics) / sum(
        len(play["description"]) for play in PLAYS
    )


def get_sorted_descriptions(plays):
    return sorted((play["description"],) for play in plays)


def test_stream_shuffles_batch_once_and_lands_only_new_events(
    spark, warehouse, tmp_path
):
    gamelog_inbox = write_inbox_file(tmp_path / "boxes", "gamelog_feed", BOX_SCORES)
    land_new_plays(
        warehouse,
        gamelog_inbox,
        write_inbox_file(tmp_path / "plays", "play_feed", PLAYS[::10]),
    )
    with usage(spark) as metrics:
        land_new_plays(
            warehouse,
            gamelog_inbox,
            write_inbox_file(tmp_path / "plays", "play_feed", PLAYS),
        )
    assert values(warehouse.read(RAW_PLAYS), "description") == get_sorted_descriptions(
        PLAYS
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_restaging_does_not_reshuffle_landed_events(spark, tmp_path):
    with usage(spark) as metrics:
        staged_df = models.stg_plays_restage_since(spark, write_feeds(tmp_path, FEEDS))
    assert values(staged_df, "description") == get_sorted_descriptions(
        PLAYS + LATE_GAME
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_late_arriving_game_is_appended_without_shuffling_existing_games(
    spark, tmp_path
):
    game_dates = {"01": MON, "02": MON, "03": TUE, "04": MON, "05": TUE}
    tables = {
        "gamelog_feed": [
            make_box_score(game_id, 1, game_date)
            for game_id, game_date in game_dates.items()
        ],
        "play_feed": [
            *PLAYS,
            make_event("04", 1, description="first"),
            make_event("05", 1, description="newest"),
        ],
        "play_refetch": with_fetch_time(
            [*LATE_GAME, make_event("04", 1, description="second")], 1
        ),
    }
    with usage(spark) as metrics:
        staged_df = models.stg_plays_incremental(spark, write_feeds(tmp_path, tables))
    assert values(staged_df, "description") == get_sorted_descriptions(
        tables["play_feed"] + LATE_GAME
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_new_games_on_watermark_date_are_staged_without_shuffle(spark, tmp_path):
    box_scores = [make_box_score(game_id, 1, TUE) for game_id in ("01", "02", "03")]
    tables = {
        "gamelog_feed": box_scores,
        "play_feed": LATE_GAME,
        "play_refetch": with_fetch_time(PLAYS, 1),
    }
    with usage(spark) as metrics:
        staged_df = models.stg_plays_incremental(spark, write_feeds(tmp_path, tables))
    assert values(staged_df, "description") == get_sorted_descriptions(
        PLAYS + LATE_GAME
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_games_after_watermark_are_staged_without_shuffle(spark, tmp_path):
    tables = {
        "gamelog_feed": [
            make_box_score("01", 1, TUE),
            make_box_score("02", 1, TUE),
            make_box_score("03", 1, MON),
        ],
        "play_feed": PLAYS + LATE_GAME,
    }
    with usage(spark) as metrics:
        staged_df = steps.incremental_append(
            spark, write_feeds(tmp_path, tables), through=date.fromisoformat(MON)
        )
    assert values(staged_df, "description") == get_sorted_descriptions(
        PLAYS + LATE_GAME
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_already_staged_games_are_compared_by_key_only(spark, tmp_path):
    tables = {
        "gamelog_feed": [
            make_box_score("01", 1, MON),
            make_box_score("02", 1, MON),
            make_box_score("03", 1, TUE),
        ],
        "play_feed": PLAYS + LATE_GAME,
    }
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), usage(
        spark
    ) as metrics:
        staged_df = steps.incremental_append(
            spark, write_feeds(tmp_path, tables), through=date.fromisoformat(MON)
        )
    assert values(staged_df, "description") == get_sorted_descriptions(
        PLAYS + LATE_GAME
    )
    assert get_shuffle_ratio(metrics) < 1.3


def test_index_over_broadcast_limit_adds_no_event_shuffle(spark, tmp_path):
    games_without_events = [make_box_score(f"9{i:03}", 1, MON) for i in range(600)]
    tables = {
        "gamelog_feed": [
            *BOX_SCORES,
            *games_without_events,
            make_box_score("04", 1, "2026-03-28"),
            make_box_score("05", 1, "2026-03-29"),
        ],
        "play_feed": [*PLAYS, make_event("04", 1), make_event("05", 1)],
    }
    settings = {MAX_BROADCAST_ROWS: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with scoped_settings(spark, settings), usage(spark) as metrics:
        games_df = models.nightly_possessions_refresh(
            spark, write_feeds(tmp_path, tables), nights=1
        )
    assert values(games_df, "game_id", "flagged_events") == [
        ("01", 50),
        ("02", 50),
        ("04", 1),
        ("05", 1),
    ]
    # Expect two shuffles: one to land the events and one to flag them.
    assert get_shuffle_ratio(metrics) < 2.6


def test_load_shuffles_fewer_bytes_than_plain_repartition(spark, medium_feeds):
    feeds = Feeds(spark, medium_feeds)
    events_df = get_partitioned_events(feeds.plays, index_games(feeds.gamelogs))
    with usage(spark) as load_metrics:
        partitioned_df = events_df.checkpoint()
    with usage(spark) as baseline_metrics:
        partitioned_df.repartition(3, "gameid").checkpoint()
    assert get_shuffle_write_bytes(load_metrics) < 0.75 * get_shuffle_write_bytes(
        baseline_metrics
    )
