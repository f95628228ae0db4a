"""Test which rows each incremental build processes and that reruns are idempotent."""

from datetime import date
from pathlib import Path

import pytest

from hooplake.ingest.gamelogs import ingest_date_range
from hooplake.ingest.games import index_games
from hooplake.ingest.plays import upsert_games
from hooplake.plans import builds, runs
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import RAW_GAMELOGS, STAGED_PLAYS
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql
from tests.faults import stopping, stopping_halfway
from tests.rows import (
    make_box_score,
    get_data_file_mtimes,
    events,
    with_fetch_time,
    make_feed_df,
    values,
)

LAST_SEASON = "2024-01-05"
SUN = "2025-01-05"
MON = "2025-01-06"
TUE = "2025-01-07"
WED = "2025-01-08"


def land_box_scores(warehouse, *rows):
    ingest_date_range(warehouse, make_feed_df(warehouse.spark, "gamelog_feed", rows))


def land_plays(warehouse, games, **overrides):
    """Upsert raw plays for games given as {game_id: (game_date, event_count)}."""
    spark = warehouse.spark
    game_index = index_games(
        make_feed_df(
            spark,
            "gamelog_feed",
            [
                make_box_score(game_id, 1, game_date)
                for game_id, (game_date, _) in games.items()
            ],
        )
    )
    rows = [
        row
        for game_id, (_, event_count) in games.items()
        for row in events(game_id, event_count, **overrides)
    ]
    upsert_games(warehouse, make_feed_df(spark, "play_feed", rows), game_index)


def count_by_game_and_description(df):
    return values(
        df.groupBy("game_id", "description").count(), "game_id", "description", "count"
    )


def test_box_scores_are_overwritten_from_high_water_mark(warehouse):
    land_box_scores(
        warehouse,
        make_box_score("01", 1, MON, pts=1),
        make_box_score("02", 1, TUE, pts=1),
    )
    builds.build_staged_gamelogs(warehouse)
    second_batch = (("00", SUN), ("01", MON), ("02", TUE), ("03", TUE), ("04", WED))
    land_box_scores(
        warehouse,
        *(
            make_box_score(game_id, 1, game_date, pts=2)
            for game_id, game_date in second_batch
        ),
    )
    for _ in range(2):
        staged_df = builds.build_staged_gamelogs(warehouse)
        assert values(staged_df, "game_id", "pts") == [
            ("01", 1),
            ("02", 2),
            ("03", 2),
            ("04", 2),
        ]

    land_box_scores(warehouse, make_box_score("01", 1, MON, code=62024))
    refreshed_df = builds.build_staged_gamelogs(warehouse, builds.FULL_REFRESH)
    assert values(refreshed_df, "game_id", "pts") == [
        ("00", 2),
        ("02", 2),
        ("03", 2),
        ("04", 2),
    ]


def test_raw_files_are_staged_using_per_file_headers(warehouse):
    land_box_scores(warehouse, make_box_score("01", 1, MON, pts=7, ast=3))
    raw_table = warehouse.table(RAW_GAMELOGS)
    partition_dir = Path(
        raw_table.location.removeprefix("file:"),
        f"season=2024-25/season_type=post_season/game_date={TUE}",
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "older.csv").write_text(
        'TEAM_NAME,PTS,RETIRED,GAME_ID,GAME_DATE,SEASON_ID\n"A,\nB",9,x,02,x,42024\n'
    )
    (partition_dir / "empty.csv").touch()
    raw_table.discover()
    assert values(
        builds.build_staged_gamelogs(warehouse),
        "game_id",
        "team_name",
        "pts",
        "ast",
        "season_type",
    ) == [
        ("01", "Team 1", 7, 3, "regular_season"),
        ("02", "A,\nB", 9, None, "post_season"),
    ]


def test_interrupted_merge_can_be_retried(spark, warehouse):
    feed = [
        make_box_score("01", 1, MON, pts=1),
        make_box_score("02", 1, TUE, pts=1),
        make_box_score("02", 2, TUE, pts=1),
    ]
    refetches = [
        *with_fetch_time(
            [make_box_score("01", 1, WED, pts=2), make_box_score("02", 1, TUE, pts=2)],
            1,
        ),
        *with_fetch_time(
            [
                make_box_score("01", 1, "no date", pts=3),
                make_box_score("02", 1, TUE, pts=None),
            ],
            2,
        ),
    ]
    builds.seed_staged_gamelogs(warehouse, make_feed_df(spark, "gamelog_feed", feed))
    with stopping("overwrite_partitions", "stg_gamelogs", losing_partitions=True):
        builds.merge_refetched_gamelogs(
            warehouse, make_feed_df(spark, "gamelog_refetch", refetches)
        )
    merged_df = builds.merge_refetched_gamelogs(
        warehouse, make_feed_df(spark, "gamelog_refetch", refetches)
    )
    assert values(merged_df, "game_id", "team_id", "game_date", "pts") == [
        ("01", 1, date(2025, 1, 8), 2),
        ("02", 1, date(2025, 1, 7), None),
        ("02", 2, date(2025, 1, 7), 1),
    ]


def test_plays_are_appended_from_high_water_mark_and_restaged_from_date(warehouse):
    land_plays(
        warehouse,
        {"old": (LAST_SEASON, 1), "01": (MON, 2), "02": (TUE, 2)},
        description="first",
    )
    builds.build_staged_plays(warehouse)
    builds.build_possession_flags(warehouse)
    location = warehouse.table(STAGED_PLAYS).location
    last_season_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(location).items()
        if "2023-24" in path
    }
    land_plays(
        warehouse,
        {"00": (SUN, 1), "01": (MON, 1), "02": (TUE, 3), "03": (WED, 1)},
        description="second",
    )

    expected_after_append = [
        ("01", "first", 2),
        ("02", "first", 2),
        ("02", "second", 1),
        ("03", "second", 1),
        ("old", "first", 1),
    ]
    for _ in range(2):
        assert (
            count_by_game_and_description(builds.build_staged_plays(warehouse))
            == expected_after_append
        )
    assert (
        count_by_game_and_description(builds.build_possession_flags(warehouse))
        == expected_after_append
    )

    expected_after_restage = [
        ("01", "first", 2),
        ("02", "second", 3),
        ("03", "second", 1),
        ("old", "first", 1),
    ]
    assert (
        count_by_game_and_description(
            builds.build_staged_plays(warehouse, date(2025, 1, 7))
        )
        == expected_after_restage
    )
    assert last_season_mtimes.items() <= get_data_file_mtimes(location).items()

    expected_after_refresh = [
        ("00", "second", 1),
        ("01", "second", 1),
        *expected_after_restage[1:],
    ]
    assert (
        count_by_game_and_description(
            builds.build_staged_plays(warehouse, builds.FULL_REFRESH)
        )
        == expected_after_refresh
    )
    assert (
        count_by_game_and_description(
            builds.build_possession_flags(warehouse, builds.FULL_REFRESH)
        )
        == expected_after_refresh
    )


def test_partial_commit_does_not_advance_high_water_mark_past_missing_dates(warehouse):
    game_dates = {"01": MON, "02": TUE, "03": WED}
    land_box_scores(
        warehouse,
        *(
            make_box_score(game_id, 1, game_date)
            for game_id, game_date in game_dates.items()
        ),
    )
    land_plays(
        warehouse,
        {game_id: (game_date, 1) for game_id, game_date in game_dates.items()},
    )
    for model in ("stg_gamelogs", "stg_plays", "int_possessions"):
        with stopping_halfway(model, committed="game_id = '03'"):
            runs.build_models(warehouse, [model])
        assert runs.build_models(warehouse, [model])[0].row_count == 3

    land_box_scores(warehouse, make_box_score("00", 1, SUN))
    assert builds.build_staged_gamelogs(warehouse).count() == 3


def test_game_ingested_under_multiple_dates_is_staged_once(warehouse):
    land_plays(warehouse, {"01": (SUN, 2)})
    land_plays(warehouse, {"01": (MON, 2), "02": (TUE, 1)})
    builds.build_staged_plays(warehouse)
    land_plays(warehouse, {"01": (WED, 2)})
    staged_df = builds.build_staged_plays(warehouse)
    assert values(staged_df, "game_id", "game_date") == [
        ("01", SUN),
        ("01", SUN),
        ("02", TUE),
    ]


def test_malformed_clocks_are_reported_and_staged_as_null(spark, warehouse, caplog):
    land_plays(warehouse, {"01": (MON, 1)}, clock="7:41")
    land_plays(warehouse, {"02": (TUE, 1)}, clock=None)
    assert values(builds.build_staged_plays(warehouse), "minutes_left") == [
        (None,),
        (None,),
    ]
    assert values(
        spark.table(f"{warehouse.name}_audit.malformed_clocks"), "gameid", "clock"
    ) == [("01", "7:41")]
    assert "1 events have a malformed clock" in caplog.text


def test_interrupted_full_build_can_be_retried(spark, warehouse, rough_feeds):
    with stopping("overwrite_partitions", "int_possessions"):
        runs.build_all(warehouse, Feeds(spark, rough_feeds))
    report_df = runs.build_all(warehouse, Feeds(spark, rough_feeds))
    assert_matches_sql(report_df, load_statement("build_warehouse"), rough_feeds)
    assert [
        result.model for result in runs.build_models(warehouse, ["payment_summary"])
    ] == ["payment_summary"]
    with pytest.raises(ValueError, match="Unknown models"):
        runs.build_models(warehouse, ["stg_typo"])
