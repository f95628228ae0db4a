"""Jobs run in sequence on the same warehouse must not duplicate or lose rows."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from hooplake import Warehouse
from hooplake.ingest import gamelogs, plays
from hooplake.ingest.games import get_partitioned_events, index_games
from hooplake.ingest.repair import repair_lake
from hooplake.plans import builds, runs
from hooplake.plans.lookup import game_plays
from hooplake.quality.inspection import inspect_models
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import (
    POSSESSION_FLAGS,
    RAW_GAMELOGS,
    RAW_PLAYS,
    STAGED_PLAYS,
)
from tests.faults import stopping
from tests.rows import (
    make_arrow_table,
    make_box_score,
    get_data_file_mtimes,
    events,
    with_fetch_time,
    make_feed_df,
    make_game,
    values,
    write_feeds,
)


def make_gamelog_feed(warehouse, rows):
    return make_feed_df(warehouse.spark, "gamelog_feed", rows)


def play_feed(warehouse, rows):
    return make_feed_df(warehouse.spark, "play_feed", rows)


def merge_refetch(warehouse, rows, fetch_day):
    return builds.merge_refetched_gamelogs(
        warehouse,
        make_feed_df(
            warehouse.spark, "gamelog_refetch", with_fetch_time(rows, fetch_day)
        ),
    )


def get_game_counts(warehouse, spec):
    counts_df = (
        warehouse.read(spec)
        .withColumnRenamed("gameid", "game_id")
        .groupBy("game_id", "game_date")
        .count()
    )
    return values(counts_df, "*")


def test_adjacent_backfills_and_reload_keep_game_in_one_partition(
    spark, warehouse, either_limits
):
    dates_by_game = {
        "01": ("2025-01-10", "2025-01-11"),
        "02": ("2024-12-31", "2025-01-01"),
        "03": ("2025-01-01",),
    }
    gamelogs_df = make_gamelog_feed(
        warehouse,
        [
            make_box_score(game_id, team, day)
            for game_id in dates_by_game
            for team, day in enumerate(dates_by_game[game_id])
        ],
    )
    plays_df = play_feed(warehouse, events("01", 3) + events("02", 2) + events("03", 1))
    for start_date, end_date in (
        ("2025-01-01", "2025-01-10"),
        ("2025-01-11", "2025-01-20"),
        ("2024-12-21", "2024-12-31"),
    ):
        plays.backfill(
            warehouse,
            gamelogs_df,
            plays_df,
            date.fromisoformat(start_date),
            date.fromisoformat(end_date),
        )
    other_game_counts = [("02", "2024-12-31", 2), ("03", "2025-01-01", 1)]
    assert get_game_counts(warehouse, RAW_PLAYS) == [
        ("01", "2025-01-10", 3),
        *other_game_counts,
    ]

    plays.reload_games(
        warehouse,
        gamelogs_df,
        make_feed_df(spark, "play_refetch", with_fetch_time(events("01", 2), 1)),
    )
    assert get_game_counts(warehouse, RAW_PLAYS) == [
        ("01", "2025-01-10", 2),
        *other_game_counts,
    ]


def test_nightly_runs_across_season_boundary_do_not_duplicate_games(warehouse):
    gamelogs_df = make_gamelog_feed(
        warehouse,
        [
            make_box_score("01", 1, "2024-09-30"),
            make_box_score("02", 1, "2024-10-01"),
            make_box_score("01", 2, "2024-10-02"),
        ],
    )
    plays_df = play_feed(warehouse, events("01", 3) + events("02", 1))
    runs.refresh_possessions(warehouse, gamelogs_df, plays_df, date(2024, 10, 1))
    with stopping("append", "stg_plays"):
        runs.refresh_possessions(warehouse, gamelogs_df, plays_df, date(2024, 10, 2))
    for day in (2, 3, 4):
        runs.refresh_possessions(warehouse, gamelogs_df, plays_df, date(2024, 10, day))
    for spec in (RAW_PLAYS, STAGED_PLAYS, POSSESSION_FLAGS):
        assert get_game_counts(warehouse, spec) == [
            ("01", "2024-09-30", 3),
            ("02", "2024-10-01", 1),
        ]

    assert values(game_plays(warehouse, "01"), "action_number", "position") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert (
        game_plays(warehouse, "1").isEmpty()
        and game_plays(warehouse, "x' OR '1' = '1").isEmpty()
    )


def test_game_duplicated_by_external_writer_is_staged_once(warehouse):
    def simulate_external_write(game_id, game_date):
        game_index = index_games(
            make_gamelog_feed(warehouse, [make_box_score(game_id, 1, game_date)])
        )
        warehouse.table(RAW_PLAYS).append(
            get_partitioned_events(play_feed(warehouse, events(game_id, 2)), game_index)
        )

    for game_id, game_date in (
        ("01", "2024-09-29"),
        ("01", "2024-09-30"),
        ("02", "2024-10-01"),
    ):
        simulate_external_write(game_id, game_date)
    builds.build_staged_plays(warehouse)
    simulate_external_write("01", "2024-10-02")
    simulate_external_write("03", "2024-10-03")
    for _ in range(2):
        builds.build_staged_plays(warehouse)
    expected = [
        ("01", "2024-09-29", 2),
        ("02", "2024-10-01", 2),
        ("03", "2024-10-03", 2),
    ]
    assert get_game_counts(warehouse, STAGED_PLAYS) == expected


def test_import_interrupted_repair_and_restage_keep_tables_consistent(
    warehouse, tmp_path
):
    legacy_root = tmp_path / "old lake+100%"
    file_specs = [
        ("01", "01-05", 9, 1),
        ("01", "01-06", 2, 2),
        ("02", "01-07", 1, 1),
        ("03", "01-06", 1, 1),
        ("03", "01-08", 5, 1),
    ]
    for file_index, (game_id, month_day, event_count, mtime) in enumerate(file_specs):
        path = (
            legacy_root
            / f"plays/2024-25/regular_season/2025-{month_day}/{file_index}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("play_feed", events(game_id, event_count) * 2), path
        )
        os.utime(path, (mtime, mtime))
    for _ in range(2):
        plays.import_game_files(warehouse, str(legacy_root))
    assert get_game_counts(warehouse, RAW_PLAYS) == [
        ("01", "2025-01-06", 2),
        ("02", "2025-01-07", 1),
        ("03", "2025-01-06", 1),
    ]
    builds.build_staged_plays(warehouse)

    location = warehouse.table(RAW_PLAYS).location
    valid_file_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(location).items()
        if "2025-01-07" in path
    }
    gamelogs_df = make_gamelog_feed(
        warehouse,
        [
            make_box_score("01", 1),
            make_box_score("02", 1, "2025-01-07"),
            make_box_score("04", 1),
            make_box_score("05", 1),
        ],
    )
    plays_df = play_feed(warehouse, events("01", 7) + events("04", 4))
    with stopping("rewrite", "plays"):
        repair_lake(warehouse, gamelogs_df, plays_df)
    assert values(
        repair_lake(warehouse, gamelogs_df, plays_df),
        "game_id",
        "outcome",
        "game_date",
        "events",
        "moved_from",
    ) == [
        ("01", "moved", "2025-01-10", 2, "2024-25/regular_season/2025-01-06"),
        ("02", "kept", "2025-01-07", 1, None),
        ("03", "unknown", "2025-01-06", 1, None),
        ("04", "landed", "2025-01-10", 4, None),
        ("05", "missing", "2025-01-10", 0, None),
    ]
    repaired_mtimes = get_data_file_mtimes(location)
    repair_lake(warehouse, gamelogs_df, plays_df)
    assert (
        valid_file_mtimes.items() <= repaired_mtimes.items()
        and get_data_file_mtimes(location) == repaired_mtimes
    )

    builds.build_staged_plays(warehouse, since=date(2025, 1, 9))
    assert get_game_counts(warehouse, STAGED_PLAYS) == get_game_counts(
        warehouse, RAW_PLAYS
    )


def test_game_moved_before_high_water_mark_by_merge_is_not_restaged(warehouse):
    gamelogs.ingest_date_range(
        warehouse,
        make_gamelog_feed(
            warehouse, make_game("01", "2025-01-10") + make_game("02", "2025-01-10")
        ),
    )
    builds.build_staged_gamelogs(warehouse)
    merge_refetch(
        warehouse,
        make_game("02", "2025-01-09") + [make_box_score("01", 2, wl="L", pts=1)],
        1,
    )
    for since in (None, builds.FULL_REFRESH):
        assert values(
            builds.build_staged_gamelogs(warehouse, since).filter("team_id = 2"), "pts"
        ) == [(1,), (90,)]
        assert values(builds.build_standings(warehouse), "team_name", "wl_record") == [
            ("Team 1", "2-0"),
            ("Team 2", "0-2"),
        ]


def test_merge_does_not_advance_high_water_mark_past_pending_dates(warehouse):
    gamelogs_df = make_gamelog_feed(
        warehouse, make_game("01", "2025-01-10") + make_game("02", "2025-01-11")
    )
    runs.refresh_standings(warehouse, gamelogs_df, date(2025, 1, 11))
    merge_refetch(warehouse, make_game("03", "2025-01-15"), 1)
    assert values(
        runs.refresh_standings(warehouse, gamelogs_df, date(2025, 1, 12)), "wl_record"
    ) == [("0-3",), ("3-0",)]


def test_older_fetch_does_not_overwrite_newer_fetch(warehouse):
    merge_refetch(warehouse, [make_box_score("01", 1, pts=2)], 2)
    merged_df = merge_refetch(
        warehouse, [make_box_score("01", 1, "2025-01-12", pts=1)], 1
    )
    assert values(merged_df, "game_date", "pts") == [(date(2025, 1, 10), 2)]


def test_staging_casts_decimal_counts_and_quarantines_malformed_lines(spark, warehouse):
    raw_table = warehouse.table(RAW_GAMELOGS)
    partition_dir = Path(
        raw_table.location.removeprefix("file:"),
        "season=2024-25/season_type=regular_season/game_date=2025-01-10",
    )
    partition_dir.mkdir(parents=True)
    # Two of these lines are intentionally malformed.
    lines = [
        "﻿PTS,TEAM_NAME,GAME_ID,MIN,SEASON_ID",
        "101.0,A,01,240.0,22024.0",
        '7,"Cut',
        '9,"B, C",02,,22024',
        "1,2",
    ]
    (partition_dir / "day.csv").write_text("\r\n".join(lines), encoding="utf-8")
    raw_table.discover()
    staged_df = builds.build_staged_gamelogs(warehouse)
    assert values(staged_df, "game_id", "team_name", "pts", "min") == [
        ("01", "A", 101, 240),
        ("02", "B, C", 9, None),
    ]
    rejected_df = spark.table(f"{warehouse.name}_audit.rejected_gamelog_lines")
    assert values(rejected_df, "line", "problem") == [
        ("1,2", "field count"),
        ('7,"Cut', "unclosed quote"),
    ]


def test_reopened_warehouse_exposes_tables_views_and_column_stats(
    spark, warehouse, tmp_path
):
    box_scores = [
        make_box_score("9", 1, "2025-01-09", pts=9, plus_minus=float("nan")),
        make_box_score("10", 1, pts=10, plus_minus=4.0, fg_pct=0.5),
    ]
    payments = [
        {"payment_method": method, "payment_amount": 5}
        for method in ("tap.go", "Tap.go", "${env:X}")
    ]
    feed_dir = write_feeds(
        tmp_path, {"gamelog_feed": box_scores, "payment_transactions": payments}
    )
    runs.build_all(warehouse, Feeds(spark, feed_dir))
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.removeprefix("file:")).rglob("*.*")
    }

    reopened = Warehouse.open(spark, warehouse.root, f"{warehouse.name}_later")
    assert (
        spark.catalog.getTable(f"{reopened.name}_gold.payment_summary").tableType
        == "VIEW"
    )
    column_stats = {
        tuple(row[:2]): tuple(row[2:]) for row in inspect_models(reopened).collect()
    }
    assert len(column_stats) == 29 + 26 + 12 + 6 + 5
    assert [
        column_stats["stg_gamelogs", column]
        for column in ("game_id", "pts", "game_date", "fg_pct", "wl")
    ] == [
        (2, 2, "9", None),
        (2, 2, "10", None),
        (2, 2, "2025-01-10", None),
        (2, 1, None, 0.5),
        (2, 0, None, None),
    ]
    assert str(column_stats["stg_gamelogs", "plus_minus"][3]) == "nan"
    assert column_stats["stg_plays", "game_id"] == (0, 0, None, None)
    assert column_stats["payment_summary", "Tap.go_payment_method"] == (3, 1, "5", None)
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
