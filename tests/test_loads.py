"""Tests for reruns, failure recovery and reloads of the raw data lake."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from hooplake.ingest import gamelogs, plays
from hooplake.ingest.compaction import CompactionError, compact
from hooplake.ingest.games import get_partitioned_events, index_games
from hooplake.ingest.load_log import LoadLog
from hooplake.sources.feeds import Feeds
from hooplake.sources.listing import upsert_partition_list
from hooplake.sources.tables import Table
from hooplake.sources.warehouse import RAW_GAMELOGS, RAW_PLAYS
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql
from tests.faults import stopping, stopping_halfway
from tests.rows import (
    make_arrow_table,
    make_box_score,
    get_data_file_mtimes,
    events,
    with_fetch_time,
    make_feed_df,
    make_game,
    values,
)

MON = "2025-01-06"
TUE = "2025-01-07"
WED = "2025-01-08"
WEEK_GAMELOGS = [
    *make_game("01", MON),
    *make_game("02", TUE),
    *make_game("03", TUE),
    *make_game("04", WED),
]


@pytest.fixture
def week(spark):
    return make_feed_df(spark, "gamelog_feed", WEEK_GAMELOGS)


@pytest.fixture
def week_plays(spark):
    return make_feed_df(
        spark,
        "play_feed",
        [row for game_id in ("01", "02", "03", "04") for row in events(game_id, 3)],
    )


def count_landed_plays(warehouse):
    return values(
        warehouse.read(RAW_PLAYS).groupBy("gameid", "game_date").count(),
        "gameid",
        "game_date",
        "count",
    )


def get_files_for_day(warehouse, spec, day):
    return {
        path: mtime
        for path, mtime in get_data_file_mtimes(warehouse.table(spec).location).items()
        if day in path
    }


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(spark, warehouse):
    # Synthetic names that tend to break CSV readers.
    team_names = [
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "\n",
        "\r",
        "a\r\nb",
        "\t",
        "#x",
        "\ufeffx",
        "\0",
        "null",
        "🏀",
    ]
    numeric_fields = {"pts": -(2**63), "fg_pct": 0.1 + 0.2, "plus_minus": float("inf")}
    rows = [
        make_box_score("007", team, team_name=name, wl="", **numeric_fields)
        for team, name in enumerate(team_names)
    ]
    gamelogs.ingest_date_range(warehouse, make_feed_df(spark, "gamelog_feed", rows))
    landed_rows = values(
        warehouse.read(RAW_GAMELOGS),
        "team_id",
        "team_name",
        "game_id",
        "wl",
        *numeric_fields,
    )
    assert landed_rows == [
        (team, name, "007", None, *numeric_fields.values())
        for team, name in enumerate(team_names)
    ]


def test_daily_rerun_overwrites_only_its_date_partition(spark, warehouse, week):
    gamelogs.ingest_date_range(warehouse, week)
    monday_files = get_files_for_day(warehouse, RAW_GAMELOGS, MON)
    gamelogs.load_yesterday(
        warehouse,
        make_feed_df(spark, "gamelog_feed", make_game("05", TUE)),
        date(2025, 1, 8),
    )
    assert values(warehouse.read(RAW_GAMELOGS).filter("wl = 'W'"), "game_id") == [
        ("01",),
        ("04",),
        ("05",),
    ]
    assert get_files_for_day(warehouse, RAW_GAMELOGS, MON) == monday_files


def test_refetched_date_is_overwritten_in_both_season_types(spark, warehouse, week):
    refetches = [
        *with_fetch_time(make_game("02", TUE), 1),
        *with_fetch_time(make_game("09", TUE, code=42024), 2),
        *with_fetch_time(make_game("08", WED), 1),
        *with_fetch_time(make_game("04", WED, code=12024), 2),
    ]
    gamelogs.ingest_date_range(warehouse, week)
    for _ in range(2):
        gamelogs.reload_days(
            warehouse, make_feed_df(spark, "gamelog_refetch", refetches)
        )
    landed_rows = values(
        warehouse.read(RAW_GAMELOGS).filter("wl = 'W'"), "game_id", "season_type"
    )
    assert landed_rows == [
        ("01", "regular_season"),
        ("04", "regular_season"),
        ("09", "post_season"),
    ]


def test_interrupted_catch_up_resumes_after_last_completed_batch(spark, warehouse):
    gamelogs_df = make_feed_df(
        spark,
        "gamelog_feed",
        [
            *WEEK_GAMELOGS,
            make_box_score("05", 1, "2025-02-30"),
            make_box_score("06", 1, None),
        ],
    )
    with stopping("overwrite_partitions", "gamelogs", calls_before=1):
        gamelogs.catch_up(
            warehouse, gamelogs_df, date(2025, 1, 7), date(2025, 1, 9), batch_days=1
        )
    monday_files = get_files_for_day(warehouse, RAW_GAMELOGS, MON)
    gamelogs.catch_up(warehouse, gamelogs_df, date(2025, 1, 7), date(2025, 1, 9))
    assert warehouse.read(RAW_GAMELOGS).count() == len(WEEK_GAMELOGS)
    assert (
        monday_files and get_files_for_day(warehouse, RAW_GAMELOGS, MON) == monday_files
    )
    assert values(
        spark.table(f"{warehouse.name}_audit.undated_gamelogs"), "game_id"
    ) == [("05",), ("06",)]


def test_load_log_returns_outstanding_date_ranges(warehouse):
    def make_date_range(*days):
        return tuple(date(2025, 1, day) for day in days)

    for completed_range in (
        make_date_range(1, 3),
        make_date_range(8, 9),
        make_date_range(20, 25),
    ):
        LoadLog(warehouse, "job").record(*completed_range)
    load_log = LoadLog(warehouse, "job")
    assert load_log.outstanding(*make_date_range(2, 12)) == [
        make_date_range(4, 7),
        make_date_range(10, 12),
    ]
    assert load_log.outstanding(*make_date_range(2, 12), batch_days=3) == [
        make_date_range(4, 6),
        make_date_range(7, 7),
        make_date_range(10, 12),
    ]
    assert load_log.outstanding(*make_date_range(21, 22)) == []
    assert LoadLog(warehouse, "other job").outstanding(*make_date_range(2, 12)) == [
        make_date_range(2, 12)
    ]


def test_rerun_overwrites_only_its_own_games(spark, warehouse, week, week_plays):
    plays.load_week(warehouse, week, week_plays, date(2025, 1, 6))
    monday_files = get_files_for_day(warehouse, RAW_PLAYS, MON)
    plays.load_yesterday(
        warehouse,
        week,
        make_feed_df(spark, "play_feed", events("02", 2) * 2),
        date(2025, 1, 8),
    )
    assert count_landed_plays(warehouse) == [
        ("01", MON, 3),
        ("02", TUE, 2),
        ("03", TUE, 3),
        ("04", WED, 3),
    ]
    assert get_files_for_day(warehouse, RAW_PLAYS, MON) == monday_files


def test_upsert_appends_new_game_without_rewriting_partition(
    warehouse, week, week_plays
):
    plays.upsert_games(warehouse, week_plays.filter("gameid = '02'"), index_games(week))
    tuesday_files = get_files_for_day(warehouse, RAW_PLAYS, TUE)
    plays.upsert_games(warehouse, week_plays.filter("gameid = '03'"), index_games(week))
    assert tuesday_files.items() < get_files_for_day(warehouse, RAW_PLAYS, TUE).items()
    plays.upsert_games(warehouse, week_plays.filter("gameid = '03'"), index_games(week))
    assert count_landed_plays(warehouse) == [("02", TUE, 3), ("03", TUE, 3)]


def test_interrupted_reload_preserves_other_games(spark, warehouse, week, week_plays):
    refetch_df = make_feed_df(
        spark,
        "play_refetch",
        with_fetch_time(events("02", 5), 1) + with_fetch_time(events("02", 1), 2),
    )
    plays.load_week(warehouse, week, week_plays, date(2025, 1, 6))
    with stopping("overwrite_partitions", "plays", losing_partitions=True):
        plays.reload_games(warehouse, week, refetch_df)
    plays.reload_games(warehouse, week, refetch_df)
    assert count_landed_plays(warehouse) == [
        ("01", MON, 3),
        ("02", TUE, 1),
        ("03", TUE, 3),
        ("04", WED, 3),
    ]


def test_restarted_backfill_loads_game_with_conflicting_dates_once(
    spark, warehouse, week_plays
):
    gamelogs_df = make_feed_df(
        spark,
        "gamelog_feed",
        [
            *WEEK_GAMELOGS[:4],
            make_box_score("01", 9, WED),
            *make_game("04", WED, code=52024),
        ],
    )
    with stopping("append", "load_log"):
        plays.backfill(
            warehouse,
            gamelogs_df,
            week_plays,
            date(2025, 1, 6),
            date(2025, 1, 8),
            batch_days=2,
        )
    plays.backfill(
        warehouse,
        gamelogs_df,
        week_plays,
        date(2025, 1, 6),
        date(2025, 1, 8),
        batch_days=2,
    )
    assert count_landed_plays(warehouse) == [("01", MON, 3), ("02", TUE, 3)]


def test_resume_starts_after_last_loaded_date_of_season(warehouse, week, week_plays):
    today = date(2025, 1, 8)
    assert plays.get_resume_date(warehouse, today) == date(2024, 10, 1)
    plays.load_yesterday(warehouse, week, week_plays, date(2025, 1, 7))
    assert plays.get_resume_date(warehouse, today) == date(2025, 1, 7)
    assert plays.get_resume_date(warehouse, date(2025, 11, 1)) == date(2025, 10, 1)
    for _ in range(2):
        plays.resume(warehouse, week, week_plays, today)
    assert count_landed_plays(warehouse) == [
        ("01", MON, 3),
        ("02", TUE, 3),
        ("03", TUE, 3),
    ]


def test_resume_loads_dates_missed_by_partial_commit(warehouse, week, week_plays):
    with stopping_halfway("plays", committed="gameid = '04'"):
        plays.resume(warehouse, week, week_plays, date(2025, 1, 9))
    plays.resume(warehouse, week, week_plays, date(2025, 1, 9))
    assert count_landed_plays(warehouse) == [
        ("01", MON, 3),
        ("02", TUE, 3),
        ("03", TUE, 3),
        ("04", WED, 3),
    ]


@pytest.fixture
def fragmented(warehouse, week, week_plays):
    """Return a raw plays table with three files in Tuesday's partition and one in each of the others."""
    raw_table = warehouse.table(RAW_PLAYS)
    events_df = get_partitioned_events(week_plays, index_games(week)).checkpoint()
    for batch_filter in (
        "gameid <> '03'",
        "gameid = '03' AND actionid = 1",
        "gameid = '03' AND actionid > 1",
    ):
        raw_table.append(events_df.filter(batch_filter))
    return raw_table


def test_compaction_rewrites_only_fragmented_partitions(warehouse, fragmented):
    rows_before = values(fragmented.read(), "*")
    monday_files = get_files_for_day(warehouse, RAW_PLAYS, MON)
    report = values(
        compact(warehouse),
        "game_date",
        "games",
        "events",
        "files_before",
        "files_after",
    )
    assert report == [(MON, 1, 3, 1, 1), (TUE, 2, 6, 3, 1), (WED, 1, 3, 1, 1)]
    assert values(fragmented.read(), "*") == rows_before
    assert get_files_for_day(warehouse, RAW_PLAYS, MON) == monday_files

    compacted_mtimes = get_data_file_mtimes(fragmented.location)
    compact(warehouse)
    assert get_data_file_mtimes(fragmented.location) == compacted_mtimes


def test_interrupted_compaction_completes_on_next_run(warehouse, fragmented):
    rows_before = values(fragmented.read(), "*")
    with stopping("overwrite_partitions", "plays", losing_partitions=True):
        compact(warehouse)
    assert values(compact(warehouse), "files_after") == [(1,)] * 3
    assert values(fragmented.read(), "*") == rows_before


def test_compaction_keeps_original_files_if_rewrite_drops_rows(
    warehouse, fragmented, monkeypatch
):
    mtimes_before = get_data_file_mtimes(fragmented.location)
    original_rewrite = Table.rewrite
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda self, df, *args: original_rewrite(
            self, df.filter("actionid > 1"), *args
        ),
    )
    with pytest.raises(CompactionError):
        compact(warehouse)
    assert get_data_file_mtimes(warehouse.table(RAW_PLAYS).location) == mtimes_before


def test_imports_legacy_lake_with_per_day_and_per_game_files(
    spark, warehouse, tmp_path
):
    for day, game_id in ((MON, "01"), (TUE, "01"), (TUE, "02"), ("None", "03")):
        source_dir = tmp_path / "plays" / "2024-25" / "regular_season" / day
        source_dir.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table("play_feed", events(game_id, 2)).rename_columns(
            {"gameid": "gameId"}
        )
        pq.write_table(table, source_dir / f"{game_id}.parquet")
        os.utime(source_dir / f"{game_id}.parquet", (1, 1))
        (source_dir / "04.parquet").touch()
    source_dir = tmp_path / "gamelogs" / "2024-25" / "regular_season"
    source_dir.mkdir(parents=True)
    (source_dir / f"{MON}.csv").write_text(
        f"GAME_ID,MIN,GAME_DATE,SEASON_ID\n01,240.0,{MON},22024\n01,24"
    )

    gamelogs.import_day_files(warehouse, str(tmp_path / "gamelogs"))
    plays.import_game_files(warehouse, str(tmp_path))
    assert count_landed_plays(warehouse) == [("01", MON, 2), ("02", TUE, 2)]
    assert values(warehouse.read(RAW_GAMELOGS), "game_id", "min", "season") == [
        ("01", 240, "2024-25")
    ]
    assert values(
        spark.table(f"{warehouse.name}_audit.rejected_csv_lines"), "line"
    ) == [("01,24",)]


def test_partition_list_upsert_adds_new_partitions_without_duplicates(
    spark, warehouse, rough_feeds
):
    listing_df = Feeds(spark, rough_feeds).lake_listing
    upsert_partition_list(
        warehouse, listing_df.filter("object_key < 'plays/2025-26/regular_season/2025'")
    )
    assert_matches_sql(
        upsert_partition_list(warehouse, listing_df),
        load_statement("discover_partitions"),
        rough_feeds,
    )
