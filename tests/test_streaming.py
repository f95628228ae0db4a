"""Streaming results must match the batch jobs regardless of micro-batch boundaries, duplicates and failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from hooplake.sources.feeds import Feeds
from hooplake.statements import load_statement
from hooplake.streaming import box_scores, changes, landing, plays, totals
from tests.compare import assert_matches_sql
from tests.faults import stopping
from tests.rows import (
    make_box_score,
    get_data_file_mtimes,
    write_inbox_file,
    events,
    with_fetch_time,
    make_feed_df,
    values,
)

# (reference SQL statement, input table, streaming job, whether the job also reads the box scores)
STREAMS = [
    ("stg_plays", "play_feed", plays.update_staged_plays, True),
    ("possession_counts", "play_feed", plays.update_possession_counts, True),
    ("scoreboard", "play_feed", plays.update_scoreboard, False),
    ("fct_season_overview", "gamelog_feed", box_scores.update_standings, False),
    ("current_gamelogs", "gamelog_refetch", box_scores.update_current_gamelogs, True),
    ("load_days", "lake_objects", totals.update_landing_monitor, False),
    ("payment_totals", "payment_transactions", totals.update_payment_totals, False),
]


class LostCommit(Exception):
    """Simulated failure after a micro-batch is fully written but before it is committed to the checkpoint."""


def fail_next_commit(patch):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise LostCommit

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    ("result", "table", "job", "dated"), STREAMS, ids=[stream[0] for stream in STREAMS]
)
def test_batch_replay_is_idempotent(
    spark, warehouse, rough_feeds, tmp_path, result, table, job, dated
):
    rows = pq.read_table(f"{rough_feeds}/{table}.parquet").to_pylist()
    inbox = tmp_path / "inbox"
    job_args = (
        warehouse,
        str(inbox),
        *([Feeds(spark, rough_feeds).gamelogs] if dated else []),
    )

    write_inbox_file(inbox, table, rows[::2])
    job(*job_args)
    write_inbox_file(inbox, table, rows[1::2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="LostCommit"
    ):
        fail_next_commit(patch)
        job(*job_args)
    job(*job_args)
    assert_matches_sql(job(*job_args), load_statement(result), rough_feeds)


def test_landing_handles_out_of_order_feeds(warehouse, rough_feeds, tmp_path):
    for batch_index in range(3):
        inboxes = [
            write_inbox_file(
                tmp_path / table,
                table,
                pq.read_table(f"{rough_feeds}/{table}.parquet").to_pylist()[
                    batch_index::3
                ],
            )
            for table in ("gamelog_feed", "play_feed")
        ]
        landing.land_new_plays(warehouse, *inboxes)
    assert_matches_sql(
        landing.landing_status(warehouse), load_statement("landing_status"), rough_feeds
    )


def test_events_are_held_until_gamelog_arrives_and_use_earliest_game_date(
    warehouse, tmp_path
):
    def ingest_batch(gamelogs=(), new_events=()):
        gamelog_inbox = write_inbox_file(
            tmp_path / "gamelogs", "gamelog_feed", gamelogs
        )
        landing.land_new_plays(
            warehouse,
            gamelog_inbox,
            write_inbox_file(tmp_path / "plays", "play_feed", new_events),
        )
        return values(
            landing.landing_status(warehouse),
            "gameid",
            "status",
            "season",
            "game_date",
            "events",
        )

    unmatched_game = ("02", "held", None, None, 1)
    assert ingest_batch(new_events=events("01", 2) + events("02", 1)) == [
        ("01", "held", None, None, 2),
        unmatched_game,
    ]
    with stopping("append", "released_games"):
        ingest_batch([make_box_score("01", 1, "2024-10-02")], events("01", 3))
    with stopping("overwrite_partitions", "plays", losing_partitions=True):
        ingest_batch([make_box_score("01", 2, "2024-09-30")])
    assert ingest_batch() == [
        ("01", "landed", "2023-24", "2024-09-30", 3),
        unmatched_game,
    ]


def test_small_batch_does_not_rewrite_large_table_files(spark, warehouse, tmp_path):
    game_ids = [f"{i:06}" for i in range(20_000)]
    gamelogs_df = make_feed_df(
        spark,
        "gamelog_feed",
        [make_box_score(game_id, 1, wl="W") for game_id in game_ids],
    )

    def ingest_batch(games, count):
        inbox = write_inbox_file(
            tmp_path / "plays",
            "play_feed",
            [row for game_id in games for row in events(game_id, count)],
        )
        box_score_rows = [make_box_score(game_id, count, wl="W") for game_id in games]
        refetch_inbox = write_inbox_file(
            tmp_path / "refetches",
            "gamelog_refetch",
            with_fetch_time(box_score_rows, count),
        )
        landing.land_new_plays(
            warehouse,
            write_inbox_file(tmp_path / "no boxes", "gamelog_feed", []),
            inbox,
        )
        plays.update_possession_counts(warehouse, inbox, gamelogs_df)
        box_scores.update_current_gamelogs(warehouse, refetch_inbox, gamelogs_df)
        standings_df = box_scores.update_standings(
            warehouse,
            write_inbox_file(tmp_path / "boxes", "gamelog_feed", box_score_rows),
        )
        return plays.update_scoreboard(warehouse, inbox), standings_df

    ingest_batch(game_ids, 1)
    mtimes_before = {
        path: mtime
        for path, mtime in get_data_file_mtimes(warehouse.root).items()
        if "live_standings" not in path
    }
    scoreboard_df, standings_df = ingest_batch(game_ids[::334], 2)
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.root).items()
    assert warehouse.read(plays.SCOREBOARD).count() == 20_060
    assert values(scoreboard_df.groupBy("actionnumber").count(), "*") == [
        (1, 19_940),
        (2, 60),
    ]
    assert values(standings_df, "rnk", "wl_record") == [(1, "20000-0"), (2, "60-0")]


def test_appended_changes_are_compacted_into_levels(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "BATCHES_PER_LEVEL", 2)
    for count in range(1, 6):
        scoreboard_df = plays.update_scoreboard(
            warehouse,
            write_inbox_file(tmp_path / "inbox", "play_feed", events("01", count)),
        )
        assert values(scoreboard_df, "actionnumber") == [(count,)]
    assert values(warehouse.read(plays.SCOREBOARD), "level", "actionnumber") == [
        (0, 5),
        (2, 4),
    ]


def test_standings_count_stored_results_exactly_once_after_failure(warehouse, tmp_path):
    def ingest_batch(*game_ids):
        inbox = write_inbox_file(
            tmp_path / "inbox",
            "gamelog_feed",
            [make_box_score(game_id, 1, wl="W") for game_id in game_ids],
        )
        return values(box_scores.update_standings(warehouse, inbox), "wl_record")

    assert ingest_batch("01") == [("1-0",)]
    with stopping("rewrite", "live_standings"):
        ingest_batch("01", "02")
    assert ingest_batch() == [("2-0",)]
