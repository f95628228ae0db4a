"""Task count must scale with event volume so that task size stays bounded."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hooplake import Feeds
from hooplake.analytics import queries as analytics
from hooplake.ingest.games import plan_files
from hooplake.plans import queries as models
from hooplake.plans import runs, steps
from hooplake.quality import queries as audits
from hooplake.session import MAX_TASK_ROWS, SHUFFLE_TASK_ROWS, scoped_settings
from hooplake.sources.warehouse import POSSESSION_FLAGS, RAW_PLAYS
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql
from tests.rows import make_box_score, events, make_event_sequence, write_feeds
from tests.usage import get_max_task_shuffle_rows, usage

TASK_ROWS = 1000

QUERIES = [
    audits.validate_plays,
    steps.is_oreb,
    steps.is_possession_end,
    steps.lag_context,
    steps.lead_context,
    steps.lead2_context,
    audits.frequent_action_sequences,
    analytics.possession_log,
    analytics.possession_origin_scoring,
]

# Queries that join every event with its game's date and season before applying window functions.
DATED_QUERIES = [
    steps.is_oreb,
    steps.is_possession_end,
    steps.lag_context,
    steps.lead_context,
    steps.lead2_context,
    audits.frequent_action_sequences,
    analytics.possession_log,
    analytics.possession_origin_scoring,
]

# Queries that ingest events and compute possession flags across many dates.
BUILDS = [
    models.inspect_warehouse,
    models.nightly_possessions_refresh,
    models.build_warehouse,
]


@pytest.fixture(scope="module")
def many_games(tmp_path_factory):
    """Write feeds for 200 synthetic games with 60 events each."""
    game_ids = [f"{i:04}" for i in range(200)]
    home_fields = {"teamid": 1, "scorehome": "2", "shotvalue": 2}
    possession = [
        *[("Missed Shot", "h", home_fields), ("Rebound", "h", home_fields)] * 14,
        ("Foul", "v"),
        ("Made Shot", "h", home_fields),
    ]
    plays = [
        row
        for game_id in game_ids
        for row in make_event_sequence(game_id, *possession * 2)
    ]
    tables = {
        "gamelog_feed": [make_box_score(game_id, 1) for game_id in game_ids],
        "play_feed": plays,
    }
    return write_feeds(tmp_path_factory.mktemp("many_games"), tables)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_shuffle_partitions_scale_with_event_count(spark, many_games, query):
    with scoped_settings(spark, {SHUFFLE_TASK_ROWS: str(TASK_ROWS)}), usage(
        spark
    ) as metrics:
        assert_matches_sql(
            query(spark, many_games), load_statement(query.__name__), many_games
        )
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in metrics.stages)
        <= TASK_ROWS
    )


@pytest.mark.parametrize("query", DATED_QUERIES, ids=lambda query: query.__name__)
def test_task_size_is_bounded_with_auto_broadcast_disabled(spark, many_games, query):
    settings = {
        SHUFFLE_TASK_ROWS: str(TASK_ROWS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
    }
    with scoped_settings(spark, settings), usage(spark) as metrics:
        assert_matches_sql(
            query(spark, many_games), load_statement(query.__name__), many_games
        )
    event_stages = [
        stage for stage in metrics.stages if stage.shuffleReadRecords() >= 12_000
    ]
    assert len(event_stages) == 1
    assert (
        event_stages[0].shuffleReadRecords() / event_stages[0].numTasks() <= TASK_ROWS
    )


def test_possession_log_writes_large_season_with_multiple_tasks(
    spark, many_games, monkeypatch
):
    monkeypatch.setattr("hooplake.session._SORTED_SPLIT_BYTES", 1024)
    with scoped_settings(spark, {SHUFFLE_TASK_ROWS: str(TASK_ROWS)}):
        possessions_df = analytics.possession_log(spark, many_games)
    assert_matches_sql(possessions_df, load_statement("possession_log"), many_games)
    rows_per_file_df = (
        possessions_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert max(row_counts) <= sum(row_counts) / 2


def test_plan_files_splits_large_date_partitions(spark):
    games_df = spark.range(80_000).selectExpr(
        "string(id % 10) AS game_date", "500 AS events"
    )
    assert {row.files for row in plan_files(games_df).dates.collect()} == {8}


def test_plan_files_assigns_dedicated_tasks_to_large_partitions_and_groups_small_ones(
    spark,
):
    games_per_date = {
        "busy": 2400,
        "full": 600,
        **{f"quiet {i}": 200 for i in range(5)},
    }
    games = [
        (game_date, 500)
        for game_date, count in games_per_date.items()
        for _ in range(count)
    ]
    plan = plan_files(spark.createDataFrame(games, "game_date string, events bigint"))
    assignments = [
        (row.files, row.first_task) for row in plan.dates.orderBy("game_date").collect()
    ]
    assert assignments == [(3, 0), (1, 3), (1, 4), (1, 4), (1, 4), (1, 5), (1, 5)]
    assert plan.tasks == 6


@pytest.mark.parametrize("query", BUILDS, ids=lambda query: query.__name__)
def test_each_task_sorts_at_most_one_full_file(spark, tmp_path, query):
    game_dates = {f"{day:02}": f"2025-01-{day:02}" for day in range(1, 13)}
    tables = {
        "gamelog_feed": [
            make_box_score(game_id, 1, game_date)
            for game_id, game_date in game_dates.items()
        ],
        "play_feed": [
            row for game_id in game_dates for row in events(game_id, TASK_ROWS)
        ],
    }
    with scoped_settings(spark, {SHUFFLE_TASK_ROWS: str(TASK_ROWS)}), usage(
        spark
    ) as metrics:
        assert query(spark, write_feeds(tmp_path, tables)).collect()
    assert get_max_task_shuffle_rows(spark, metrics) == TASK_ROWS
    # Expect one shuffle to ingest the events and one to compute possession flags.
    assert (
        sum(stage.shuffleReadRecords() == 12 * TASK_ROWS for stage in metrics.stages)
        == 2
    )


def test_full_build_sorts_large_date_partition_in_small_tasks(
    spark, warehouse, many_games, monkeypatch
):
    monkeypatch.setattr("hooplake.ingest.games._FEWEST_EVENTS_PER_FILE", 1)
    with scoped_settings(spark, {MAX_TASK_ROWS: "250", SHUFFLE_TASK_ROWS: "250"}):
        report_df = runs.build_all(warehouse, Feeds(spark, many_games))
    assert_matches_sql(report_df, load_statement("build_warehouse"), many_games)
    for spec in (RAW_PLAYS, POSSESSION_FLAGS):
        rows_per_file_df = (
            warehouse.read(spec)
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
        )
        row_counts = [count for _, count in rows_per_file_df.collect()]
        assert sum(row_counts) == 12_000
        assert max(row_counts) <= 2000


@pytest.mark.parametrize("dates", [2, 100])
def test_full_build_sorts_once_per_table_and_writes_sorted_files(
    spark, warehouse, tmp_path, dates
):
    game_dates = {
        f"{i:03}": f"2025-{i % dates // 25 + 1:02}-{i % dates % 25 + 1:02}"
        for i in range(200)
    }
    tables = {
        "gamelog_feed": [
            make_box_score(game_id, 1, game_date)
            for game_id, game_date in game_dates.items()
        ],
        "play_feed": [row for game_id in game_dates for row in events(game_id, 12)][
            ::-1
        ],
    }
    with usage(spark) as metrics:
        runs.build_all(
            warehouse,
            Feeds(spark, write_feeds(tmp_path, tables)),
            ["stg_plays", "int_possessions"],
        )
    window_plans = [
        plan.split("== Initial Plan ==")[0]
        for plan in metrics.plans
        if "WriteFiles" in plan and "Window" in plan
    ]
    assert [plan.count(" Sort (") for plan in window_plans] == [1, 1]
    for spec in (RAW_PLAYS, POSSESSION_FLAGS):
        files = Path(urlparse(warehouse.table(spec).location).path).rglob("*.parquet")
        sort_keys_per_file = [
            pq.ParquetFile(file).read(list(spec.sort_by)) for file in files
        ]
        assert sum(map(len, sort_keys_per_file)) == 2400
        assert all(
            keys == keys.sort_by([(name, "ascending") for name in spec.sort_by])
            for keys in sort_keys_per_file
        )
