"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
from datetime import date

import pytest

from hooplake import Feeds, Warehouse
from hooplake.analytics import players, possessions
from hooplake.ingest.game_folders import GameFolders
from hooplake.ingest.games import (
    filter_accepted_gamelogs,
    get_partitioned_events,
    index_games,
)
from hooplake.ingest.steps import scan_plays_by_game
from hooplake.operators.joins import KeyLookup, build_key_lookup
from hooplake.plans import builds, staging
from hooplake.plans.possessions import possession_flags
from hooplake.plans.runs import land_feeds
from hooplake.session import scoped_settings
from hooplake.sources.warehouse import RAW_PLAYS, STAGED_PLAYS


@pytest.fixture(scope="module")
def feeds(spark, small_feeds):
    return Feeds(spark, small_feeds)


@pytest.fixture(scope="module")
def built(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    land_feeds(warehouse, feeds)
    builds.build_staged_plays(warehouse)
    return warehouse


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        capsys.readouterr()
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with scoped_settings(spark, settings):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_possession_flags_use_one_shuffle_and_no_python_udfs(built, plan_of):
    plan = plan_of(
        possession_flags(staging.sequence_by_file_and_game(built.read(STAGED_PLAYS)))
    )
    assert get_shuffle_keys(plan) == ["game_date"]
    assert "Python" not in plan and "SortMergeJoin" not in plan


def test_events_are_shuffled_once_from_feed_to_possessions(feeds, plan_of):
    plan = plan_of(
        possessions.build_possessions(
            staging.stage_play_feed(feeds.gamelogs, feeds.plays)
        )
    )
    # One shuffle of the events and one of the box scores.
    assert get_shuffle_keys(plan) == ["game_id", "game_id"]
    assert "xlegacy" not in plan


def test_daily_load_pushes_down_date_and_game_filters(feeds, plan_of):
    day = date(2025, 12, 25)
    assert "GreaterThanOrEqual(game_date,2025-12-25)" in plan_of(
        filter_accepted_gamelogs(feeds.gamelogs, first=day)
    )
    assert "In(gameid" in plan_of(
        get_partitioned_events(
            feeds.plays, index_games(feeds.gamelogs, first=day, last=day)
        )
    )


def test_larger_load_filters_with_broadcast_semi_join_before_shuffle(
    spark, medium_feeds, plan_of
):
    feeds = Feeds(spark, medium_feeds)
    plan = plan_of(get_partitioned_events(feeds.plays, index_games(feeds.gamelogs)))
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi", plan, re.DOTALL
    )


def test_load_shuffles_events_once(feeds, plan_of):
    plan = plan_of(get_partitioned_events(feeds.plays, index_games(feeds.gamelogs)))
    assert get_shuffle_keys(plan) == ["game_date"]


def test_staging_codegen_stays_under_jit_method_size_limit(spark, feeds, capsys):
    staged_df = staging.stage_plays(
        get_partitioned_events(feeds.plays, index_games(feeds.gamelogs))
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        staged_df.sortWithinPartitions(
            *STAGED_PLAYS.partition_by, *STAGED_PLAYS.sort_by
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_game_id_filter_is_pushed_down_to_scan(spark, small_feeds, plan_of):
    assert "In(gameid, [01,02])" in plan_of(
        scan_plays_by_game(spark, small_feeds, ["01", "02"])
    )


def test_staged_key_lookup_pushes_down_date_and_game_filters(built, plan_of):
    raw_table = built.table(RAW_PLAYS)
    latest_partition = max(
        raw_table.partitions(), key=lambda partition: partition.game_date
    )
    staged_df = builds.read_staged_events(
        built.table(STAGED_PLAYS),
        GameFolders(built),
        KeyLookup(raw_table.read([latest_partition]), ["gameid"]),
    )
    pushed_filters = plan_of(staged_df).partition("PushedFilters")[2]
    assert (
        f"EqualTo(game_date,{latest_partition.game_date})" in pushed_filters
        and re.search(r"(In|EqualTo)\(game_id", pushed_filters)
    )
    assert staged_df.count() == raw_table.read([latest_partition]).count()


def test_incremental_reads_prune_partitions(built, plan_of):
    raw_table = built.table(RAW_PLAYS)
    for df in (
        builds.filter_from_date(raw_table.read(), date(2025, 12, 25)),
        raw_table.read([max(raw_table.partitions())]),
    ):
        path_count = int(
            re.search(r"InMemoryFileIndex\((\d+) paths\)", plan_of(df)).group(1)
        )
        assert 0 < path_count < len(raw_table.partitions())


def test_staging_plays_does_not_shuffle(built, plan_of):
    assert "Exchange" not in plan_of(staging.stage_plays(built.read(RAW_PLAYS)))


def test_deduplication_and_ranking_apply_window_group_limit_before_shuffle(
    feeds, built, plan_of
):
    box_scores_df = players.build_player_box_scores(
        staging.with_points(built.read(STAGED_PLAYS))
    )
    for df in (
        staging.stage_gamelog_feed(feeds.gamelogs),
        players.rank_stat_leaders(box_scores_df),
    ):
        assert re.search(
            r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan_of(df)
        )


def test_lookup_over_limit_is_not_broadcast(feeds, plan_of, tight_limits):
    assert "Broadcast" not in plan_of(
        feeds.gamelogs.join(build_key_lookup(feeds.gamelogs, ["game_id"]), "game_id")
    )


def test_aqe_splits_skewed_partition_in_join_with_large_lookup(
    spark, plan_of, tight_limits
):
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha2(string(id), 256)"
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with scoped_settings(spark, skew_settings):
        joined_df = skewed_df.join(
            build_key_lookup(skewed_df, ["key"]), "key", "left_semi"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
