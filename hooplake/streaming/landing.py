"""Play-by-play ingestion for box score and event streams that can arrive in any order.

An event's partition is unknown until a box score provides the game date, so it is buffered in `held_plays`. If a
later box score gives an earlier date, the game's events move to that partition. A stream-stream join supports
neither case: it would keep every event in state indefinitely and could not retract a row.

The job's state tables are append-only and sorted by game, so each batch looks up only its own games.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.ingest.game_folders import GAME_PARTITION_COLUMNS, GameFolders
from hooplake.ingest.games import (
    filter_accepted_gamelogs,
    earliest_filing,
    group_events_by_file,
    get_target_partitions,
)
from hooplake.operators.joins import KeyLookup, materialize_lookup
from hooplake.operators.versions import deduplicate_by_key
from hooplake.schemas import (
    FEED_EVENT_KEY,
    GAMELOG_FEED,
    LAKE_PARTITION_COLUMNS,
    PLAY_FEED,
    columns,
)
from hooplake.session import materialize, limit_split_size
from hooplake.sources.incremental import lookup_stored_rows
from hooplake.sources.tables import as_read
from hooplake.sources.warehouse import RAW, RAW_PLAYS, Warehouse
from hooplake.streaming.changes import append_changes, change_table
from hooplake.streaming.runner import read_parquet_stream, run_available_batches

# Candidate partitions derived from box scores. The earliest one is used for each game.
GAME_PARTITIONS = change_table(
    RAW,
    "game_filings",
    columns(
        "game_id string, orig_season_id bigint, game_date string, season string, season_type string"
    ),
    ["game_id"],
)
PENDING_PLAYS = change_table(RAW, "held_plays", PLAY_FEED, FEED_EVENT_KEY)
# Games whose pending events were written to the lake. The next compaction removes those events from `held_plays`.
RELEASED_GAMES = change_table(
    RAW, "released_games", columns("gameid string"), ["gameid"]
)


def land_new_plays(warehouse: Warehouse, gamelog_inbox: str, play_inbox: str) -> None:
    """Write new events to the lake or buffer them, and flush pending events whose game date is now known."""
    spark = warehouse.spark
    partition_index = GameFolders(warehouse)
    game_partitions, pending, released = (
        warehouse.table(spec)
        for spec in (GAME_PARTITIONS, PENDING_PLAYS, RELEASED_GAMES)
    )
    box_scores = get_target_partitions(
        filter_accepted_gamelogs(
            read_parquet_stream(spark, gamelog_inbox, GAMELOG_FEED)
        )
    )
    stream_df = box_scores.unionByName(
        read_parquet_stream(spark, play_inbox, PLAY_FEED), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.filter(F.col("gameid").isNotNull()).select(*PLAY_FEED)
        append_changes(
            game_partitions,
            batch_df.select(box_scores.columns).dropna(subset="game_id"),
            batch_id,
            earliest_filing,
        )
        game_keys = KeyLookup(
            batch_df.select(F.coalesce("gameid", "game_id").alias("gameid")), ["gameid"]
        )
        candidates_df = game_keys.pick(
            game_partitions.read().withColumn("gameid", F.col("game_id"))
        ).select(box_scores.columns)
        targets_df = materialize_lookup(
            earliest_filing(candidates_df)
            .withColumnRenamed("game_id", "gameid")
            .select(GAME_PARTITION_COLUMNS)
        )
        partition_index.move(targets_df, partition_index.stored(game_keys))

        # Write events to the lake before marking them as released, so a failure in between loses no data.
        pending_df = game_keys.pick(pending.read()).join(
            game_keys.pick(released.read()), "gameid", "left_anti"
        )
        ready_df = pending_df.join(targets_df, "gameid", "left_semi").select(*PLAY_FEED)
        combined_df = events_df.union(ready_df)
        game_counts_df = materialize(
            combined_df.groupBy("gameid")
            .agg(F.count("*").alias("events"))
            .join(targets_df, "gameid")
        )
        partition_index.note(game_counts_df)
        partition_index.lake.append(
            group_events_by_file(
                combined_df,
                game_counts_df,
                lookup_stored_rows(partition_index.lake, game_counts_df, game_keys),
            ),
            as_read,
        )
        append_changes(
            released, ready_df.select("gameid"), batch_id, DataFrame.distinct
        )
        append_changes(
            pending,
            events_df.join(targets_df, "gameid", "left_anti"),
            batch_id,
            compact_pending_events,
        )

    def compact_pending_events(events_df: DataFrame) -> DataFrame:
        released_df = KeyLookup(events_df, ["gameid"]).pick(released.read())
        return deduplicate_by_key(
            events_df.join(released_df, "gameid", "left_anti"), FEED_EVENT_KEY
        )

    with limit_split_size(spark):
        run_available_batches(warehouse, "land_arrivals", stream_df, process_batch)


def landing_status(warehouse: Warehouse) -> DataFrame:
    """Return each game's status ('landed' or 'held'), partition (if any) and event count."""
    landed_df = warehouse.read(RAW_PLAYS).select(
        "gameid", F.lit("landed").alias("status"), *LAKE_PARTITION_COLUMNS
    )
    pending_df = warehouse.read(PENDING_PLAYS).join(
        warehouse.read(RELEASED_GAMES), "gameid", "left_anti"
    )
    held_df = (
        pending_df.select(*FEED_EVENT_KEY)
        .distinct()
        .select("gameid", F.lit("held").alias("status"))
    )
    by_game = landed_df.unionByName(held_df, allowMissingColumns=True).groupBy(
        *landed_df.columns
    )
    return by_game.agg(F.count("*").alias("events"))
