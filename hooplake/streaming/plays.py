"""Streaming play-by-play jobs that maintain staged plays, possession counts and the scoreboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.events import HOME, VISITOR, is_clutch_time, running_score
from hooplake.ingest.game_folders import GameFolders
from hooplake.ingest.games import index_games
from hooplake.operators.joins import KeyLookup, broadcast_if_small
from hooplake.operators.sequences import Sequences
from hooplake.operators.versions import deduplicate_by_key, keep_latest_row
from hooplake.plans.builds import read_staged_events
from hooplake.plans.possessions import CONTEXT_INPUTS, with_possession_ends
from hooplake.plans.staging import with_staged_play_columns
from hooplake.schemas import (
    EVENT_KEY,
    EVENT_ORDER,
    FEED_EVENT_ORDER,
    PLAY_FEED,
    columns,
)
from hooplake.session import materialize
from hooplake.sources.incremental import append_new_rows, lookup_stored_rows
from hooplake.sources.tables import TableSpec
from hooplake.sources.warehouse import GOLD, SILVER, STAGED_PLAYS, Warehouse
from hooplake.streaming.changes import append_changes, change_table
from hooplake.streaming.runner import read_parquet_stream, run_available_batches

_CLOCK_COLUMNS = ("quarter", "minutes_left")

# All ingested events, with the columns required by the possession rules.
LIVE_EVENTS = TableSpec(
    SILVER,
    "live_events",
    {
        name: STAGED_PLAYS.columns[name]
        for name in (*EVENT_KEY, *CONTEXT_INPUTS, *_CLOCK_COLUMNS, "game_date")
    }
    | columns("month string"),
    partition_by=("month",),
    cluster_by=("game_date",),
    sort_by=("game_date", *EVENT_KEY),
)
# For each game, the row with the highest event count is the latest version.
POSSESSION_COUNTS = change_table(
    GOLD,
    "possession_counts",
    columns(
        """game_id string, events bigint, possessions bigint, home_possessions bigint, away_possessions bigint,
        clutch_possessions bigint"""
    ),
    ["game_id"],
)
# The `scored_*` columns identify the event that the score comes from.
SCOREBOARD = change_table(
    GOLD,
    "scoreboard",
    columns(
        """gameid string, actionnumber bigint, period bigint, clock string, home_score bigint, away_score bigint,
        actionid bigint, scored_actionnumber bigint, scored_actionid bigint"""
    ),
    ["gameid"],
)


def update_staged_plays(
    warehouse: Warehouse, inbox: str, gamelogs: DataFrame
) -> DataFrame:
    """Stage the play-by-play files that arrived since the last run, regardless of game date."""
    staged_table = warehouse.table(STAGED_PLAYS)
    partition_index = GameFolders(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        game_keys = KeyLookup(batch_df, ["gameid"])
        index_df = _build_batch_index(game_keys, gamelogs)
        partition_index.note(index_df.withColumnRenamed("game_id", "gameid"))
        append_new_rows(
            staged_table,
            _stage_batch(batch_df, index_df, game_keys),
            EVENT_KEY,
            read_staged_events(staged_table, partition_index, game_keys),
        )

    run_available_batches(
        warehouse,
        STAGED_PLAYS.name,
        read_parquet_stream(warehouse.spark, inbox, PLAY_FEED),
        process_batch,
    )
    return staged_table.read()


def count_possessions(game_sequences: Sequences, *group_columns: str) -> DataFrame:
    """Count events and total, home, away and clutch-time possessions per game."""
    is_end = F.col("is_possession_end") == 1
    side = F.col("location")
    flagged_df = with_possession_ends(
        game_sequences, *_CLOCK_COLUMNS, *group_columns
    ).rows()
    return flagged_df.groupBy("game_id", *group_columns).agg(
        F.count("*").alias("events"),
        F.count_if(is_end).alias("possessions"),
        F.count_if(is_end & (side == HOME)).alias("home_possessions"),
        F.count_if(is_end & (side == VISITOR)).alias("away_possessions"),
        F.count_if(
            is_end & is_clutch_time(F.col("quarter"), F.col("minutes_left"))
        ).alias("clutch_possessions"),
    )


def update_possession_counts(
    warehouse: Warehouse, inbox: str, gamelogs: DataFrame
) -> DataFrame:
    """Recompute counts for games with new events, since a late event can change the flags of adjacent events."""
    events_table = warehouse.table(LIVE_EVENTS)
    counts_table = warehouse.table(POSSESSION_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        game_keys = KeyLookup(batch_df, ["gameid"]).named("game_id")
        month = F.substring("game_date", 1, 7)
        index_df = _build_batch_index(game_keys, gamelogs).withColumn("month", month)
        append_new_rows(
            events_table,
            _stage_batch(batch_df, index_df, game_keys),
            EVENT_KEY,
            lookup_stored_rows(events_table, index_df, game_keys),
        )
        game_sequences = Sequences.of(
            lookup_stored_rows(events_table, index_df, game_keys),
            ["game_id"],
            EVENT_ORDER,
        )
        append_changes(
            counts_table,
            count_possessions(game_sequences),
            batch_id,
            _get_latest_counts,
        )

    run_available_batches(
        warehouse,
        POSSESSION_COUNTS.name,
        read_parquet_stream(warehouse.spark, inbox, PLAY_FEED),
        process_batch,
    )
    return _get_latest_counts(counts_table.read().drop("level"))


def update_scoreboard(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Append each game's latest clock and score from new events, and return the result of `get_scoreboard`."""
    scoreboard_table = warehouse.table(SCOREBOARD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_changes(
            scoreboard_table,
            _to_scoreboard_updates(batch_df),
            batch_id,
            _merge_scoreboard_updates,
        )

    run_available_batches(
        warehouse,
        SCOREBOARD.name,
        read_parquet_stream(warehouse.spark, inbox, PLAY_FEED),
        process_batch,
    )
    return get_scoreboard(warehouse)


def get_scoreboard(warehouse: Warehouse) -> DataFrame:
    """Return each game's latest clock and score by action number, regardless of arrival order."""
    latest_df = _merge_scoreboard_updates(warehouse.read(SCOREBOARD))
    return latest_df.select(
        "gameid", "actionnumber", "period", "clock", "home_score", "away_score"
    )


def _build_batch_index(game_keys: KeyLookup, gamelogs: DataFrame) -> DataFrame:
    """Map the batch's games to their partitions, indexing only the box scores for those games."""
    return materialize(
        index_games(game_keys.named("game_id").pick(gamelogs)).drop("orig_season_id")
    )


def _stage_batch(
    batch_df: DataFrame, index_df: DataFrame, game_keys: KeyLookup
) -> DataFrame:
    """Stage and deduplicate a batch. The output is partitioned by event key, as the existing-row check requires."""
    lookup_df = broadcast_if_small(
        index_df.withColumnRenamed("season", "season_id"), game_keys.count
    )
    return deduplicate_by_key(
        with_staged_play_columns(batch_df).join(lookup_df, "game_id"), EVENT_KEY
    )


def _get_latest_counts(counts_df: DataFrame) -> DataFrame:
    return keep_latest_row(counts_df, ["game_id"], "events")


def _to_scoreboard_updates(plays_df: DataFrame) -> DataFrame:
    """Convert each event to a standalone scoreboard update."""
    score = running_score(F.col("scorehome"), F.col("scoreaway"))
    return plays_df.select(
        "gameid",
        *FEED_EVENT_ORDER,
        "period",
        "clock",
        F.zeroifnull(score.home).alias("home_score"),
        F.zeroifnull(score.away).alias("away_score"),
        *(
            F.when(score.isNotNull(), F.col(name)).alias(f"scored_{name}")
            for name in FEED_EVENT_ORDER
        ),
    )


def _merge_scoreboard_updates(updates_df: DataFrame) -> DataFrame:
    """Merge updates per game. Both aggregates use max, so duplicates and arrival order do not affect the result."""
    latest_df = updates_df.groupBy("gameid").agg(
        F.max(F.struct(*FEED_EVENT_ORDER, "period", "clock")).alias("event"),
        F.max(
            F.struct(
                "scored_actionnumber", "scored_actionid", "home_score", "away_score"
            )
        ).alias("score"),
    )
    return latest_df.select("gameid", "event.*", "score.*")
