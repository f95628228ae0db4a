"""Select the games to load and assign each to a lake partition."""

import json
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.seasons import (
    DAILY_GAME_TYPES,
    is_in_date_range,
    extract_game_type,
    real_date,
    season_label,
    season_type,
)
from hooplake.ingest.transit import serialize_events, deserialize_events
from hooplake.operators.joins import KeyLookup, broadcast_if_small
from hooplake.operators.sequences import Sequences, GroupStats
from hooplake.schemas import (
    FEED_EVENT_KEY,
    FEED_EVENT_ORDER,
    LAKE_PARTITION_COLUMNS,
    PLAY_FEED,
)
from hooplake.session import materialize, max_task_rows, shuffle_task_rows
from hooplake.sources.tables import Layout, as_read, in_order
from hooplake.sources.warehouse import EVENTS_PER_FILE

_FEWEST_EVENTS_PER_FILE = 100_000


class FilePlan(NamedTuple):
    """Output file plan: the number of `files` per `game_date`, event count statistics and the write task count.

    Each date's files are written by consecutive tasks starting at `first_task`. A file's id is its task's index.
    """

    dates: DataFrame
    size: GroupStats
    tasks: int

    @staticmethod
    def file_of(game_id_col: str) -> Column:
        """Return a game's `file` id. The rows must already be joined with `dates`."""
        return (
            (F.col("first_task") + F.pmod(F.xxhash64(game_id_col), "files"))
            .cast("int")
            .alias("file")
        )

    def games_by_file(
        self, events: DataFrame, game_id_col: str, order_by: Sequence[str]
    ) -> Sequences:
        """Partition events by `file` id, in game order. Hash partitioning would give some tasks several files to sort."""

        def repartition_by_file(df: DataFrame) -> DataFrame:
            return df.repartitionById(self.tasks, "file")

        games = Sequences.of(
            events,
            [game_id_col],
            order_by,
            together=["game_date", "file"],
            size=self.size,
            deal=repartition_by_file,
        )
        # Windows sort by their keys, so putting the game id first leaves events in the output files' sort order.
        return replace(games, keys=(game_id_col, "game_date", "file"))


class PartitionedGames(NamedTuple):
    """The lake partition of each game that has events, and those events grouped by output file.

    `folders` also holds each game's raw `events` count. `layout` is the write layout to use for the events.
    """

    folders: DataFrame
    events: DataFrame
    layout: Layout


def layout_after_windows(games: Sequences) -> Layout:
    """Choose the write layout for `games_by_file` after a window, which has sorted all but the oversized games."""
    return in_order if games.long is None else as_read


def filter_accepted_gamelogs(
    gamelogs: DataFrame,
    game_types: Sequence[str] = DAILY_GAME_TYPES,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter box scores to the given game types and valid dates in the range, adding `season` and `season_type`.

    Each row is routed by its own season code, so a date with games of both season types spans two partitions.
    """
    season_id = F.col("season_id")
    game_date = F.col("game_date")
    in_range = gamelogs.filter(is_in_date_range(game_date, first, last))
    accepted = in_range.filter(
        extract_game_type(season_id).isin(*game_types)
        & real_date(game_date).isNotNull()
    )
    return accepted.withColumns(
        {
            "season": season_label(game_date.try_cast("date")),
            "season_type": season_type(season_id),
        }
    )


def get_target_partitions(accepted: DataFrame) -> DataFrame:
    """Return the target partition of each accepted box score row. Rows for the same game may conflict."""
    orig_season_id = F.col("season_id").alias("orig_season_id")
    return accepted.select(
        "game_id", orig_season_id, "game_date", "season", "season_type"
    )


def earliest_filing(candidates: DataFrame) -> DataFrame:
    """Select one partition per game by earliest date, breaking ties by the lowest season code."""
    earliest = F.min(
        F.struct("game_date", "orig_season_id", "season", "season_type")
    ).alias("earliest")
    earliest_per_game = candidates.groupBy("game_id").agg(earliest)
    return earliest_per_game.select("game_id", "earliest.*").select(*candidates.columns)


def index_games(
    gamelogs: DataFrame,
    game_types: Sequence[str] = DAILY_GAME_TYPES,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return one row per accepted game with its season code, date, season and season type."""
    return earliest_filing(
        get_target_partitions(
            filter_accepted_gamelogs(gamelogs, game_types, first, last)
        )
    )


def group_feed_by_game(
    plays: DataFrame, superset: DataFrame | None = None
) -> Sequences:
    """Group raw events by game and deduplicate them. `superset` is the feed that `plays` was filtered from."""
    return Sequences.of(
        plays, ["gameid"], FEED_EVENT_ORDER, superset=superset
    ).distinct()


def plan_files(event_counts: DataFrame) -> FilePlan:
    """Plan the output files from each game's `game_date` and `events` count.

    The target file size is reduced when a large date would otherwise leave most of the cluster idle or exceed
    what one task can sort in memory. Large dates get one task per file; small dates share tasks.
    """
    spark = event_counts.sparkSession
    aggregations = (
        F.sum("events").alias("events"),
        F.count("*").alias("games"),
        F.max("events").alias("longest"),
    )
    # Safe to collect: there is only one row per date.
    date_stats = event_counts.groupBy("game_date").agg(*aggregations).collect()
    max_game_events = max((day.longest for day in date_stats), default=0)
    stats = GroupStats(
        sum(day.events for day in date_stats),
        max_game_events,
        sum(day.games for day in date_stats),
    )
    rows_per_core = math.ceil(stats.rows / spark.sparkContext.defaultParallelism)
    rows_per_file = max(
        min(rows_per_core, max_task_rows(spark), EVENTS_PER_FILE),
        _FEWEST_EVENTS_PER_FILE,
    )

    # Pack dates into tasks, largest first. A date that fills a task reserves one whole task per file.
    task_capacity = min(shuffle_task_rows(spark), rows_per_file)
    assignments, allocated_rows = [], 0
    for day in sorted(date_stats, key=lambda day: (-day.events, day.game_date or "")):
        num_files = math.ceil(day.events / rows_per_file)
        assignments.append(
            {
                "game_date": day.game_date,
                "files": num_files,
                "first_task": allocated_rows // task_capacity,
            }
        )
        allocated_rows += (
            day.events if day.events < task_capacity else num_files * task_capacity
        )
    # Use a JSON literal, since `createDataFrame` would start Python workers for these few rows.
    assignments_array = F.from_json(
        F.lit(json.dumps(assignments)),
        "array<struct<game_date string, files bigint, first_task bigint>>",
    )
    dates = spark.range(1, numPartitions=1).select(F.inline(assignments_array))
    return FilePlan(
        broadcast_if_small(dates, len(assignments)),
        stats,
        math.ceil(allocated_rows / task_capacity),
    )


def partition_games(plays: DataFrame, games: DataFrame) -> PartitionedGames:
    """Deduplicate the events of the indexed `games` and assign each to its game's lake partition.

    Events are counted using only the game id column. Partition and file are assigned before the events' single
    shuffle, which both co-locates duplicates and distributes the rows for writing. Only the counts are joined to
    all of `games`, which may be too large to broadcast even when few games have events.
    """
    requested = materialize(
        games.select(F.col("game_id").alias("gameid"), *LAKE_PARTITION_COLUMNS)
    )
    events = KeyLookup(requested, ["gameid"], ready=True).prune(
        plays.select(*PLAY_FEED)
    )
    event_counts = materialize(
        events.groupBy("gameid")
        .agg(F.count("*").alias("events"))
        .join(requested, "gameid")
    )
    by_file = _deduplicate_by_file(events, event_counts)
    return PartitionedGames(event_counts, by_file.rows(), layout_after_windows(by_file))


def group_events_by_file(
    events: DataFrame, event_counts: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and group events by file for the games in `event_counts` (partition and `events` count per game).

    Events whose key is in `existing` are dropped. The existing keys go through the same shuffle and take priority
    during deduplication, since an anti join would shuffle all events a second time.
    """
    return _deduplicate_by_file(events, event_counts, existing).rows()


def _deduplicate_by_file(
    events: DataFrame, event_counts: DataFrame, existing: DataFrame | None = None
) -> Sequences:
    events = events.withColumn("is_new", F.lit(True))
    if existing is not None:
        existing_keys = existing.select(
            *FEED_EVENT_KEY, F.lit(False).alias("is_new")
        ).dropna()
        events = events.unionByName(existing_keys, allowMissingColumns=True)
        joined_counts = event_counts.join(
            existing_keys.groupBy("gameid").count(), "gameid", "left"
        )
        event_counts = materialize(
            joined_counts.withColumn("events", F.col("events") + F.zeroifnull("count"))
        )
    plan = plan_files(event_counts)
    assignments = event_counts.join(plan.dates, "game_date").select(
        "gameid", *LAKE_PARTITION_COLUMNS, plan.file_of("gameid")
    )
    serialized = serialize_events(
        events.join(broadcast_if_small(assignments, plan.size.groups), "gameid"),
        "file",
        "is_new",
    )
    by_file = plan.games_by_file(serialized, "gameid", FEED_EVENT_ORDER)
    return by_file.distinct("is_new").transform(
        lambda df: deserialize_events(df.filter("is_new"))
    )


def get_partitioned_events(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return only the events from `partition_games`."""
    return partition_games(plays, games).events
