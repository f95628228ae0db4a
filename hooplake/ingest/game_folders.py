"""Game-to-partition index that lets jobs locate a game's events without a full table scan.

A game's box scores may disagree on its date, so different runs can target different partitions. Every job indexes
a game's partition *before* writing events to it. The index may therefore list partitions that a game was never
written to or has been moved from, but it never misses one. Entries are narrow rows, typically one per game,
sorted by game ID.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import KeyLookup, materialize_lookup
from hooplake.operators.versions import deduplicate_by_key
from hooplake.schemas import FEED_EVENT_KEY, LAKE_PARTITION_COLUMNS
from hooplake.session import materialize
from hooplake.sources.tables import Partition, TableSpec, as_read
from hooplake.sources.warehouse import RAW, RAW_PLAYS, Warehouse

GAME_PARTITION_COLUMNS = ["gameid", *LAKE_PARTITION_COLUMNS]
GAME_PARTITIONS_TABLE = TableSpec(
    RAW,
    "game_folders",
    dict.fromkeys(GAME_PARTITION_COLUMNS, "string"),
    sort_by=("gameid",),
)


def get_earliest_partitions(game_partitions: DataFrame) -> DataFrame:
    """Return the partition with the earliest date for each game."""
    earliest = F.min(F.struct("game_date", "season_type", "season")).alias("earliest")
    return (
        game_partitions.groupBy("gameid")
        .agg(earliest)
        .select("gameid", "earliest.*")
        .select(GAME_PARTITION_COLUMNS)
    )


class GameFolders:
    """A warehouse's game-to-partition index. Unindexed lake partitions are scanned on initialization."""

    def __init__(self, warehouse: Warehouse):
        self.lake = warehouse.table(RAW_PLAYS)
        self._notes = warehouse.table(GAME_PARTITIONS_TABLE)
        if (existing := self.lake.partitions()) and (
            unindexed := existing - self.lake.partitions_of(self._notes.read())
        ):
            self.discover(unindexed)

    def discover(self, partitions: Collection[Partition] | None = None) -> None:
        """Index externally written games by scanning the game ID column of the given partitions (default: all)."""
        self.note(
            self.lake.read(partitions)
            .select(GAME_PARTITION_COLUMNS)
            .distinct()
            .subtract(self._notes.read())
        )

    def compact(self) -> None:
        """Compact the small index files appended by each run and deduplicate the entries."""
        self._notes.rewrite(self._notes.read().distinct(), ())

    def note(self, game_partitions: DataFrame) -> None:
        """Index the partitions that games are about to be written to. Duplicate entries are harmless."""
        self._notes.append(game_partitions.select(GAME_PARTITION_COLUMNS))

    def noted(self, games: KeyLookup) -> DataFrame:
        """Return every partition that may contain these games, in the lake or in downstream tables."""
        return games.pick(self._notes.read()).distinct()

    def stored(self, games: KeyLookup) -> DataFrame:
        """Return the lake partitions that currently contain events for these games."""
        candidate_partitions = self.lake.partitions_of(self.noted(games))
        return materialize(
            games.pick(self.lake.read(candidate_partitions))
            .select(GAME_PARTITION_COLUMNS)
            .distinct()
        )

    def refiled(self) -> DataFrame:
        """Return `gameid`, `first_date` and `last_date` for the few games indexed under multiple partitions."""
        partition = F.struct("game_date", "season_type", "season")
        games = (
            self._notes.read()
            .groupBy("gameid")
            .agg(F.min(partition).alias("first"), F.max(partition).alias("last"))
        )
        return games.filter(games["first"] != games["last"]).select(
            "gameid",
            F.col("first.game_date").alias("first_date"),
            F.col("last.game_date").alias("last_date"),
        )

    def clean_cut(self, since: date) -> date:
        """Return the latest cutoff date on or before `since` that no game was moved across.

        Rebuilding from this date leaves no stale copy of a game in an earlier partition.
        """
        # Safe to collect: the number of distinct date pairs is bounded by the date range, not the data volume.
        date_ranges = (
            self.refiled().select("last_date", "first_date").distinct().collect()
        )
        for last_date, first_date in sorted(date_ranges, reverse=True):
            if first_date < since.isoformat() <= last_date:
                since = date.fromisoformat(first_date)
        return since

    def move(self, targets: DataFrame, current: DataFrame) -> None:
        """Move misplaced games from their `current` partitions to `targets`. Other partitions are untouched."""
        misplaced = materialize(
            current.join(targets, "gameid", "left_semi").join(
                targets, GAME_PARTITION_COLUMNS, "left_anti"
            )
        )
        source_partitions = self.lake.partitions_of(misplaced)
        if not source_partitions:
            return
        games_to_move = materialize_lookup(
            targets.select(GAME_PARTITION_COLUMNS).join(
                misplaced, "gameid", "left_semi"
            )
        )
        self.note(games_to_move)
        partitions = source_partitions | self.lake.partitions_of(games_to_move)
        events = self.lake.read(partitions)
        moved = deduplicate_by_key(
            events.drop(*LAKE_PARTITION_COLUMNS).join(games_to_move, "gameid"),
            FEED_EVENT_KEY,
        )
        unchanged = events.join(games_to_move, "gameid", "left_anti")
        self.lake.rewrite(
            unchanged.unionByName(moved.hint("rebalance", *LAKE_PARTITION_COLUMNS)),
            partitions,
            as_read,
        )
