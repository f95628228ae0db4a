"""Reconcile an existing play-by-play lake with the game index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.ingest.game_folders import (
    GAME_PARTITION_COLUMNS,
    GameFolders,
    get_earliest_partitions,
)
from hooplake.ingest.games import index_games
from hooplake.ingest.plays import upsert_games
from hooplake.schemas import LAKE_PARTITION_COLUMNS
from hooplake.session import materialize
from hooplake.sources.warehouse import Warehouse


def repair_lake(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame
) -> DataFrame:
    """Move misplaced games to the partition derived from their box scores, and load missing games from the feed.

    The feed never overwrites an existing game, and unaffected partitions are not rewritten. Returns each game in
    the lake or the index with its final partition, `events` count, `moved_from` partition and `outcome`:
    'kept', 'moved', 'unknown' (not in the index), 'landed' or 'missing' (in neither the lake nor the feed).
    """
    partition_index = GameFolders(warehouse)
    game_index = materialize(
        index_games(gamelogs)
        .withColumnRenamed("game_id", "gameid")
        .select(GAME_PARTITION_COLUMNS)
    )
    existing = materialize(
        partition_index.lake.read().select(GAME_PARTITION_COLUMNS).distinct()
    )
    partition_index.move(game_index, existing)
    upsert_games(
        warehouse,
        plays,
        game_index.join(existing, "gameid", "left_anti").withColumnRenamed(
            "gameid", "game_id"
        ),
    )

    def nest_partition_columns(
        df: DataFrame, alias: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            "gameid", F.struct(*LAKE_PARTITION_COLUMNS).alias(alias), *extra_cols
        )

    games = (
        nest_partition_columns(
            partition_index.lake.read().groupBy(GAME_PARTITION_COLUMNS).count(),
            "now",
            "count",
        )
        .join(nest_partition_columns(game_index, "indexed"), "gameid", "full")
        .join(
            nest_partition_columns(get_earliest_partitions(existing), "before"),
            "gameid",
            "left",
        )
    )
    current = F.col("now")
    expected = F.col("indexed")
    previous = F.col("before")
    outcome = (
        F.when(expected.isNull(), "unknown")
        .when(current.isNull(), "missing")
        .when(previous.isNull(), "landed")
        .when(previous == expected, "kept")
        .otherwise("moved")
    )
    return games.select(
        F.col("gameid").alias("game_id"),
        outcome.alias("outcome"),
        *(
            F.coalesce(current, expected)[name].alias(name)
            for name in LAKE_PARTITION_COLUMNS
        ),
        F.zeroifnull("count").alias("events"),
        F.when(
            previous != expected,
            F.concat_ws("/", *(previous[name] for name in LAKE_PARTITION_COLUMNS)),
        ).alias("moved_from"),
    )
