"""Object key parsing and partition discovery for a play-by-play lake with one file per game."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.measures import indicator
from hooplake.functions.seasons import POST_SEASON, REGULAR_SEASON, real_date, season_of
from hooplake.schemas import LAKE_PARTITION_COLUMNS, columns
from hooplake.sources.incremental import upsert
from hooplake.sources.tables import TableSpec
from hooplake.sources.warehouse import RAW, Warehouse

PLAY_PARTITIONS = TableSpec(
    RAW,
    "play_partitions",
    columns(
        """season string, season_type string, game_date string, folder string, files bigint,
        total_bytes bigint, last_modified timestamp_ntz"""
    ),
    partition_by=("season_type",),
)

_KEY_PARTS = (*LAKE_PARTITION_COLUMNS, "game_id")
_GAME_KEY_PATTERN = (
    rf"\Aplays/[^/]+/(?:{REGULAR_SEASON}|{POST_SEASON})/[^/]+/[0-9]+\.parquet\z"
)


def folder_key() -> Column:
    """Build the prefix `plays/SEASON/TYPE/DATE/` from a row's partition columns."""
    return F.concat(
        F.lit("plays/"), F.concat_ws("/", *LAKE_PARTITION_COLUMNS), F.lit("/")
    )


def game_key() -> Column:
    """Build the expected object key for an indexed game."""
    return F.concat(folder_key(), "game_id", F.lit(".parquet"))


def parse_object_key(key: Column) -> dict[str, Column]:
    """Extract the season, season type, date and game id from a well-formed object key."""
    segments = F.split(F.regexp_replace(key, r"\.parquet\z", ""), "/")
    return {
        name: F.get(segments, index) for index, name in enumerate(_KEY_PARTS, start=1)
    }


def is_game_key(key: Column) -> Column:
    """Check whether a key exactly matches `plays/SEASON/TYPE/DATE/GAME.parquet` with a valid date."""
    return (
        key.rlike(_GAME_KEY_PATTERN)
        & real_date(parse_object_key(key)["game_date"]).isNotNull()
    )


def is_data_file() -> Column:
    """Check whether a listed object is a non-empty game file."""
    return (F.col("size_bytes") > 0) & is_game_key(F.col("object_key"))


def filter_data_files(listing_df: DataFrame) -> DataFrame:
    """Return the data files with their parsed key components, excluding temporary, checksum and empty objects."""
    return listing_df.filter(is_data_file()).withColumns(
        parse_object_key(F.col("object_key"))
    )


def summarize_partitions(listing_df: DataFrame) -> DataFrame:
    """Return the file count, total size and latest modification time of each partition with data files."""
    by_partition = filter_data_files(listing_df).groupBy(*LAKE_PARTITION_COLUMNS)
    return by_partition.agg(
        folder_key().alias("folder"),
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def upsert_partition_list(warehouse: Warehouse, listing_df: DataFrame) -> DataFrame:
    """Upsert the listing's partition summaries into `play_partitions` and return the updated table."""
    table = warehouse.table(PLAY_PARTITIONS)
    upsert(table, summarize_partitions(listing_df), LAKE_PARTITION_COLUMNS)
    return table.read()


def get_last_landed_dates(listing_df: DataFrame, today: date) -> DataFrame:
    """Return each season's last landed date and next date to load. The current season is included even if empty."""
    current_season = season_of(today)
    landed_df = filter_data_files(listing_df).select(
        "season", F.col("game_date").try_cast("date").alias("day")
    )
    placeholder_df = listing_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(current_season).alias("season")
    )
    by_season = landed_df.unionByName(placeholder_df, allowMissingColumns=True).groupBy(
        "season"
    )
    return by_season.agg(
        F.max("day").alias("last_date"),
        F.date_add(F.max("day"), 1).alias("next_date"),
        indicator(F.col("season") == current_season).alias("is_current"),
    )
