"""Read play-by-play files by path, for lakes that aren't registered in a catalog."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.seasons import POST_SEASON, REGULAR_SEASON, real_date
from hooplake.operators.joins import materialize_lookup
from hooplake.operators.versions import top_n_per_key
from hooplake.schemas import LAKE_PARTITION_COLUMNS, PLAY_FEED, ddl
from hooplake.session import materialize
from hooplake.sources.folders import Folder, file_path
from hooplake.sources.listing import filter_data_files

# Matches SEASON/TYPE/DATE/FILE at the end of a path, with or without Hive-style `column=` prefixes.
_PARTITION_PATH_PATTERN = rf"/(?:season=)?([^/]+)/(?:season_type=)?({REGULAR_SEASON}|{POST_SEASON})/(?:game_date=)?([^/]+)/[^/]+\z"


def read_game_files(spark: SparkSession, root: str) -> DataFrame:
    """Read events from the Parquet files under `root`, deriving season, season type and date from their paths.

    Files at an unexpected depth or under an invalid date are skipped.
    """
    partition_columns = {
        name: F.regexp_extract(file_path(), _PARTITION_PATH_PATTERN, level)
        for level, name in enumerate(LAKE_PARTITION_COLUMNS, 1)
    }
    return (
        _read_events(spark, root)
        .withColumns(partition_columns)
        .filter(real_date(F.col("game_date")).isNotNull())
    )


def read_latest_game_files(
    spark: SparkSession, root: str, listing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the events and partition values of each game's latest `root/plays/SEASON/TYPE/DATE/GAME.parquet` file.

    Games are identified by `gameid`, not by file name. Ties on modification time go to the first object key.
    File sizes and modification times come from `listing_df`, and unlisted files are ignored. Without a listing,
    they come from the file metadata.
    """
    lake = Folder(spark, root)
    root_depth = len(
        urlsplit(lake.hadoop_path.toUri().toString()).path.rstrip("/").split("/")
    )
    object_key = F.regexp_replace(
        file_path(), rf"\A[^/]*(?://[^/]*)?(?:[^/]*/){{{root_depth}}}", ""
    )
    plays_dir = lake.child("plays")
    file_metadata = F.struct(
        F.col("_metadata.file_path").alias("source"),
        object_key.alias("object_key"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    # Checkpoint to scan only once: opening many small files costs far more than processing their rows.
    events_df = materialize(
        _read_events(
            spark, *([plays_dir.path] if plays_dir.exists() else [])
        ).withColumn("file", file_metadata)
    )
    metadata_df = events_df.select("gameid", "file.*").distinct()
    if listing_df is not None:
        metadata_df = metadata_df.drop("size_bytes", "modified_at").join(
            listing_df, "object_key"
        )
    latest_files_df = top_n_per_key(
        filter_data_files(metadata_df),
        ["gameid"],
        [F.desc("modified_at"), "object_key"],
    )
    lookup_df = materialize_lookup(
        latest_files_df.select("gameid", "source", *LAKE_PARTITION_COLUMNS)
    )
    latest_events_df = events_df.withColumn("source", F.col("file.source")).join(
        lookup_df, ["gameid", "source"], "left_semi"
    )
    return latest_events_df.select(*PLAY_FEED), lookup_df.withColumnRenamed(
        "gameid", "game_id"
    )


def _read_events(spark: SparkSession, *roots: str) -> DataFrame:
    return spark.read.schema(ddl(PLAY_FEED)).parquet(
        *roots, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
