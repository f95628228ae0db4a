"""Queries that run each load from a feed directory into a scratch warehouse and read back the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.seasons import day_before
from hooplake.ingest import gamelogs, plays
from hooplake.ingest.games import index_games
from hooplake.ingest.load_log import LoadLog
from hooplake.operators.ranking import with_position
from hooplake.schemas import LAKE_PARTITION_COLUMNS
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import RAW_GAMELOGS, RAW_PLAYS, Warehouse

RUN_DATE = date(2025, 12, 26)
LAST_RUN = date(2026, 4, 30)
WEEK_START = date(2025, 4, 14)


def game_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each game accepted by the daily load with its partition, numbered in game id order."""
    return with_position(index_games(Feeds(spark, feed_dir).gamelogs), ["game_id"])


def daily_load_gamelogs(
    spark: SparkSession, feed_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run one daily load and return the raw box score table."""
    warehouse = Warehouse.scratch(spark)
    gamelogs.load_yesterday(warehouse, Feeds(spark, feed_dir).gamelogs, run_date)
    return warehouse.read(RAW_GAMELOGS)


def daily_load_plays(
    spark: SparkSession, feed_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run one daily load and return the raw play-by-play table."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    plays.load_yesterday(warehouse, feeds.gamelogs, feeds.plays, run_date)
    return warehouse.read(RAW_PLAYS)


def weekly_load_plays(
    spark: SparkSession, feed_dir: str, start: date = WEEK_START
) -> DataFrame:
    """Run one weekly load and return the raw play-by-play table."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    plays.load_week(warehouse, feeds.gamelogs, feeds.plays, start)
    return warehouse.read(RAW_PLAYS)


def catch_up_gamelogs(
    spark: SparkSession,
    feed_dir: str,
    stopped_after_run: date = date(2025, 1, 1),
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Return row, game and point totals per partition after a catch-up is interrupted and restarted."""
    feed = Feeds(spark, feed_dir).gamelogs
    warehouse = Warehouse.scratch(spark)
    gamelogs.catch_up(warehouse, feed, gamelogs.FIRST_RUN_DATE, stopped_after_run)
    gamelogs.catch_up(warehouse, feed, gamelogs.FIRST_RUN_DATE, last_run)
    lake = warehouse.read(RAW_GAMELOGS)
    return lake.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        F.count("*").alias("team_rows"),
        F.count_distinct("game_id").alias("games"),
        F.sum("pts").alias("pts"),
    )


def backfill_plays(
    spark: SparkSession, feed_dir: str, last: date = date(2026, 4, 26)
) -> DataFrame:
    """Run a full backfill and return each loaded game's partition, event count and action number range."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    plays.backfill(warehouse, feeds.gamelogs, feeds.plays, plays.FIRST_WEEKLY_RUN, last)
    lake = warehouse.read(RAW_PLAYS)
    return lake.groupBy("gameid", *LAKE_PARTITION_COLUMNS).agg(
        F.count("*").alias("events"),
        F.min("actionnumber").alias("first_action"),
        F.max("actionnumber").alias("last_action"),
    )


def resume_plays_load(
    spark: SparkSession,
    feed_dir: str,
    outage_after: date = date(2025, 12, 25),
    today: date = date(2026, 4, 1),
) -> DataFrame:
    """Resume the daily load after a simulated outage and return each game with the run that loaded it."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    plays.load_days(
        warehouse,
        feeds.gamelogs,
        feeds.plays,
        day_before(plays.FIRST_DAILY_RUN),
        outage_after,
    )
    plays.resume(warehouse, feeds.gamelogs, feeds.plays, today)

    runs = LoadLog(warehouse, plays.DAILY_JOB).runs()
    run_days = runs.withColumn("day", F.explode(F.sequence("first_date", "last_date")))
    latest_run_by_date = run_days.groupBy(
        F.col("day").cast("string").alias("game_date")
    ).agg(
        F.max("load_run").alias("load_run"),
        F.max_by("first_date", "load_run").cast("string").alias("loaded_from"),
    )
    games = (
        warehouse.read(RAW_PLAYS)
        .groupBy("gameid", *LAKE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    return games.join(latest_run_by_date, "game_date").select(
        *games.columns, "load_run", "loaded_from"
    )


def reload_gamelog_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all dates, overwrite the refetched ones and return the raw box score table."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    gamelogs.ingest_date_range(warehouse, feeds.gamelogs)
    gamelogs.reload_days(warehouse, feeds.gamelog_refetches)
    return warehouse.read(RAW_GAMELOGS)


def reload_game_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all games, upsert the refetched ones and return the raw play-by-play table."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    plays.upsert_games(warehouse, feeds.plays, index_games(feeds.gamelogs))
    plays.reload_games(warehouse, feeds.gamelogs, feeds.play_refetches)
    return warehouse.read(RAW_PLAYS)
