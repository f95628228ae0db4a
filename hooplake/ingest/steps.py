"""Individual ingestion steps, each run against a whole feed directory.

Use them to inspect intermediate results when a game is missing or in the wrong partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions import seasons
from hooplake.ingest.gamelogs import FIRST_RUN_DATE, ingest_date_range
from hooplake.ingest.games import get_partitioned_events, index_games
from hooplake.ingest.plays import upsert_games, week_end
from hooplake.ingest.queries import LAST_RUN, WEEK_START
from hooplake.operators.joins import KeyLookup
from hooplake.operators.ranking import with_position
from hooplake.schemas import BOX_KEY
from hooplake.sources import listing
from hooplake.sources.csv_archive import parse_archived_gamelogs, select_valid_lines
from hooplake.sources.csv_lake import read_parsed_lines
from hooplake.sources.feeds import Feeds
from hooplake.sources.game_files import read_game_files
from hooplake.sources.queries import TODAY
from hooplake.sources.warehouse import RAW_GAMELOGS, RAW_PLAYS, Warehouse

_GAME_COLUMNS = ("season_id", "game_id", "game_date")


def scan_games_by_date(
    spark: SparkSession,
    feed_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN,
) -> DataFrame:
    """Return the source box scores whose date string falls in the range."""
    return Feeds(spark, feed_dir).gamelogs.filter(
        seasons.is_in_date_range(F.col("game_date"), first, last)
    )


def scan_plays_by_game(
    spark: SparkSession, feed_dir: str, game_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read source events for `game_ids` using predicate pushdown. Defaults to all games with a box score."""
    feeds = Feeds(spark, feed_dir)
    if game_ids is None:
        return KeyLookup(feeds.gamelogs, ["game_id"]).named("gameid").pick(feeds.plays)
    return feeds.plays.filter(F.col("gameid").isin(list(game_ids)))


def project_game_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Select the season code, game id and date of every source box score."""
    return Feeds(spark, feed_dir).gamelogs.select(*_GAME_COLUMNS)


def distinct_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate `project_game_index`. A game with conflicting box scores keeps multiple rows."""
    return project_game_index(spark, feed_dir).distinct()


def sort_game_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Number the rows of `distinct_games`, ordered by game id, date and season code."""
    return with_position(
        distinct_games(spark, feed_dir), ["game_id", "game_date", "season_id"]
    )


def filter_season_codes(
    spark: SparkSession,
    feed_dir: str,
    game_types: Sequence[str] = seasons.DAILY_GAME_TYPES,
) -> DataFrame:
    """Filter the source box scores to the given game types."""
    return Feeds(spark, feed_dir).gamelogs.filter(
        seasons.extract_game_type(F.col("season_id")).isin(*game_types)
    )


def union_week_games(
    spark: SparkSession, feed_dir: str, start: date = WEEK_START
) -> DataFrame:
    """Return the games for a weekly run's seven days, using a single range scan."""
    return index_games(
        Feeds(spark, feed_dir).gamelogs,
        seasons.WEEKLY_GAME_TYPES,
        start,
        week_end(start),
    )


def join_games_to_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the deduplicated events of all accepted games with their partition columns."""
    feeds = Feeds(spark, feed_dir)
    return get_partitioned_events(feeds.plays, index_games(feeds.gamelogs))


def parse_format_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each box score's date string, parsed date (null if invalid) and date partition value."""
    parsed_date = seasons.real_date(F.col("game_date"))
    date_cols = (
        parsed_date.alias("game_day"),
        parsed_date.cast("string").alias("folder"),
    )
    return Feeds(spark, feed_dir).gamelogs.select(*BOX_KEY, "game_date", *date_cols)


def season_label(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derive each box score's season from its date."""
    season = seasons.season_label(seasons.real_date(F.col("game_date"))).alias("season")
    return Feeds(spark, feed_dir).gamelogs.select(*BOX_KEY, "game_date", season)


def season_code(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extract the game type from each box score's season code."""
    game_type = seasons.extract_game_type(F.col("season_id")).alias("kind")
    return Feeds(spark, feed_dir).gamelogs.select(*BOX_KEY, "season_id", game_type)


def season_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derive each box score's season type, or null if the loads skip it."""
    season_type_col = seasons.season_type(F.col("season_id")).alias("season_type")
    return Feeds(spark, feed_dir).gamelogs.select(
        *BOX_KEY, "season_id", season_type_col
    )


def week_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the seven dates, Monday to Sunday, of every week with a game accepted by the weekly load."""
    games = index_games(Feeds(spark, feed_dir).gamelogs, seasons.WEEKLY_GAME_TYPES)
    weeks = games.select(F.trunc("game_date", "week").alias("week_start")).distinct()
    return weeks.withColumn(
        "game_day", F.explode(F.sequence("week_start", F.date_add("week_start", 6)))
    )


def previous_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each listed game file's modification date and the game date that a daily run on that date loads."""
    run_date = F.col("modified_at").cast("date")
    files = listing.filter_data_files(Feeds(spark, feed_dir).lake_listing)
    return files.select(
        "object_key",
        run_date.alias("run_date"),
        F.date_sub(run_date, 1).alias("game_day"),
    )


def next_ingestion_date(
    spark: SparkSession, feed_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the current season's next date to load, based on the lake listing; null if the season has no data."""
    dates = listing.get_last_landed_dates(Feeds(spark, feed_dir).lake_listing, today)
    return dates.filter(F.col("is_current") == 1).select("season", "next_date")


def partition_path(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build each accepted game's object key for a file-per-game lake and parse it back into its components."""
    object_keys = index_games(Feeds(spark, feed_dir).gamelogs).select(
        listing.game_key().alias("object_key")
    )
    return object_keys.withColumns(listing.parse_object_key(F.col("object_key")))


def project_partition_column(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Select the season partition of every archived box score."""
    return parse_archived_gamelogs(Feeds(spark, feed_dir).archived_files).select(
        "partition_0"
    )


def sink_gamelogs_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all box scores and return the resulting CSV table."""
    return _with_landed_gamelogs(Feeds(spark, feed_dir)).read(RAW_GAMELOGS)


def scan_gamelogs_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the loaded CSV table via partition discovery in a fresh catalog, parsing each file by its own header."""
    warehouse = _with_landed_gamelogs(Feeds(spark, feed_dir))
    lake = Warehouse(spark, warehouse.root, f"{warehouse.name}_reader").table(
        RAW_GAMELOGS
    )
    return select_valid_lines(read_parsed_lines(lake, lake.partitions())).select(
        *RAW_GAMELOGS.columns
    )


def sink_plays_parquet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all games and return the resulting Parquet table."""
    return _with_landed_plays(Feeds(spark, feed_dir)).read(RAW_PLAYS)


def scan_plays_parquet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the loaded Parquet table without a catalog, deriving partition values from the file paths."""
    return read_game_files(
        spark, _with_landed_plays(Feeds(spark, feed_dir)).table(RAW_PLAYS).location
    )


def _with_landed_gamelogs(feeds: Feeds) -> Warehouse:
    warehouse = Warehouse.scratch(feeds.spark)
    ingest_date_range(warehouse, feeds.gamelogs)
    return warehouse


def _with_landed_plays(feeds: Feeds) -> Warehouse:
    warehouse = Warehouse.scratch(feeds.spark)
    upsert_games(warehouse, feeds.plays, index_games(feeds.gamelogs))
    return warehouse
