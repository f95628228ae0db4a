"""Load play-by-play into Parquet, partitioned by season, season type and date. Upserts replace entire games.

Games in a partition share files, since one file per game would be far too small to scan efficiently.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.seasons import (
    WEEKLY_GAME_TYPES,
    is_in_date_range,
    day_before,
    season_of,
    season_start,
)
from hooplake.ingest.game_folders import (
    GAME_PARTITION_COLUMNS,
    GameFolders,
    get_earliest_partitions,
)
from hooplake.ingest.games import partition_games, index_games
from hooplake.ingest.load_log import LoadLog
from hooplake.operators.joins import KeyLookup, build_key_lookup
from hooplake.operators.versions import keep_latest_version
from hooplake.session import materialize, max_task_rows
from hooplake.sources.game_files import read_latest_game_files
from hooplake.sources.incremental import Increment, high_water_mark, resumable, upsert
from hooplake.sources.tables import as_read
from hooplake.sources.warehouse import RAW_PLAYS, Warehouse

log = logging.getLogger(__name__)

DAILY_JOB = "daily_plays"

# Start dates of the daily and weekly play-by-play schedules.
FIRST_DAILY_RUN = date(2024, 10, 1)
FIRST_WEEKLY_RUN = date(2004, 10, 4)


def week_end(start: date) -> date:
    """Return the last day of the week that begins on `start`."""
    return start + timedelta(days=6)


def upsert_games(warehouse: Warehouse, plays: DataFrame, games: DataFrame) -> None:
    """Upsert the events of the indexed `games`, leaving other games in the same partitions unchanged.

    A game never ends up in two partitions. If it already exists under an earlier date, it is replaced there;
    if it exists in any other partition, it is moved out of that partition.
    """
    partition_index = GameFolders(warehouse)
    lake = partition_index.lake
    existing_partitions = partition_index.lake.partitions()
    existing_games = None
    if existing_partitions:
        requested = materialize(
            games.withColumnRenamed("game_id", "gameid").select(GAME_PARTITION_COLUMNS)
        )
        existing_games = partition_index.stored(
            KeyLookup(requested, ["gameid"], ready=True)
        )
        games = _resolve_target_partitions(requested, existing_games).withColumnRenamed(
            "gameid", "game_id"
        )

    incoming = partition_games(plays, games)
    partition_index.note(incoming.folders)
    overlapping_partitions = (
        existing_partitions
        and existing_partitions
        & lake.partitions_of(
            _with_existing_partitions(incoming.folders, existing_games)
        )
    )
    if not overlapping_partitions:
        lake.overwrite_partitions(incoming.events, incoming.layout)
    elif _can_be_appended(incoming.folders, existing_games):
        lake.append(incoming.events, incoming.layout)
    else:
        upsert(
            lake,
            incoming.events,
            ["gameid"],
            also_in=overlapping_partitions,
            layout=as_read,
        )


def load_days(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame, first: date, last: date
) -> None:
    """Load a range of game dates as one logged run, using the daily load's rules.

    If a previous run was interrupted, this run starts no later than that run's start date.
    """
    games = index_games(gamelogs)
    with resumable(warehouse.table(RAW_PLAYS), Increment(first)) as run:
        if run.first <= last:
            upsert_games(
                warehouse,
                plays,
                games.filter(is_in_date_range(games["game_date"], run.first, last)),
            )
            LoadLog(warehouse, DAILY_JOB).record(run.first, last)


def load_yesterday(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame, run_date: date
) -> None:
    """Run the daily load for regular and post-season games played the day before `run_date`."""
    game_day = day_before(run_date)
    upsert_games(warehouse, plays, index_games(gamelogs, first=game_day, last=game_day))


def load_week(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame, start: date
) -> None:
    """Run the weekly load for the seven days beginning on `start`, excluding play-in games."""
    upsert_games(
        warehouse,
        plays,
        index_games(gamelogs, WEEKLY_GAME_TYPES, start, week_end(start)),
    )


def backfill(
    warehouse: Warehouse,
    gamelogs: DataFrame,
    plays: DataFrame,
    first: date,
    last: date,
    batch_days: int | None = None,
) -> None:
    """Backfill a date range using the weekly load's rules, skipping dates completed by earlier backfills.

    Events have no date column, so every batch scans the whole feed. A single batch is fastest; `batch_days`
    trades extra scans for less lost work on failure. Games are indexed over the whole range, so that a game
    whose box scores have conflicting dates is loaded in only one batch.
    """
    games = index_games(gamelogs, WEEKLY_GAME_TYPES, first, last)
    load_log = LoadLog(warehouse, "backfill_plays")
    for batch in load_log.outstanding(first, last, batch_days):
        upsert_games(
            warehouse, plays, games.filter(is_in_date_range(games["game_date"], *batch))
        )
        load_log.record(*batch)
        log.info("Landed play-by-play from %s through %s", *batch)


def get_resume_date(warehouse: Warehouse, today: date) -> date:
    """Return the day after the current season's high-water mark, or the season's start date if it has no data."""
    lake = warehouse.table(RAW_PLAYS)
    latest_date = high_water_mark(
        lake,
        [
            partition
            for partition in lake.partitions()
            if partition.season == season_of(today)
        ],
    )
    return latest_date + timedelta(days=1) if latest_date else season_start(today)


def resume(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame, today: date
) -> None:
    """Catch up after an outage by loading from the resume date through yesterday."""
    load_days(
        warehouse, gamelogs, plays, get_resume_date(warehouse, today), day_before(today)
    )


def get_latest_game_versions(refetches: DataFrame) -> DataFrame:
    """Return the events from the latest version of each refetched game."""
    return keep_latest_version(refetches, ["gameid"], "fetched_at")


def with_refetched_games(plays: DataFrame, refetches: DataFrame) -> DataFrame:
    """Return the play-by-play feed with the latest version of each refetched game upserted."""
    unchanged = plays.join(
        build_key_lookup(refetches, ["gameid"]), "gameid", "left_anti"
    )
    return unchanged.unionByName(get_latest_game_versions(refetches).drop("fetched_at"))


def reload_games(
    warehouse: Warehouse, gamelogs: DataFrame, refetches: DataFrame
) -> None:
    """Replace each refetched game in the lake with its latest version."""
    upsert_games(warehouse, get_latest_game_versions(refetches), index_games(gamelogs))


def import_game_files(
    warehouse: Warehouse, root: str, listing: DataFrame | None = None
) -> None:
    """Import the lake at `root`, which has one file per game under `plays/`, without modifying it.

    If a game has several files, its events and partition come from the latest one. See `read_latest_game_files`.
    """
    upsert_games(warehouse, *read_latest_game_files(warehouse.spark, root, listing))


def _resolve_target_partitions(requested: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each game's requested partition, or its existing partition if that has an earlier date."""
    requested_dates = requested.select("gameid", F.col("game_date").alias("asked_date"))
    earlier_partitions = get_earliest_partitions(
        existing.join(requested_dates, "gameid").filter(
            F.col("game_date") < F.col("asked_date")
        )
    )
    return requested.join(earlier_partitions, "gameid", "left_anti").unionByName(
        earlier_partitions
    )


def _with_existing_partitions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return incoming.select(GAME_PARTITION_COLUMNS).unionByName(
        existing.join(incoming, "gameid", "left_semi")
    )


def _can_be_appended(incoming: DataFrame, existing: DataFrame) -> bool:
    """Return whether every game is new and fits in one file, so an interrupted append can't leave a partial game."""
    oversized_games = incoming.filter(
        F.col("events") > max_task_rows(incoming.sparkSession)
    )
    return (
        existing.join(incoming, "gameid", "left_semi").isEmpty()
        and oversized_games.isEmpty()
    )
