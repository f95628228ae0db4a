"""Ingest box scores as CSV, partitioned by season, season type and date. Each date is overwritten in full."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.seasons import day_before, real_date
from hooplake.ingest.games import filter_accepted_gamelogs
from hooplake.ingest.load_log import LoadLog
from hooplake.operators.versions import keep_latest_version
from hooplake.sources.csv_archive import read_and_quarantine, read_archive_files
from hooplake.sources.warehouse import AUDIT, RAW_GAMELOGS, Warehouse

log = logging.getLogger(__name__)

# Start date of the daily box score schedule.
FIRST_RUN_DATE = date(2004, 10, 1)


def ingest_date_range(
    warehouse: Warehouse,
    gamelogs: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Ingest the accepted box scores for a range of game dates (default: all dates).

    Each date with accepted rows is overwritten across both season types. Other dates are left unchanged.
    """
    table = warehouse.table(RAW_GAMELOGS)
    accepted = filter_accepted_gamelogs(gamelogs, first=first, last=last).select(
        *RAW_GAMELOGS.columns
    )
    existing = table.partitions()
    incoming = table.partitions_of(accepted) if existing else set()
    game_dates = {partition.game_date for partition in incoming}
    table.overwrite_partitions(accepted.distinct())
    table.overwrite_with_nothing(
        {
            partition
            for partition in existing - incoming
            if partition.game_date in game_dates
        }
    )


def load_yesterday(warehouse: Warehouse, gamelogs: DataFrame, run_date: date) -> None:
    """Run the daily load, ingesting box scores for the day before `run_date`."""
    game_date = day_before(run_date)
    ingest_date_range(warehouse, gamelogs, game_date, game_date)


def catch_up(
    warehouse: Warehouse,
    gamelogs: DataFrame,
    first_run: date,
    last_run: date,
    batch_days: int | None = None,
) -> None:
    """Backfill the daily runs from `first_run` through `last_run`, skipping those done by an earlier catch-up.

    Pending dates load in one job, or in batches of `batch_days` days to limit the work lost on interruption.
    Rows with an invalid date, which no run would select, are quarantined in `undated_gamelogs`.
    """
    invalid_date_rows = gamelogs.filter(
        real_date(F.col("game_date")).isNull()
    ).distinct()
    warehouse.save(AUDIT, "undated_gamelogs", invalid_date_rows)
    load_log = LoadLog(warehouse, "catch_up_gamelogs")
    for start_date, end_date in load_log.outstanding(
        day_before(first_run), day_before(last_run), batch_days
    ):
        ingest_date_range(warehouse, gamelogs, start_date, end_date)
        load_log.record(start_date, end_date)
        log.info("Landed box scores from %s through %s", start_date, end_date)


def reload_days(warehouse: Warehouse, refetches: DataFrame) -> None:
    """Overwrite each refetched date with its latest fetch, unless that fetch has no accepted rows."""
    ingest_date_range(
        warehouse, keep_latest_version(refetches, ["game_date"], "fetched_at")
    )


def import_day_files(warehouse: Warehouse, root: str) -> None:
    """Import an existing lake of daily CSV files, whose headers may differ. Malformed lines are quarantined."""
    ingest_date_range(
        warehouse,
        read_and_quarantine(warehouse, read_archive_files(warehouse.spark, root)),
    )
