"""Queries over the CSV archive and the lake listing in a feed directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hooplake.sources.crawler import crawl_schema
from hooplake.sources.csv_archive import parse_archived_gamelogs, read_and_quarantine
from hooplake.sources.feeds import Feeds
from hooplake.sources.listing import get_last_landed_dates, upsert_partition_list
from hooplake.sources.warehouse import Warehouse

TODAY = date(2026, 4, 20)


def scan_gamelog_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read archived CSV files as typed rows, quarantining malformed lines in the audit table `rejected_csv_lines`."""
    return read_and_quarantine(
        Warehouse.scratch(spark), Feeds(spark, feed_dir).archived_files
    )


def crawl_csv_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the archive's columns with their inferred types and season ranges."""
    return crawl_schema(Feeds(spark, feed_dir).archived_files)


def source_partition_view(
    spark: SparkSession, feed_dir: str, view_name: str = "gamelog_seasons"
) -> DataFrame:
    """Register a temporary view of each archived row's season partition, as a smoke test of the source."""
    gamelogs_df = parse_archived_gamelogs(Feeds(spark, feed_dir).archived_files)
    gamelogs_df.select("partition_0").createOrReplaceTempView(view_name)
    return spark.table(view_name)


def discover_partitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store and return the play-by-play partitions found in the lake listing."""
    return upsert_partition_list(
        Warehouse.scratch(spark), Feeds(spark, feed_dir).lake_listing
    )


def last_ingested_date(
    spark: SparkSession, feed_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each season's last landed play-by-play date and the date from which to resume ingestion."""
    return get_last_landed_dates(Feeds(spark, feed_dir).lake_listing, today)
