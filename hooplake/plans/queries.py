"""Queries that build each model from a feed directory in a scratch warehouse and return the result."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake import schemas
from hooplake.ingest.gamelogs import ingest_date_range, reload_days
from hooplake.ingest.games import index_games
from hooplake.ingest.plays import upsert_games, reload_games, with_refetched_games
from hooplake.ingest.queries import RUN_DATE
from hooplake.operators.sequences import Sequences
from hooplake.plans import (
    builds,
    lookup,
    payments,
    possessions,
    runs,
    staging,
    standings,
)
from hooplake.quality.inspection import inspect_models
from hooplake.sources.csv_archive import parse_archived_gamelogs
from hooplake.sources.feeds import Feeds
from hooplake.sources.warehouse import GOLD, SILVER, STAGED_PLAYS, STANDINGS, Warehouse

SEASON_ID = "2025-26"
SEASON_TYPE = "regular_season"


def staged_box_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the staged box scores for a feed directory."""
    return staging.stage_gamelog_feed(Feeds(spark, feed_dir).gamelogs)


def staged_games(
    spark: SparkSession, feed_dir: str, where: Column | None = None
) -> Sequences:
    """Return the staged plays for a feed directory, sequenced by game. `where` is applied before the shuffle."""
    feeds = Feeds(spark, feed_dir)
    return staging.stage_play_feed(feeds.gamelogs, feeds.plays, where)


def stg_gamelogs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest and stage the full feed, and return the staged box score table."""
    warehouse = Warehouse.scratch(spark)
    ingest_date_range(warehouse, Feeds(spark, feed_dir).gamelogs)
    return builds.build_staged_gamelogs(warehouse)


def stg_gamelogs_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the staged box scores after a full build, a reload of refetched days, and an incremental build."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    ingest_date_range(warehouse, feeds.gamelogs)
    builds.build_staged_gamelogs(warehouse)
    reload_days(warehouse, feeds.gamelog_refetches)
    return builds.build_staged_gamelogs(warehouse)


def stg_gamelogs_merge(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the staged box scores after upserting all refetched rows by game and team."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_gamelogs(warehouse, feeds.gamelogs)
    return builds.merge_refetched_gamelogs(warehouse, feeds.gamelog_refetches)


def stg_plays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest and stage the full feed, and return the staged plays table."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    upsert_games(warehouse, feeds.plays, index_games(feeds.gamelogs))
    return builds.build_staged_plays(warehouse)


def stg_plays_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the staged plays after a full build, a reload of refetched games, and an incremental append."""
    return builds.build_staged_plays(_stage_and_reload(Feeds(spark, feed_dir)))


def stg_plays_restage_since(
    spark: SparkSession, feed_dir: str, since: date = date(2024, 12, 1)
) -> DataFrame:
    """Return the staged plays after a full build, a reload of refetched games, and restaging from `since`."""
    return builds.build_staged_plays(_stage_and_reload(Feeds(spark, feed_dir)), since)


def get_game_plays(
    spark: SparkSession, feed_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return one game from the staged plays table in event order. Defaults to the latest game."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_plays(warehouse, feeds.gamelogs, feeds.plays)
    if game_id is None:
        game_id = (
            warehouse.read(STAGED_PLAYS)
            .agg(F.max(F.struct("game_date", "game_id"))["game_id"])
            .first()[0]
        )
    return lookup.game_plays(warehouse, game_id or "")


def game_sides(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each staged game's home and away team, inferred from its scoring events."""
    feeds = Feeds(spark, feed_dir)
    sides = possessions.infer_sides(staging.with_staged_play_columns(feeds.plays))
    return sides.join(index_games(feeds.gamelogs), "game_id", "left_semi")


def event_context(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each staged event with its lag/lead columns within the game and its rebound and free throw flags."""
    feeds = Feeds(spark, feed_dir)
    return possessions.events_in_context(
        staging.stage_play_feed(feeds.gamelogs, feeds.plays)
    )


def int_possessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and return the possession table: every staged event with its home, clutch and possession-end flags."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_plays(warehouse, feeds.gamelogs, feeds.plays)
    return builds.build_possession_flags(warehouse).select(*schemas.POSSESSION_FLAGS)


def int_possessions_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the possession table after a full build, a refresh of the staged plays, and an incremental build."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_plays(warehouse, feeds.gamelogs, feeds.plays)
    builds.build_possession_flags(warehouse)
    builds.seed_staged_plays(
        warehouse,
        feeds.gamelogs,
        with_refetched_games(feeds.plays, feeds.play_refetches),
    )
    return builds.build_possession_flags(warehouse)


def fct_season_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and return the standings table for all seasons from the staged box score table."""
    warehouse = Warehouse.scratch(spark)
    builds.seed_staged_gamelogs(warehouse, Feeds(spark, feed_dir).gamelogs)
    return builds.build_standings(warehouse)


def get_season_overview(
    spark: SparkSession,
    feed_dir: str,
    season_id: str = SEASON_ID,
    season_type: str = SEASON_TYPE,
) -> DataFrame:
    """Return one season and season type from the standings table, ordered by rank."""
    table = Warehouse.scratch(spark).table(STANDINGS)
    table.replace(
        standings.season_standings(
            staging.stage_gamelog_feed(Feeds(spark, feed_dir).gamelogs)
        )
    )
    return standings.season_overview(table.read(), season_id, season_type)


def archive_season_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Save and return the standings for archived seasons. Duplicate lines in a file are counted once."""
    staged = staging.stage_archive(
        parse_archived_gamelogs(Feeds(spark, feed_dir).archived_files).distinct()
    )
    return Warehouse.scratch(spark).save(
        GOLD, "archive_season_overview", standings.season_standings(staged)
    )


def union_gamelog_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Save and return the union of box scores from the CSV archive and the current feed."""
    feeds = Feeds(spark, feed_dir)
    staged = staging.stage_gamelog_feed(feeds.gamelogs)
    archived = parse_archived_gamelogs(feeds.archived_files)
    history = staging.gamelog_history(staged, archived)
    return Warehouse.scratch(spark).save(
        SILVER, "gamelog_history", history, schemas.SEASON
    )


def payment_summary(
    spark: SparkSession, feed_dir: str, view: str = payments.SUMMARY_VIEW
) -> DataFrame:
    """Register the pivoted payment summary as a temporary view and return it unpivoted."""
    payments.pivot_summary(Feeds(spark, feed_dir).payments).createOrReplaceTempView(
        view
    )
    return payments.unpivot_summary(spark.table(view))


def build_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest the feeds, build every model, check the season codes and return the run report."""
    return runs.build_all(Warehouse.scratch(spark), Feeds(spark, feed_dir))


def nightly_standings_refresh(
    spark: SparkSession, feed_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the standings before and after one nightly run on a warehouse current as of the previous night."""
    gamelogs = Feeds(spark, feed_dir).gamelogs
    warehouse = Warehouse.scratch(spark)
    ingest_date_range(warehouse, gamelogs, last=run_date - timedelta(days=2))
    builds.build_staged_gamelogs(warehouse)
    builds.build_standings(warehouse)
    return runs.refresh_standings(warehouse, gamelogs, run_date)


def nightly_possessions_refresh(
    spark: SparkSession,
    feed_dir: str,
    first_run: date = date(2026, 3, 30),
    nights: int = 3,
) -> DataFrame:
    """Return each game's raw, staged and flagged row counts and its load date after consecutive nightly runs."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse.scratch(spark)
    upsert_games(
        warehouse,
        feeds.plays,
        index_games(feeds.gamelogs, last=first_run - timedelta(days=2)),
    )
    builds.build_staged_plays(warehouse)
    builds.build_possession_flags(warehouse)
    for day_offset in range(nights):
        runs.refresh_possessions(
            warehouse,
            feeds.gamelogs,
            feeds.plays,
            first_run + timedelta(days=day_offset),
        )

    # A game stays in the date partition it was first ingested into, so it was loaded by the next day's run.
    counts = runs.event_counts(warehouse)
    run_date = F.date_add("game_date", 1)
    loaded_on = F.when(run_date >= first_run, run_date).alias("loaded_on")
    return counts.select(*counts.columns[:4], loaded_on, *counts.columns[4:])


def inspect_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a warehouse, reopen it under a new name and report each model column's completeness and high-water mark."""
    warehouse = Warehouse.scratch(spark)
    runs.build_all(warehouse, Feeds(spark, feed_dir))
    return inspect_models(
        Warehouse.open(spark, warehouse.root, f"{warehouse.name}_reopened")
    )


def _stage_and_reload(feeds: Feeds) -> Warehouse:
    """Create a warehouse, stage its plays, then reload the refetched games into the raw table."""
    warehouse = Warehouse.scratch(feeds.spark)
    upsert_games(warehouse, feeds.plays, index_games(feeds.gamelogs))
    builds.build_staged_plays(warehouse)
    reload_games(warehouse, feeds.gamelogs, feeds.play_refetches)
    return warehouse
