"""Streaming box score jobs that maintain the standings and the latest version of each gamelog row."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import KeyLookup
from hooplake.operators.versions import deduplicate_by_key
from hooplake.plans.builds import with_null_fetched_at
from hooplake.plans.staging import stage_gamelog_feed
from hooplake.plans.standings import STANDINGS_KEY, team_records, with_standing
from hooplake.schemas import (
    BOX_KEY,
    FETCH_TIME,
    GAMELOG_FEED,
    SEASON,
    STAGED_GAMELOGS,
    columns,
)
from hooplake.session import materialize
from hooplake.sources.incremental import append_new_rows, lookup_stored_rows
from hooplake.sources.tables import TableSpec
from hooplake.sources.warehouse import SILVER, STANDINGS, Warehouse
from hooplake.streaming.changes import append_changes, change_table
from hooplake.streaming.runner import read_parquet_stream, run_available_batches

# `delivery` is the sequence number of the standings update that ingested a result or last changed a season.
TEAM_RESULTS = TableSpec(
    SILVER,
    "team_results",
    {
        name: STAGED_GAMELOGS[name]
        for name in (*BOX_KEY, *STANDINGS_KEY, "wl", "game_date")
    }
    | columns("delivery bigint"),
    partition_by=SEASON,
    cluster_by=("game_date",),
    sort_by=("game_date", *BOX_KEY),
)
LIVE_STANDINGS = replace(
    STANDINGS,
    name="live_standings",
    columns=STANDINGS.columns | columns("wins bigint, losses bigint, delivery bigint"),
)
GAMELOG_VERSIONS = change_table(
    SILVER, "gamelog_versions", GAMELOG_FEED | FETCH_TIME, BOX_KEY
)

# The initial snapshot is stored at its own level, which is never compacted.
_FEED_LEVEL = -1


def update_standings(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Store new box score results exactly once, add them to the win-loss totals, and re-rank the teams.

    Replays are idempotent: results that were already counted have an earlier `delivery` number and are skipped.
    """
    results = warehouse.table(TEAM_RESULTS)
    standings = warehouse.table(LIVE_STANDINGS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged_df = materialize(
            stage_gamelog_feed(batch_df).select(
                *BOX_KEY, *STANDINGS_KEY, "wl", "game_date"
            )
        )
        game_keys = KeyLookup(staged_df, ["game_id"])
        seasons = standings.partitions_of(staged_df)
        version = (standings.read(seasons).agg(F.max("delivery")).first()[0] or 0) + 1
        versioned_df = staged_df.withColumn("delivery", F.lit(version))
        append_new_rows(
            results,
            versioned_df,
            BOX_KEY,
            lookup_stored_rows(results, staged_df, game_keys),
        )

        delta_df = team_records(
            lookup_stored_rows(results, staged_df, game_keys).filter(
                F.col("delivery") == version
            )
        )
        by_team = (
            standings.read(seasons)
            .select(delta_df.columns)
            .union(delta_df)
            .groupBy(*STANDINGS_KEY)
        )
        totals_df = by_team.agg(
            F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
        )
        standings.rewrite(
            with_standing(totals_df).withColumn("delivery", F.lit(version)), seasons
        )

    run_available_batches(
        warehouse,
        LIVE_STANDINGS.name,
        read_parquet_stream(warehouse.spark, inbox, GAMELOG_FEED),
        process_batch,
    )
    return standings.read().select(*STANDINGS.columns)


def update_current_gamelogs(
    warehouse: Warehouse, inbox: str, gamelogs: DataFrame
) -> DataFrame:
    """Append newly refetched rows as new versions, and return the result of `current_gamelogs`.

    Until the first refetch is ingested, each run reinitializes the table from the deduplicated `gamelogs`.
    """
    versions = warehouse.table(GAMELOG_VERSIONS)
    if versions.partitions() <= {(str(_FEED_LEVEL),)}:
        versions.replace(
            _deduplicate_versions(with_null_fetched_at(gamelogs)).withColumn(
                "level", F.lit(_FEED_LEVEL)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_changes(versions, batch_df, batch_id, _deduplicate_versions)

    run_available_batches(
        warehouse,
        GAMELOG_VERSIONS.name,
        read_parquet_stream(warehouse.spark, inbox, GAMELOG_FEED | FETCH_TIME),
        process_batch,
    )
    return current_gamelogs(warehouse)


def current_gamelogs(warehouse: Warehouse) -> DataFrame:
    """Return the latest row per game and team by `fetched_at`, not arrival order, with its `refetches` count."""
    value_columns = [name for name in GAMELOG_FEED if name not in BOX_KEY]
    latest_df = (
        warehouse.read(GAMELOG_VERSIONS)
        .groupBy(*BOX_KEY)
        .agg(
            F.max(F.struct("fetched_at", *value_columns)).alias("latest"),
            F.size(F.collect_set("fetched_at")).cast("bigint").alias("refetches"),
        )
    )
    return latest_df.select(*BOX_KEY, "latest.*", "refetches").select(
        *GAMELOG_FEED, "fetched_at", "refetches"
    )


def _deduplicate_versions(df: DataFrame) -> DataFrame:
    return deduplicate_by_key(df, (*BOX_KEY, "fetched_at"))
