"""End-to-end pipeline runs: the full warehouse build and the nightly refreshes."""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.ingest.gamelogs import ingest_date_range, load_yesterday
from hooplake.ingest.games import index_games
from hooplake.ingest.plays import upsert_games
from hooplake.ingest.plays import load_yesterday as load_yesterdays_plays
from hooplake.plans import builds
from hooplake.plans.payments import publish_summary
from hooplake.plans.standings import compare_standings
from hooplake.quality.checks import check_season_codes
from hooplake.schemas import SEASON
from hooplake.session import materialize
from hooplake.sources.feeds import Feeds
from hooplake.sources.tables import as_read
from hooplake.sources.warehouse import (
    POSSESSION_FLAGS,
    RAW_PAYMENTS,
    RAW_PLAYS,
    STAGED_PLAYS,
    STANDINGS,
    Warehouse,
)


class Model(NamedTuple):
    """A model's materialization type and its build function, which takes a warehouse and an optional start date."""

    materialized: str
    build: Callable[[Warehouse, date | None], DataFrame]


class ModelRunResult(NamedTuple):
    """One row of the run report."""

    model: str
    materialized: str
    row_count: int
    status: str


# In dependency order: a model reads only the raw tables and the models above it.
MODELS = {
    "stg_gamelogs": Model("incremental", builds.build_staged_gamelogs),
    "stg_plays": Model("incremental", builds.build_staged_plays),
    "int_possessions": Model("incremental", builds.build_possession_flags),
    "fct_season_overview": Model(
        "table", lambda warehouse, _: builds.build_standings(warehouse)
    ),
    "payment_summary": Model("view", lambda warehouse, _: publish_summary(warehouse)),
}


def land_feeds(warehouse: Warehouse, feeds: Feeds) -> None:
    """Ingest the full box score, play-by-play and payment feeds, using the same rules as the daily loads."""
    ingest_date_range(warehouse, feeds.gamelogs)
    upsert_games(warehouse, feeds.plays, index_games(feeds.gamelogs))
    warehouse.table(RAW_PAYMENTS).replace(feeds.payments, layout=as_read)


def build_models(
    warehouse: Warehouse,
    model_names: Collection[str] = tuple(MODELS),
    since: date | None = None,
) -> list[ModelRunResult]:
    """Build the selected models from existing warehouse data, in dependency order."""
    unknown_models = set(model_names) - set(MODELS)
    if unknown_models:
        raise ValueError(
            f"Unknown models {sorted(unknown_models)}; choose from {list(MODELS)}"
        )
    return [
        ModelRunResult(
            name, model.materialized, model.build(warehouse, since).count(), "ok"
        )
        for name, model in MODELS.items()
        if name in model_names
    ]


def build_all(
    warehouse: Warehouse,
    feeds: Feeds,
    model_names: Collection[str] = tuple(MODELS),
    since: date | None = None,
) -> DataFrame:
    """Ingest the feeds, build the selected models, check the season codes and return the run report."""
    land_feeds(warehouse, feeds)
    results = build_models(warehouse, model_names, since)
    check = check_season_codes(feeds.gamelogs)
    results.append(
        ModelRunResult(
            check.name, "test", check.failures, "warn" if check.failures else "ok"
        )
    )
    return run_report(warehouse, results)


def run_report(warehouse: Warehouse, results: list[ModelRunResult]) -> DataFrame:
    """Convert run results to a DataFrame."""
    schema = "model string, materialized string, row_count bigint, status string"
    return warehouse.spark.createDataFrame(results, schema)


def refresh_standings(
    warehouse: Warehouse, gamelogs: DataFrame, run_date: date
) -> DataFrame:
    """Run the nightly refresh: ingest and stage yesterday's box scores, then rebuild the standings.

    Returns the new standings with each team's previous rank and record.
    """
    previous = materialize(warehouse.table(STANDINGS).read())
    load_yesterday(warehouse, gamelogs, run_date)
    check_season_codes(gamelogs)
    builds.build_staged_gamelogs(warehouse)
    return compare_standings(builds.build_standings(warehouse), previous)


def refresh_possessions(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame, run_date: date
) -> None:
    """Run the nightly refresh: ingest yesterday's plays, then incrementally build staged plays and possessions."""
    load_yesterdays_plays(warehouse, gamelogs, plays, run_date)
    builds.build_staged_plays(warehouse)
    builds.build_possession_flags(warehouse)


def event_counts(warehouse: Warehouse) -> DataFrame:
    """Count each ingested game's rows in the raw, staged and possession tables. The three counts should match."""
    is_possession_end = F.col("is_possession_end") == 1
    raw_counts = (
        warehouse.read(RAW_PLAYS)
        .groupBy(F.col("gameid").alias("game_id"))
        .agg(F.count("*").alias("raw_events"))
    )
    staged_by_game = warehouse.read(STAGED_PLAYS).groupBy(
        "game_id", *SEASON, "game_date"
    )
    flagged_counts = (
        warehouse.read(POSSESSION_FLAGS)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("flagged_events"),
            F.count_if(is_possession_end).alias("possessions"),
            F.count_if(is_possession_end & (F.col("is_clutch") == 1)).alias(
                "clutch_possessions"
            ),
        )
    )
    counts = staged_by_game.agg(F.count("*").alias("staged_events")).join(
        raw_counts, "game_id", "right"
    )
    columns = (
        "game_id",
        *SEASON,
        "game_date",
        "raw_events",
        "staged_events",
        *flagged_counts.columns[1:],
    )
    return counts.join(flagged_counts, "game_id", "left").select(*columns).fillna(0)
