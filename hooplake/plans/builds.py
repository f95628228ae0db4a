"""Jobs that update each warehouse model from its upstream tables.

Incremental models resume from their high-water mark: the latest game date in the table. That date is reprocessed,
since more of its games may have arrived, while earlier dates are skipped. An empty table has no high-water mark and
gets a full load. Pass `since` to rebuild every date from that day onward, or `FULL_REFRESH` to rebuild all dates.
"""

import logging
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.seasons import is_in_date_range, is_later_season, season_of
from hooplake.ingest.game_folders import (
    GAME_PARTITION_COLUMNS,
    GameFolders,
    get_earliest_partitions,
)
from hooplake.ingest.games import (
    filter_accepted_gamelogs,
    partition_games,
    index_games,
    layout_after_windows,
)
from hooplake.operators.joins import KeyLookup, materialize_lookup, build_key_lookup
from hooplake.operators.versions import keep_latest_row
from hooplake.plans import staging
from hooplake.plans.possessions import possession_flags
from hooplake.plans.standings import season_standings
from hooplake.schemas import BOX_KEY, EVENT_KEY, columns
from hooplake.session import materialize, observe_metric
from hooplake.sources.csv_archive import select_malformed_lines, select_valid_lines
from hooplake.sources.csv_lake import read_parsed_lines
from hooplake.sources.incremental import (
    Increment,
    append_new_rows,
    high_water_mark,
    find_partitions_with_keys,
    resumable,
    lookup_stored_rows,
    upsert,
)
from hooplake.sources.tables import Partition, Table, TableSpec, as_read
from hooplake.sources.warehouse import (
    AUDIT,
    POSSESSION_FLAGS,
    RAW_GAMELOGS,
    STAGED_GAMELOGS,
    STAGED_PLAYS,
    STANDINGS,
    Warehouse,
)

log = logging.getLogger(__name__)

FULL_REFRESH = date.min

REJECTED_LINES = TableSpec(
    AUDIT,
    "rejected_gamelog_lines",
    columns("file_path string, line string, problem string, game_date string"),
    partition_by=("game_date",),
)


def filter_from_date(df: DataFrame, start_date: date | None) -> DataFrame:
    """Return rows whose `game_date` string is on or after `start_date`, or all rows if `start_date` is None."""
    return df.filter(is_in_date_range(F.col("game_date"), start_date, None))


def with_null_fetched_at(staged: DataFrame) -> DataFrame:
    """Add a null `fetched_at` column to staged box scores. It stays null until a merge updates the row."""
    return staged.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))


def build_staged_gamelogs(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Stage raw box scores, overwriting the affected date partitions.

    Merged rows don't advance the high-water mark and take precedence over their raw versions. Malformed lines are
    written to the audit table `rejected_gamelog_lines`, partitioned by date.
    """
    table = warehouse.table(STAGED_GAMELOGS)
    raw_table = warehouse.table(RAW_GAMELOGS)
    was_merged = F.col("fetched_at").isNotNull()
    with _begin_increment(table, since, counted=~was_merged) as increment:
        lines = read_parsed_lines(
            raw_table, _date_partitions_from(raw_table, increment.first)
        )
        observed_lines, get_malformed_count = observe_metric(lines, F.count("problem"))
        staged, replaced_partitions = with_null_fetched_at(
            staging.stage_gamelogs(select_valid_lines(observed_lines))
        ), _partitions_to_replace(table, increment)
        # Parquet null-count statistics let this filter skip every file without merged rows.
        merged = table.read().filter(was_merged)
        if merged.isEmpty():
            table.replace(staged, replaced_partitions, as_read)
        else:
            staged = materialize(staged)
            partitions = table.partitions_of(staged) | set(replaced_partitions)
            unmerged = staged.join(
                build_key_lookup(merged, BOX_KEY), list(BOX_KEY), "left_anti"
            )
            table.rewrite(
                unmerged.unionByName(table.read(partitions).filter(was_merged)),
                partitions,
            )
        if get_malformed_count() != 0:
            warehouse.table(REJECTED_LINES).overwrite_partitions(
                select_malformed_lines(lines, "game_date")
            )
    return table.read().drop("fetched_at")


def merge_refetched_gamelogs(warehouse: Warehouse, refetches: DataFrame) -> DataFrame:
    """Upsert the latest refetched box score per game and team, for any game date, unless a newer one is stored."""
    table = warehouse.table(STAGED_GAMELOGS)
    staged = staging.stage_gamelogs(filter_accepted_gamelogs(refetches), "fetched_at")
    affected_partitions = find_partitions_with_keys(table, staged, BOX_KEY)
    existing = KeyLookup(staged, BOX_KEY).pick(table.read(affected_partitions))
    upsert(
        table,
        keep_latest_row(staged.unionByName(existing), BOX_KEY, "fetched_at"),
        BOX_KEY,
        affected_partitions,
    )
    return table.read()


def build_staged_plays(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Stage raw events. Incremental runs only append new events; passing `since` also applies corrections.

    Events in this run with a malformed clock are written to the audit table `malformed_clocks`. If a game's date
    moved across the `since` boundary, the run starts early enough to cover both dates.
    """
    table = warehouse.table(STAGED_PLAYS)
    partition_index = GameFolders(warehouse)
    with _begin_increment(
        table, since and partition_index.clean_cut(since)
    ) as increment:
        raw = _deduplicate_across_folders(
            partition_index,
            filter_from_date(partition_index.lake.read(), increment.first),
        )
        if increment.replaces:
            _restage(table, staging.stage_plays(raw), increment.first)
        else:
            _append_new_events(table, partition_index, raw)
        if malformed_count := warehouse.save(
            AUDIT, "malformed_clocks", staging.malformed_clocks(raw)
        ).count():
            log.warning(
                "%d events have a malformed clock and are staged without one",
                malformed_count,
            )
    return table.read()


def read_staged_events(
    table: Table, partition_index: GameFolders, games: KeyLookup
) -> DataFrame:
    """Read the staged events for `games`, scanning only the dates ever recorded for them in the partition index."""
    partitions = materialize(
        partition_index.noted(games).withColumnRenamed("season", "season_id")
    )
    return lookup_stored_rows(table, partitions, games.named("game_id"))


def build_possession_flags(
    warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Flag staged events, overwriting entire date partitions because an event's flags depend on its whole game."""
    table = warehouse.table(POSSESSION_FLAGS)
    staged_table = warehouse.table(STAGED_PLAYS)
    with _begin_increment(
        table, since and GameFolders(warehouse).clean_cut(since)
    ) as increment:
        games = staging.sequence_by_file_and_game(
            filter_from_date(
                staged_table.read(
                    _season_partitions_from(staged_table, increment.first)
                ),
                increment.first,
            )
        )
        table.replace(
            possession_flags(games),
            _partitions_to_replace(table, increment),
            layout_after_windows(games),
        )
    return table.read()


def build_standings(warehouse: Warehouse) -> DataFrame:
    """Rebuild and overwrite the entire standings table."""
    table = warehouse.table(STANDINGS)
    table.replace(season_standings(warehouse.table(STAGED_GAMELOGS).read()))
    return table.read()


def seed_staged_gamelogs(warehouse: Warehouse, gamelogs: DataFrame) -> None:
    """Load the staged box scores directly from the feed, for a warehouse without a raw layer."""
    warehouse.table(STAGED_GAMELOGS).replace(
        with_null_fetched_at(staging.stage_gamelog_feed(gamelogs))
    )


def seed_staged_plays(
    warehouse: Warehouse, gamelogs: DataFrame, plays: DataFrame
) -> None:
    """Load the staged plays directly from the feeds, for a warehouse without a raw layer."""
    partitioned = partition_games(plays, index_games(gamelogs))
    GameFolders(warehouse).note(partitioned.folders)
    warehouse.table(STAGED_PLAYS).replace(
        staging.stage_plays(partitioned.events), layout=as_read
    )


def _begin_increment(
    table: Table, since: date | None, counted: Column | None = None
) -> AbstractContextManager[Increment]:
    start_date = since or high_water_mark(table, where=counted) or date.min
    return resumable(table, Increment(start_date, replaces=since is not None))


def _date_partitions_from(table: Table, start_date: date) -> list[Partition]:
    return [
        partition
        for partition in table.partitions()
        if partition.game_date >= start_date.isoformat()
    ]


def _partitions_to_replace(table: Table, increment: Increment) -> list[Partition]:
    """Return the partitions to clear even if the run has no rows for them. High-water mark runs clear none."""
    return _date_partitions_from(table, increment.first) if increment.replaces else []


def _season_partitions_from(table: Table, start_date: date) -> list[Partition]:
    start_season = season_of(start_date)
    return [
        partition
        for partition in table.partitions()
        if partition.season_id == start_season
        or is_later_season(partition.season_id, start_date)
    ]


def _deduplicate_across_folders(
    partition_index: GameFolders, raw: DataFrame
) -> DataFrame:
    """Keep only the earliest copy of any game that an external write duplicated across partitions."""
    multi_partition_games = partition_index.refiled()
    if multi_partition_games.isEmpty():
        return raw
    partitions = partition_index.stored(KeyLookup(multi_partition_games, ["gameid"]))
    return raw.join(
        materialize_lookup(partitions.subtract(get_earliest_partitions(partitions))),
        GAME_PARTITION_COLUMNS,
        "left_anti",
    )


def _append_new_events(
    table: Table, partition_index: GameFolders, raw: DataFrame
) -> None:
    """Stage and append events that are not yet in the table.

    Previously staged games are compared by event key only, and just those with new events are shuffled in full.
    Games with no staged events are written without repartitioning.
    """
    plays = staging.stage_plays(raw)
    if table.partitions():
        existing_events = read_staged_events(
            table, partition_index, KeyLookup(raw, ["gameid"])
        )
        existing_games = build_key_lookup(existing_events, ["game_id"])
        new_events = plays.join(existing_games, "game_id", "left_semi").join(
            existing_events, list(EVENT_KEY), "left_anti"
        )
        if (updated_games := KeyLookup(new_events, ["game_id"])).count:
            append_new_rows(
                table,
                updated_games.pick(plays),
                EVENT_KEY,
                updated_games.pick(existing_events),
            )
        plays = plays.join(existing_games, "game_id", "left_anti")
    table.append(plays, as_read)


def _restage(table: Table, plays: DataFrame, since: date) -> None:
    """Overwrite season partitions from `since` onward, preserving earlier rows in the season that contains it."""
    affected_partitions = _season_partitions_from(table, since)
    boundary_partitions = [
        partition
        for partition in affected_partitions
        if partition.season_id == season_of(since)
    ]
    if boundary_partitions:
        in_boundary_season = F.col("season_id") == season_of(since)
        retained_rows = table.read(boundary_partitions).filter(
            F.col("game_date") < since.isoformat()
        )
        table.rewrite(
            retained_rows.unionByName(plays.filter(in_boundary_season)),
            boundary_partitions,
            as_read,
        )
        plays = plays.filter(~in_boundary_season)
    table.replace(plays, set(affected_partitions) - set(boundary_partitions), as_read)
