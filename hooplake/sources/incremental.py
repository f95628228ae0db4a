"""Idempotent incremental writes to partitioned tables, limited to the affected partitions."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import KeyLookup, build_key_lookup
from hooplake.session import materialize
from hooplake.sources.tables import Layout, Partition, Table


class Increment(NamedTuple):
    """The first game date of an incremental load, and whether it overwrites existing data from that date on."""

    first: date
    replaces: bool = False


def high_water_mark(
    table: Table,
    partitions: Collection[Partition] | None = None,
    column: str = "game_date",
    where: Column | None = None,
) -> Any:
    """Return the maximum of `column`, optionally filtered by `partitions` and `where`, or None if there is none.

    For `game_date`, the result is a date, and catalog metadata prunes the scan to the latest date or season with data.
    """

    def get_max_value(scan_partitions: Collection[Partition] | None) -> Any:
        df = table.read(scan_partitions)
        max_value = F.max(column)
        filtered_df = df if where is None else df.filter(where)
        return filtered_df.agg(
            max_value.try_cast("date") if column == "game_date" else max_value
        ).first()[0]

    partition_column = next(
        (
            name
            for name in ("game_date", "season_id")
            if name in table.spec.partition_by
        ),
        None,
    )
    if column != "game_date" or partition_column is None:
        return get_max_value(partitions)
    candidates = table.partitions() if partitions is None else partitions
    values = sorted(
        {getattr(partition, partition_column) for partition in candidates},
        key=lambda text: (len(text), text),
        reverse=True,
    )
    max_dates = (
        get_max_value(
            [
                partition
                for partition in candidates
                if getattr(partition, partition_column) == value
            ]
        )
        for value in values
    )
    return next(filter(None, max_dates), None)


@contextmanager
def resumable(table: Table, increment: Increment) -> Iterator[Increment]:
    """Journal an increment and yield it, extended to cover any interrupted runs.

    A run interrupted mid-commit may have written its last date but not its first, so relying on the high-water
    mark alone would permanently skip dates.
    """
    journal = table.journal("increments")
    unfinished_entries = journal.unfinished()
    intents = [
        (increment.first.isoformat(), increment.replaces),
        *(entry.intent() for entry in unfinished_entries),
    ]
    start_dates, overwrite_flags = zip(*intents)
    with journal.entry() as current_entry:
        current_entry.declare(intents[0])
        yield Increment(date.fromisoformat(min(start_dates)), any(overwrite_flags))
        for entry in unfinished_entries:
            entry.settle()


def lookup_stored_rows(
    table: Table, locations_df: DataFrame, keys: KeyLookup
) -> DataFrame:
    """Return the stored rows matching `keys`, scanning only the partitions and cluster values in `locations_df`.

    Files are sorted by clustering column and key, which enables data skipping within partitions. Cluster values
    are dates, which bounds the amount collected to the driver.
    """
    stored_df = table.read(table.partitions_of(locations_df) & table.partitions())
    for column in table.spec.cluster_by:
        stored_df = stored_df.filter(
            F.col(column).isin(
                [row[0] for row in locations_df.select(column).distinct().collect()]
            )
        )
    return keys.pick(stored_df)


def append_new_rows(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    stored_df: DataFrame | None = None,
) -> None:
    """Append the rows of `df` whose key is not in `stored_df`. `df` must be unique by key.

    By default, stored rows are looked up in the target partitions and clusters of `df`. Callers that know those from
    a narrow index can pass its `lookup_stored_rows` result to avoid materializing `df` before the write.
    """
    if stored_df is None:
        df = materialize(df.select(*table.spec.columns))
        stored_df = lookup_stored_rows(table, df, KeyLookup(df, key_columns[:1]))
    table.append(
        df.join(stored_df.select(*key_columns), list(key_columns), "left_anti")
    )


def find_partitions_with_keys(
    table: Table, df: DataFrame, key_columns: Sequence[str]
) -> set[Partition]:
    """Return the partitions that contain keys from `df`. Only the key columns are scanned."""
    return table.partitions_of(KeyLookup(df, key_columns).pick(table.read()))


def upsert(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    also_in: Collection[Partition] = (),
    layout: Layout | None = None,
) -> None:
    """Upsert `df`, replacing all stored rows with a matching key and inserting rows with new keys.

    Only the target partitions of `df` are rewritten. If a key may have moved between partitions, pass the result of
    `find_partitions_with_keys` as `also_in` to remove it from the old one. If `df` is already grouped by partition,
    the `as_read` layout avoids shuffling both the incoming and the unchanged rows.
    """
    existing_partitions = table.partitions()
    if not existing_partitions:
        table.overwrite_partitions(df, layout)
        return
    df = materialize(df.select(*table.spec.columns))
    affected_partitions = (table.partitions_of(df) & existing_partitions) | set(also_in)
    if affected_partitions:
        unchanged_df = table.read(affected_partitions).join(
            build_key_lookup(df, key_columns), list(key_columns), "left_anti"
        )
        table.rewrite(unchanged_df.unionByName(df), affected_partitions, layout)
    else:
        table.overwrite_partitions(df, layout)
