"""Append-only change tables, whose write cost scales with the batch size rather than the table size.

Changes are merged on read. To limit small files and stale rows, every 16th batch compacts level 0 into level 1,
every 256th compacts level 1 into level 2, and so on. Each row is therefore rewritten only a few times.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.schemas import Columns
from hooplake.sources.tables import Table, TableSpec

BATCHES_PER_LEVEL = 16


def change_table(
    layer: str, name: str, columns: Columns, sort_by: Sequence[str]
) -> TableSpec:
    """Build the spec for a change table, partitioned by compaction `level`."""
    return TableSpec(
        layer,
        name,
        {**columns, "level": "int"},
        partition_by=("level",),
        sort_by=tuple(sort_by),
    )


def append_changes(
    table: Table,
    df: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact and append a batch, then compact any levels that are due.

    `compact` must return the same result when input rows are duplicated. This makes it safe to replay a batch,
    or for a job to fail after copying a level to the next one but before truncating it.
    """
    table.append(compact(df).withColumn("level", F.lit(0)))
    level = 0
    while (batch_id + 1) % BATCHES_PER_LEVEL ** (level + 1) == 0:
        source_partitions = {(str(level),)} & table.partitions()
        level += 1
        table.append(
            compact(table.read(source_partitions).drop("level")).withColumn(
                "level", F.lit(level)
            )
        )
        table.overwrite_with_nothing(source_partitions)
