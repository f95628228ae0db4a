"""Small-file compaction for the play-by-play lake, whose partitions fragment as small batches are appended."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.ingest.game_folders import GameFolders
from hooplake.ingest.transit import serialize_events, deserialize_events
from hooplake.operators.joins import broadcast_if_small
from hooplake.schemas import LAKE_PARTITION_COLUMNS
from hooplake.session import materialize
from hooplake.sources.tables import Table
from hooplake.sources.warehouse import EVENTS_PER_FILE, RAW_PLAYS, Warehouse

# Bucket width for action numbers and IDs. A game's events in the same bucket go to the same file, so only
# abnormally long games are split across files.
_NUMBER_SPAN = 2048


class CompactionError(RuntimeError):
    """Raised when the rewritten event counts don't match the originals. The lake is left unchanged."""


def get_partition_sizes(table: Table) -> DataFrame:
    """Count the data files and events in each partition without decoding any data columns."""
    events = table.spark.table(table.name).select(
        *LAKE_PARTITION_COLUMNS, F.col("_metadata.file_name").alias("file")
    )
    per_file = events.groupBy(*LAKE_PARTITION_COLUMNS, "file").count()
    return per_file.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("count").alias("events")
    )


def compact(warehouse: Warehouse, events_per_file: int = EVENTS_PER_FILE) -> DataFrame:
    """Rewrite the partitions that have more files than their event count requires.

    Returns one row per lake partition, with its game count, event count and file counts before and after.
    """
    table = warehouse.table(RAW_PLAYS)
    sizes_before = materialize(get_partition_sizes(table))
    target_sizes = sizes_before.withColumn(
        "needed", F.ceil(F.col("events") / events_per_file)
    )
    _rewrite_partitions(table, target_sizes.filter(F.col("files") > F.col("needed")))
    GameFolders(warehouse).compact()

    game_counts = (
        table.read()
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(F.count_distinct("gameid").alias("games"))
    )
    sizes_after = get_partition_sizes(table).withColumnRenamed("files", "files_after")
    report = game_counts.join(sizes_after, list(LAKE_PARTITION_COLUMNS)).join(
        sizes_before.select(
            *LAKE_PARTITION_COLUMNS, F.col("files").alias("files_before")
        ),
        list(LAKE_PARTITION_COLUMNS),
    )
    return report.select(
        *LAKE_PARTITION_COLUMNS, "games", "events", "files_before", "files_after"
    )


def _rewrite_partitions(table: Table, fragmented: DataFrame) -> None:
    partitions = table.partitions_of(fragmented)
    if not partitions:
        return
    num_files = fragmented.agg(F.sum("needed")).first()[0]
    # One task per output file; hash partitioning would give some tasks several files.
    # The global window is safe because its size is bounded by the number of date partitions.
    first_task = (
        F.sum("needed").over(Window.orderBy(*LAKE_PARTITION_COLUMNS)) - F.col("needed")
    ).alias("first_task")
    task_ranges = broadcast_if_small(
        fragmented.select(*LAKE_PARTITION_COLUMNS, "needed", first_task),
        len(partitions),
    )

    def repartition_by_file(events: DataFrame) -> DataFrame:
        buckets = (
            F.floor(F.col(col_name) / _NUMBER_SPAN)
            for col_name in ("actionnumber", "actionid")
        )
        task_id = F.col("first_task") + F.pmod(
            F.xxhash64("gameid", *buckets), F.col("needed")
        )
        assigned = events.join(task_ranges, list(LAKE_PARTITION_COLUMNS)).withColumn(
            "task", task_id.cast("int")
        )
        return deserialize_events(
            serialize_events(assigned, "task").repartitionById(num_files, "task")
        )

    def validate_row_counts(rewritten: DataFrame) -> None:
        actual_counts = rewritten.groupBy(*LAKE_PARTITION_COLUMNS).count()
        if (
            not fragmented.select(*LAKE_PARTITION_COLUMNS, "events")
            .subtract(actual_counts)
            .isEmpty()
        ):
            raise CompactionError(f"Event counts changed while compacting {table.name}")

    table.rewrite(
        table.read(partitions), partitions, repartition_by_file, validate_row_counts
    )
