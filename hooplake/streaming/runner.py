"""Helpers for reading file streams and running jobs until all available input is processed.

Each job's checkpoint is stored in its warehouse and tracks the processed files. After a failure, Spark replays
the uncommitted batch, so every batch handler must be idempotent.

Late rows must never be dropped, which rules out watermarks. Per-row state is therefore kept in partitioned
tables, where each batch reads only the relevant subset, rather than in a state store that would grow without
bound. Only low-cardinality aggregates use streaming state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hooplake.schemas import Columns, ddl
from hooplake.session import scoped_settings
from hooplake.sources.tables import TableSpec
from hooplake.sources.warehouse import Warehouse

# Takes a micro-batch and its batch ID, which starts at 0 and is stable across replays.
BatchHandler = Callable[[DataFrame, int], None]

# Split a large backlog into batches of this size, so that only one batch is reprocessed after a failure.
MAX_BATCH_BYTES = 256 * 2**30

# Rows are pre-aggregated before the state store, so a few partitions are enough for low-cardinality keys.
_STATE_PARTITIONS = 4


def read_parquet_stream(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read the Parquet files under `path` recursively as a stream. Files must be immutable once written."""
    reader = spark.readStream.schema(ddl(schema)).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


def run_available_batches(
    warehouse: Warehouse, job_name: str, stream_df: DataFrame, handler: BatchHandler
) -> None:
    """Call `handler` on each micro-batch of the job's unprocessed input, blocking until all are done."""
    _start_query(warehouse, job_name, stream_df.writeStream, handler).awaitTermination()


def run_streaming_aggregate(
    warehouse: Warehouse, layer: str, table_name: str, totals_df: DataFrame
) -> DataFrame:
    """Write a low-cardinality streaming aggregate to a table, fully overwriting it on every batch."""
    table = warehouse.table(TableSpec(layer, table_name, dict(totals_df.dtypes)))
    with scoped_settings(
        totals_df.sparkSession, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        writer = totals_df.writeStream.outputMode("complete")
        query = _start_query(
            warehouse, table_name, writer, lambda batch_df, _: table.replace(batch_df)
        )
    query.awaitTermination()
    return table.read()


def _start_query(
    warehouse: Warehouse, job_name: str, writer: DataStreamWriter, handler: BatchHandler
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but table writes rely on it to size their files.
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    checkpoint = f"{warehouse.root}/checkpoints/{job_name}"
    return (
        writer.foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint)
    )
