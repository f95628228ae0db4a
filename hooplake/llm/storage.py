"""Intermediate tables in shared storage that truncate lineage, survive executor loss and are smaller than checkpoints."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hooplake.functions.sql_text import quote_literal
from hooplake.session import scoped_settings, scratch_folder
from hooplake.sources.folders import Folder

_WRITE_SETTINGS = {
    # Shuffle files are unused once the table is written, so clean them up without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins use the existing order of sorted buckets instead of sorting them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Spark 4.1 plans a union of bucketed scans as if it preserved bucketing, but executes it as a concatenation.
    "spark.sql.unionOutputPartitioning": "false",
}
# Rows can be megabytes each, so the writer initially checks its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class MaterializedTable:
    """A table that this process wrote to a new folder. When used as a context manager, it is deleted on exit."""

    rows: DataFrame
    folder: Folder

    def discard(self) -> None:
        """Delete the table's files. DataFrames that read them must not be evaluated afterwards."""
        self.folder.system.delete(self.folder.hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the user has configured a size.

    Tasks process 1-2 MB of text at a time, so Spark's 64 MB default would only tie up off-heap and worker memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def materialize_table(
    df: DataFrame, name: str, parent: str | None = None
) -> MaterializedTable:
    """Materialize `df` as Parquet in a new folder under `parent`, which defaults to the shared scratch folder."""
    spark = df.sparkSession
    folder = _new_folder(spark, name, parent)
    with scoped_settings(spark, _WRITE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return MaterializedTable(spark.read.schema(df.schema).parquet(folder.path), folder)


def materialize_bucketed(
    df: DataFrame,
    name: str,
    key: Sequence[str],
    num_buckets: int,
    parent: str | None = None,
) -> MaterializedTable:
    """Like `materialize_table`, but bucketed and sorted by `key`, so joining or grouping on it needs no shuffle.

    Input that is already partitioned to match the bucketing produces one file per bucket.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, name, parent)
    table_name = _temp_table_name()
    with scoped_settings(spark, _WRITE_SETTINGS):
        writer = df.write.format("parquet").options(
            path=folder.path, **_PARQUET_OPTIONS
        )
        writer.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(table_name)
    return MaterializedTable(_detach_from_catalog(spark, table_name), folder)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by `materialize_bucketed` with the same `key` and `num_buckets`."""
    table_name = _temp_table_name()
    columns = ", ".join(key)
    bucket_spec = (
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS"
    )
    location = quote_literal(Folder(spark, path).path)
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION {location}"
    )
    return _detach_from_catalog(spark, table_name)


def _new_folder(spark: SparkSession, name: str, parent: str | None) -> Folder:
    return Folder(
        spark,
        (
            scratch_folder(spark, name)
            if parent is None
            else f"{parent}/{name}-{uuid.uuid4().hex}"
        ),
    )


def _temp_table_name() -> str:
    return f"sorted_{uuid.uuid4().hex}"


def _detach_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    """Load an external table as a DataFrame and drop its catalog entry.

    Bucketing can only be declared through the catalog. The DataFrame's bucket spec and the files survive the drop.
    """
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df
