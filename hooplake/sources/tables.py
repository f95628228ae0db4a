"""Catalog tables backed by plain Parquet or CSV directories, with retry-safe writes.

Reads go through the catalog, so filters on partition columns prune the directories that are listed. Each table
supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import namedtuple
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.sql_text import quote_identifier, quote_literal
from hooplake.schemas import Columns, ddl
from hooplake.session import observe_metric, scoped_settings, limit_split_size
from hooplake.sources.folders import Folder
from hooplake.sources.journal import JournalEntry, Journal

Partition = tuple[str, ...]
Layout = Callable[[DataFrame], DataFrame]

# A task that writes to more partitions than this falls back to sorting its remaining rows by partition.
_MAX_OPEN_FILES = 16


def as_read(df: DataFrame) -> DataFrame:
    """No-op layout for rows that are already grouped by table partition and can be written without a shuffle."""
    return df


def in_order(df: DataFrame) -> DataFrame:
    """Like `as_read`, but also skips the sort. Each task's rows must already be in the table's `sort_by` order."""
    return df


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and file layout. Partition columns must never be null or empty.

    Within a partition, rows with the same `cluster_by` values are colocated in a few files, each sorted by `sort_by`.
    """

    layer: str
    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def data_columns(self) -> Columns:
        """The columns stored in the data files. Partition columns are encoded in the directory names."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partition_by
        }


class Table:
    """An external catalog table. The constructor registers it and any existing partitions if needed."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        location: str,
        journals: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location
        self._journals = journals
        self._partition = namedtuple("Partition", spec.partition_by)
        if not spark.catalog.tableExists(name):
            self._register()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, with columns in declared order."""
        df = self.spark.table(self.name).select(*self.spec.columns)
        if partitions is None:
            return df
        if not partitions:
            return df.limit(0)
        partition_key = F.concat_ws("/", *self.spec.partition_by)
        return df.filter(
            partition_key.isin(sorted("/".join(partition) for partition in partitions))
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog, as named tuples of strings."""
        return {
            self._partition(
                *(unquote(segment.split("=", 1)[1]) for segment in path.split("/"))
            )
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions in `df`. Their count is bounded by the date range, not the data volume."""
        partition_df = df.select(
            *(F.col(column).cast("string") for column in self.spec.partition_by)
        )
        return {
            self._partition(*values) for values in partition_df.distinct().collect()
        }

    def discover(self) -> None:
        """Recover partitions and refresh the table so that externally written files become queryable."""
        if self.spec.partition_by and Folder(self.spark, self.location).exists():
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Append rows to the table."""
        with self.journal("appends").entry() as entry:
            entry.declare("append")
            self._insert(df, overwrite=False, layout=layout)

    def overwrite_partitions(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert(df, overwrite=True, layout=layout)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`. Those that get no rows are truncated."""
        if partitions is None:
            partitions = self.partitions() if self.spec.partition_by else ()
        if not partitions:
            self.overwrite_partitions(df, layout)
            return
        # Collect the written partitions as an observed metric, so that the DataFrame is evaluated only once.
        partition_values = F.array(
            *(F.col(column).cast("string") for column in self.spec.partition_by)
        )
        output_df, get_written = observe_metric(
            (layout or self._balanced)(df), F.collect_set(partition_values)
        )
        self.overwrite_partitions(
            output_df, in_order if layout is in_order else as_read
        )
        self.overwrite_with_nothing(
            set(partitions) - set(map(tuple, get_written() or ()))
        )

    def overwrite_with_nothing(self, partitions: Collection[Partition]) -> None:
        """Truncate and drop partitions. A dynamic overwrite cannot, as it skips partitions with no input rows."""
        nulls = ", ".join("NULL" for _ in self.spec.data_columns)
        for partition in partitions:
            values = zip(self.spec.partition_by, partition)
            clause = ", ".join(
                f"{quote_identifier(column)} = {quote_literal(value)}"
                for column, value in values
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({clause}) SELECT {nulls} WHERE false"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({clause})"
            )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        layout: Layout | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like `replace`, but safe when `df` reads from the partitions being overwritten.

        The rows are staged in the journal first. `verify` can validate the staged rows and raise to abort.
        """
        with self.journal("rewrites").entry() as entry:
            with limit_split_size(df.sparkSession):
                self._conformed(df).write.parquet(entry.rows_path)
            staged_df = self._saved_rows(entry)
            if verify:
                verify(staged_df)
            entry.declare(sorted(partitions))
            self.replace(staged_df, partitions, layout)

    def recover(self) -> Table:
        """Replay interrupted rewrites and register files left by interrupted appends. Jobs call this first."""
        for entry in self.journal("rewrites").unfinished():
            self.replace(
                self._saved_rows(entry),
                {self._partition(*values) for values in entry.intent()},
            )
            entry.settle()
        for entry in self.journal("appends").unfinished():
            self.discover()
            entry.settle()
        return self

    def journal(self, operation: str) -> Journal:
        """Return this table's journal for the given type of write operation."""
        return Journal(Folder(self.spark, f"{self._journals}/{operation}"))

    def _register(self) -> None:
        spec = self.spec
        location_exists = Folder(self.spark, self.location).exists()
        options = {**spec.options, "partitionOverwriteMode": "dynamic"}
        options_sql = ", ".join(
            f"{name} {quote_literal(value)}" for name, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({ddl(spec.columns)}) USING {spec.file_format} OPTIONS ({options_sql}) "
            f"{partition_clause} LOCATION {quote_literal(self.location)}"
        )
        if location_exists:
            self.discover()

    def _saved_rows(self, entry: JournalEntry) -> DataFrame:
        return self.spark.read.schema(ddl(self.spec.columns)).parquet(entry.rows_path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema in catalog column order, since `insertInto` resolves columns by position."""
        names = (*self.spec.data_columns, *self.spec.partition_by)
        return df.selectExpr(
            *(f"CAST(`{name}` AS {self.spec.columns[name]}) `{name}`" for name in names)
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split into evenly sized files."""
        return df.hint("rebalance", *self.spec.partition_by, *self.spec.cluster_by)

    def _insert(self, df: DataFrame, overwrite: bool, layout: Layout | None) -> None:
        spec = self.spec
        output_df = self._conformed((layout or self._balanced)(df))
        # Use a random attempt ID. By default all jobs stage their files under attempt 0, so a later append
        # would commit a killed job's files along with its own.
        settings = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        if layout is in_order:
            settings["spark.sql.maxConcurrentOutputFileWriters"] = str(_MAX_OPEN_FILES)
        elif spec.sort_by:
            output_df = output_df.sortWithinPartitions(
                *spec.partition_by, *spec.sort_by
            )
        if spec.partition_by:
            # Limit coalescing: opening a file in each of many small partitions costs more than their size suggests.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
        with scoped_settings(output_df.sparkSession, settings), limit_split_size(
            output_df.sparkSession
        ):
            output_df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)
