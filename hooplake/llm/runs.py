"""Append-only sorted runs with LSM-style tiered compaction.

Each batch adds one run. When `fanout` runs cover the same number of batches, they are merged into one run at the
next level. After n batches there are O(log n) runs, and each row has been rewritten O(log n) times. All runs share
the same bucketing and sort order, so joining two of them is a sort-merge join without a shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hooplake.llm.storage import (
    MaterializedTable,
    read_bucketed,
    shuffle_partitions,
    materialize_bucketed,
)
from hooplake.sources.folders import Folder

_MANIFEST = "_run.json"


@dataclass(frozen=True)
class Run:
    """The sorted rows of consecutive batches, and the names of other tables committed with them.

    `written` is set if this process created the run and may delete it.
    """

    first_batch: int
    batches: int
    attached: list[str]
    rows: DataFrame
    written: MaterializedTable | None = None


class SortedRuns:
    """The sorted runs in a folder, oldest first. Supports only one writer at a time.

    A run is committed once its manifest is written, so an interrupted job leaves the previous state intact. Runs
    superseded by compaction are deleted if this instance wrote them, and ignored otherwise.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], fanout: int = 2
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._folder = folder
        self._key = list(key)
        self._fanout = fanout
        self.buckets = shuffle_partitions(spark)
        self.runs: list[Run] = []

        committed_folders = [
            child
            for child in Folder(spark, folder).children()
            if child.child(_MANIFEST).exists()
        ]
        manifests = [
            json.loads(child.read_text(_MANIFEST)) | {"path": child.path}
            for child in committed_folders
        ]
        for run in sorted(
            manifests, key=lambda run: (run["first_batch"], -run["batches"])
        ):
            if run["first_batch"] == self.batches:
                self.buckets = run["buckets"]
                df = read_bucketed(
                    spark,
                    run["path"],
                    StructType.fromJson(run["schema"]),
                    key,
                    self.buckets,
                )
                self.runs.append(
                    Run(run["first_batch"], run["batches"], run["attached"], df)
                )

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return sum(run.batches for run in self.runs)

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the bucketing of the runs."""
        return df.repartition(self.buckets, *self._key)

    def write(self, bucketed_df: DataFrame) -> MaterializedTable:
        """Write an uncommitted run from a DataFrame already partitioned to match the runs."""
        return materialize_bucketed(
            bucketed_df, "run", self._key, self.buckets, self._folder
        )

    def commit(self, table: MaterializedTable, *attached: str) -> None:
        """Atomically commit a written run as the next batch, together with the names of its attached tables."""
        self.runs.append(self._publish(table, self.batches, 1, list(attached)))

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact full levels, cascading across levels in one write. `combine` may aggregate rows with equal keys."""
        num_runs, num_batches = 1, self.runs[-1].batches
        while [run.batches for run in self.runs[:-num_runs]].count(
            num_batches
        ) >= self._fanout - 1:
            num_runs, num_batches = (
                num_runs + self._fanout - 1,
                num_batches * self._fanout,
            )
        if num_runs == 1:
            return
        source_runs = self.runs[-num_runs:]
        table = self.write(
            combine(
                self.bucketed(
                    reduce(DataFrame.unionByName, (run.rows for run in source_runs))
                )
            )
        )
        attached = [name for run in source_runs for name in run.attached]
        self.runs[-num_runs:] = [
            self._publish(table, source_runs[0].first_batch, num_batches, attached)
        ]
        for run in source_runs:
            if run.written:
                run.written.discard()

    def _publish(
        self,
        table: MaterializedTable,
        first_batch: int,
        num_batches: int,
        attached: list[str],
    ) -> Run:
        manifest = {
            "first_batch": first_batch,
            "batches": num_batches,
            "attached": attached,
            "buckets": self.buckets,
        }
        table.folder.write_text(
            _MANIFEST, json.dumps(manifest | {"schema": table.rows.schema.jsonValue()})
        )
        return Run(first_batch, num_batches, attached, table.rows, table)
