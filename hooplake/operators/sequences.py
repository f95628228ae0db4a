"""Skew-tolerant window functions over ordered groups of any size.

A window partitioned by game or team sends each group to one task. That is optimal for typical groups, but
stalls the job when a bad id accounts for a third of the table. `Sequences` first counts the rows per group,
reading only the key columns, and then handles two cases separately:

* Regular groups (`short`) are shuffled once by key. Deduplication, joins on the key, every window and any
  later aggregation by the key all reuse that shuffle. The row count also sets its number of partitions.
* Skewed groups (`long`), if any, are range-partitioned into contiguous splits. Windows run within each
  split, and the boundary rows or partial aggregates it needs from other splits are supplied separately.

Both paths give exactly the same result as a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hooplake.operators.joins import broadcast_if_small
from hooplake.operators.versions import top_n_per_key
from hooplake.session import materialize, max_task_rows, shuffle_tasks

MAX_SPLITS = 20_000

_SPLIT_COLUMN = "_piece"
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class GroupStats:
    """The total row count, the row count of the largest group, and the number of groups."""

    rows: int
    longest: int
    groups: int


def fixed_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count that bounds the rows per task, or None to let Spark choose.

    Spark sizes partitions by compressed bytes, so a task can receive millions of narrow rows that need many times
    that much memory to sort. The choice is left to Spark only when one task per core is enough.
    """
    tasks = shuffle_tasks(spark, row_count)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def dealt_out(df: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition `df` by `keys` into `tasks` partitions, letting Spark choose the number if `tasks` is None."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


@dataclass(frozen=True)
class _SkewedGroups:
    """The keys and count of the groups over the per-task row limit, and the number of splits to use for them."""

    keys: DataFrame
    count: int
    pieces: int


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and sorted by `order` within each group.

    `order` must uniquely identify the rows of a group by the time a window is applied.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    short: DataFrame
    long: DataFrame | None = None
    census: _SkewedGroups | None = None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        together: Sequence[str] = (),
        superset: DataFrame | None = None,
        size: GroupStats | None = None,
        deal: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Sequences:
        """Group `df` by `keys`. This shuffles the data, so filter rows and derive narrow columns beforehand.

        `together` names columns that are constant within a group. Regular groups are partitioned by them, so
        the same shuffle can also lay out the rows for writing. If `df` was filtered from a `superset`, that is
        counted instead, which avoids scanning the filter columns twice. Passing precomputed statistics as
        `size` skips the count if the largest group fits in one task. When there are more tasks than cores, the
        `deal` function replaces hash partitioning; it must repartition by columns in `together`.
        """
        spark, keys, order_by = df.sparkSession, (*together, *keys), tuple(order_by)
        row_limit = max_task_rows(spark)
        partition_cols = together or keys
        stats_source = df if superset is None else superset
        group_sizes = stats_source.groupBy(*keys).count()
        agg_exprs = (
            F.zeroifnull(F.sum("count")),
            F.zeroifnull(F.max("count")),
            F.count("*"),
        )
        size = size or GroupStats(*group_sizes.agg(*agg_exprs).first())
        # Allow for one extra row per group from a later join.
        tasks = fixed_task_count(spark, size.rows + size.groups)
        repartition = (
            deal
            if deal and tasks
            else partial(dealt_out, keys=partition_cols, tasks=tasks)
        )
        if size.longest <= row_limit:
            return cls(keys, order_by, repartition(df), tasks=tasks)

        skewed_sizes = materialize(group_sizes.filter(F.col("count") > row_limit))
        num_skewed_groups, num_skewed_rows = skewed_sizes.agg(
            F.count("*"), F.sum("count")
        ).first()
        skewed_keys = broadcast_if_small(skewed_sizes.select(*keys), num_skewed_groups)
        num_splits = min(
            max(
                math.ceil(num_skewed_rows / row_limit),
                spark.sparkContext.defaultParallelism,
            ),
            MAX_SPLITS,
        )
        regular, skewed = (
            df.join(skewed_keys, list(keys), how).select(*df.columns)
            for how in ("anti", "semi")
        )
        return cls(
            keys,
            order_by,
            repartition(regular),
            skewed,
            _SkewedGroups(skewed_keys, num_skewed_groups, num_splits),
            tasks,
        )

    def rows(self) -> DataFrame:
        """Return the regular and skewed groups as one DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(_SPLIT_COLUMN))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply an order-independent, key-preserving function: a filter, projection or finer-grained aggregation."""
        return replace(
            self,
            short=func(self.short),
            long=None if self.long is None else func(self.long),
        )

    def keep(self, *cols: str) -> Sequences:
        """Select only `cols` and the key and order columns, so skewed groups are cheaper to materialize."""
        unused_cols = set(self.short.columns) - {*self.keys, *self.order, *cols}
        return self.transform(lambda df: df.drop(*unused_cols))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add or replace columns that depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def distinct(self, *tiebreakers: str) -> Sequences:
        """Deduplicate on the key and order columns. Duplicates must be identical or resolved by `tiebreakers`.

        Regular groups are sorted to make duplicates adjacent, which is several times cheaper than aggregating wide
        rows. Duplicates may be the cause of the skew, so skewed groups are deduplicated map-side before any shuffle.
        """
        sort_key = F.struct(*self.order)
        dedup_cols = [*self.keys, *self.order]
        previous_key = F.lag(sort_key).over(
            self._window().orderBy(*self.order, *tiebreakers)
        )
        flagged = self.short.withColumn("_is_copy", sort_key.eqNullSafe(previous_key))
        skewed = (
            None
            if self.long is None
            else top_n_per_key(self.long, dedup_cols, tiebreakers or dedup_cols)
        )
        return replace(
            self, short=flagged.filter(~F.col("_is_copy")).drop("_is_copy"), long=skewed
        )

    def ordered_by(self, *order_by: str) -> Sequences:
        """Return the same groups with a different sort order."""
        return replace(
            self.transform(lambda df: df.drop(_SPLIT_COLUMN)), order=order_by
        )

    def join(self, lookup: DataFrame) -> Sequences:
        """Inner join with a narrow lookup that has at most one row per group.

        The lookup is co-partitioned with the groups, so each task holds only its own partition and preserves row order.
        Spark would otherwise broadcast the whole lookup, or reshuffle the groups into a few large partitions.
        """
        join_keys = list(self.keys)
        build_side = (
            dealt_out(lookup, join_keys, self.tasks).hint("shuffle_hash")
            if self.tasks
            else lookup
        )
        joined = replace(self, short=self.short.join(build_side, join_keys))
        if self.long is None:
            return joined
        skewed_lookup = lookup.join(self.census.keys, join_keys, "left_semi")
        return replace(
            joined,
            long=self.long.join(
                broadcast_if_small(skewed_lookup, self.census.count), join_keys
            ),
        )

    def with_totals(self, **aggregates: Column) -> Sequences:
        """Add group-level aggregates to every row."""
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        regular = self.short.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=regular)
        splits = self._pieces()
        totals = splits.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        totals = broadcast_if_small(materialize(totals), self.census.count)
        return replace(self, short=regular, long=splits.join(totals, list(self.keys)))

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        behind: int = 0,
        ahead: int = 0,
    ) -> Sequences:
        """Add window columns that read at most `behind` preceding rows and `ahead` following rows."""
        regular = self.short.withColumns(dict(columns(self._window())))
        if self.long is None:
            return replace(self, short=regular)
        splits = self._pieces()
        padded = splits.withColumn(_OVERLAP_COLUMN, F.lit(False)).unionByName(
            self._borrow(splits, behind, ahead)
        )
        skewed = padded.withColumns(dict(columns(self._window(_SPLIT_COLUMN)))).filter(
            ~F.col(_OVERLAP_COLUMN)
        )
        return replace(self, short=regular, long=skewed.drop(_OVERLAP_COLUMN))

    def with_running_sums(self, **values: Column) -> Sequences:
        """Add cumulative sums within each group, including the current row. Values must be non-null."""
        return self._scan(
            values,
            last_row=Window.currentRow,
            running=F.sum,
            summary=F.sum,
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def with_running_minima(self, **values: Column) -> Sequences:
        """Add cumulative minima within each group, including the current row."""
        return self._scan(
            values,
            last_row=Window.currentRow,
            running=F.min,
            summary=F.min,
            combine=F.least,
        )

    def with_previous(self, **values: Column) -> Sequences:
        """Add the last non-null value of each expression before the current row."""
        return self._scan(
            values,
            last_row=-1,
            running=lambda value: F.last(value, ignorenulls=True),
            summary=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
        )

    def with_run_numbers(self, output_col: str, *run_cols: str) -> Sequences:
        """Number the runs of consecutive rows with equal `run_cols`, starting at 1 (gaps and islands)."""
        run_key = F.struct(*run_cols)
        flagged = self.with_neighbours(
            lambda window: {
                output_col: (~run_key.eqNullSafe(F.lag(run_key).over(window))).cast(
                    "int"
                )
            },
            behind=1,
        )
        return flagged.with_running_sums(**{output_col: F.col(output_col)})

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _pieces(self) -> DataFrame:
        """Return the skewed groups with split ids. Range bounds are sampled, so the ids must be materialized."""
        if _SPLIT_COLUMN in self.long.columns:
            return self.long
        partitioned = self.long.repartitionByRange(
            self.census.pieces, *self.keys, *self.order
        )
        return materialize(
            partitioned.withColumn(_SPLIT_COLUMN, F.spark_partition_id())
        )

    def _borrow(self, splits: DataFrame, behind: int, ahead: int) -> DataFrame:
        """Replicate each split's boundary rows to the other splits whose window frames include them."""
        overlap = max(behind, ahead)
        window = self._window(_SPLIT_COLUMN)
        is_boundary = (
            F.lag(_SPLIT_COLUMN, overlap).over(window).isNull()
            | F.lead(_SPLIT_COLUMN, overlap).over(window).isNull()
        )
        target_splits = F.collect_set(_SPLIT_COLUMN).over(
            self._window().rowsBetween(-ahead, behind)
        )
        boundary_rows = (
            splits.withColumn(_OVERLAP_COLUMN, is_boundary)
            .filter(F.col(_OVERLAP_COLUMN))
            .withColumn("_seen_by", target_splits)
        )
        other_splits = F.array_except("_seen_by", F.array(_SPLIT_COLUMN))
        return materialize(
            boundary_rows.withColumn(_SPLIT_COLUMN, F.explode(other_splits)).drop(
                "_seen_by"
            )
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        last_row: int,
        running: Callable[[Column], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Run a prefix scan over each group, seeding each split with the partial aggregates of preceding splits."""
        running_window = self._window().rowsBetween(Window.unboundedPreceding, last_row)
        regular = self.short.withColumns(
            {
                name: running(value).over(running_window)
                for name, value in values.items()
            }
        )
        if self.long is None:
            return replace(self, short=regular)

        splits = self._pieces()
        split_key = [*self.keys, _SPLIT_COLUMN]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SPLIT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_aggs = splits.groupBy(split_key).agg(
            *(summary(values[name]).alias(name) for name in values)
        )
        prefix_struct = F.struct(
            *(running(F.col(name)).over(prefix_window).alias(name) for name in values)
        )
        prefixes = materialize(
            partial_aggs.select(*split_key, prefix_struct.alias("_carried"))
        )
        prefixes = broadcast_if_small(prefixes, self.census.count + self.census.pieces)

        split_window = self._window(_SPLIT_COLUMN).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        output_exprs = {
            name: combine(running(value).over(split_window), F.col("_carried")[name])
            for name, value in values.items()
        }
        skewed = (
            splits.join(prefixes, split_key).withColumns(output_exprs).drop("_carried")
        )
        return replace(self, short=regular, long=skewed)
