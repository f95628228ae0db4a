"""Top-N point-in-interval join that avoids exploding each interval into one row per position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.versions import top_n_per_key

_RANGE_KEY = ["_level", "_index"]


def join_top_covering_intervals(
    positions: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Join each position to a small superset of its top `n` covering intervals per `group_cols` group.

    `positions` has `key_cols`, a zero-based `position`, and `length`, an upper bound on that key's interval lengths.
    `intervals` has `key_cols`, `first` (inclusive) and `end` (exclusive).

    Each interval is decomposed into dyadic ranges (aligned, with power-of-two lengths), at most two per level.
    Each range keeps its top intervals, and each position joins to the one range per level that contains it. The
    cost per row is therefore logarithmic in the length, regardless of how many intervals overlap.
    """
    first, end = F.col("first"), F.col("end")
    interval_levels = intervals.filter(first < end).withColumn(
        "_level", _explode_levels(end - first)
    )
    low = -F.expr("shiftright(-first, _level)")
    high = F.expr("shiftright(`end`, _level)")
    boundary_indices = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    ranges = (
        interval_levels.filter(low < high)
        .withColumn("_index", F.explode(boundary_indices))
        .drop("first", "end")
    )
    top_intervals = top_n_per_key(
        ranges, [*key_cols, *_RANGE_KEY, *group_cols], order_by, n
    )

    probes = positions.withColumn("_level", _explode_levels(F.col("length")))
    return (
        probes.withColumn("_index", F.expr("shiftright(position, _level)"))
        .join(top_intervals, [*key_cols, *_RANGE_KEY])
        .drop(*_RANGE_KEY)
    )


def _explode_levels(length: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))
