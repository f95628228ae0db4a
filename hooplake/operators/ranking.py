"""Dense ranks and row numbers computed without sorting an entire group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import materialize_lookup
from hooplake.session import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add a dense rank by descending `count_col` within each group. The group and count columns must be non-null.

    The window runs over the distinct counts only. These stay few however many rows are ranked, since
    k distinct counts require at least about k * k / 2 underlying records.
    """
    df = materialize(df)
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(count_col))
    distinct_counts = df.select(*group_cols, count_col).distinct()
    ranks = distinct_counts.withColumn(
        output_col, F.dense_rank().over(rank_window).cast("bigint")
    )
    return df.join(materialize_lookup(ranks), [*group_cols, count_col]).select(
        *df.columns, output_col
    )


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Sort `df` and add a global row number starting at 1.

    The sort is range-partitioned, and each partition is offset by the total size of the preceding ones. Only the
    partition sizes are collected to the driver.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), output_col: row_offset}
        )
    )
    sizes = dict(sorted_df.groupBy("_part").count().collect())
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_start = F.lit(list(starts)).cast("array<bigint>")[F.col("_part")]
    return sorted_df.withColumn(output_col, partition_start + F.col(output_col)).drop(
        "_part"
    )
