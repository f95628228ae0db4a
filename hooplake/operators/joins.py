"""Broadcast join helpers based on row counts.

Spark estimates the size of a filtered or aggregated DataFrame from its source table, so it would shuffle an
entire feed to join it to one day's games. Counting the smaller side first avoids that. Above the broadcast
threshold, the join reshuffles both sides, which lets adaptive query execution split skewed partitions.
"""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.session import materialize, max_broadcast_rows

_MAX_PUSHDOWN_IDS = 500


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup if `row_count`, an upper bound on its size, is within the threshold."""
    return (
        F.broadcast(lookup_df)
        if row_count <= max_broadcast_rows(lookup_df.sparkSession)
        else lookup_df
    )


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup and add a broadcast hint if its row count is within the threshold."""
    lookup_df = materialize(lookup_df)
    return broadcast_if_small(lookup_df, lookup_df.count())


def build_key_lookup(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `df`, materialized for semi and anti joins against a large table."""
    return materialize_lookup(df.select(*key).distinct())


class KeyLookup:
    """The distinct keys of a DataFrame, used to filter tables that are sorted by the first key column.

    Small key sets, such as one day's or one batch's IDs, use predicate pushdown so that Parquet can skip pages.
    Larger sets use a broadcast join, or a shuffle join above the broadcast threshold. All three return the same rows.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], ready: bool = False):
        """Set `ready` if `df` is already materialized and deduplicated by `key`."""
        keys_df = df.select(*key) if ready else materialize(df.select(*key).distinct())
        head_rows = keys_df.take(_MAX_PUSHDOWN_IDS + 1)
        self._ids = (
            [row[0] for row in head_rows]
            if len(head_rows) <= _MAX_PUSHDOWN_IDS
            else None
        )
        self._key, self.count = list(key), (
            keys_df.count() if self._ids is None else len(head_rows)
        )
        self._lookup = broadcast_if_small(keys_df, self.count)

    def named(self, *key: str) -> Self:
        """Return a copy with the key columns renamed, for tables that use different column names."""
        renamed = copy(self)
        renamed._key, renamed._lookup = list(key), self._lookup.toDF(*key)
        return renamed

    def prune(self, df: DataFrame) -> DataFrame:
        """Apply `pick` if it needs no shuffle, otherwise return `df` unchanged. Use as a pre-filter before a join."""
        is_pushdown_only = self._ids is not None and len(self._key) == 1
        return (
            self.pick(df)
            if is_pushdown_only or self.count <= max_broadcast_rows(df.sparkSession)
            else df
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the lookup."""
        if self._ids is not None:
            df = df.filter(F.col(self._key[0]).isin(self._ids))
            if len(self._key) == 1:
                return df
        return df.join(self._lookup, self._key, "left_semi").select(df.columns)
