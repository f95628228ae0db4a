"""Exact substring deduplication using an LSM-style index of sparse suffix arrays.

Each batch of documents gets a suffix array of sampled suffixes (about one per 85 bytes), bucketed and sorted by
their first 32 bytes. Sampling misses no matches, because identical substrings select the same minimizer (see
`suffixes`). The array is merge-joined with each existing level, and levels of equal size are compacted, which
keeps the number of levels logarithmic.

A long match can only occur at a tie, i.e. a suffix that shares its prefix with another. Only the spans of these
candidates are read from the texts and compared in full, so the cost after the join scales with the amount of
duplicated text.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hooplake.llm.documents import (
    ROW_KEY,
    ROW_KEY_DDL,
    batch_number,
    select_keyed_texts,
)
from hooplake.llm.runs import SortedRuns
from hooplake.llm.storage import materialize_table
from hooplake.llm.suffixes import (
    PARTITIONED_STRINGS_SCHEMA,
    SHARED_DIGESTS_SCHEMA,
    compare_spans,
    cut_out,
    deal_strings,
    match_strings,
    sample_suffixes,
)
from hooplake.session import scratch_folder

_SORT_DEPTH = 32
_STRINGS_PER_PARTITION = 500_000
_LOCATION_COLUMNS = ["start", "length", "lead"]
_TIES_SCHEMA = f"{ROW_KEY_DDL}, start int, length int, lead int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class SuffixIndex:
    """Incremental suffix array index, persisted in a folder that can be reopened with the same `min_length`.

    The index does not store the texts. Up to `max_group` distinct spans with the same prefix are compared in a
    single task. To avoid skew, larger groups are exploded into substrings and repartitioned by digest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 200,
        max_group: int = 500,
    ):
        if min_length < 1:
            raise ValueError("min_length must be positive")
        self._spark = spark
        self._min_length = min_length
        self._max_group = max_group
        self._depth = min(_SORT_DEPTH, (min_length + 1) // 2)
        self._ties_folder = f"{folder}/ties"
        self.levels = SortedRuns(spark, f"{folder}/levels", ["prefix"])

    def add(self, documents: DataFrame) -> None:
        """Index a new batch and record the match candidates it creates, both in itself and in earlier batches."""
        sample_fn = partial(
            sample_suffixes, min_length=self._min_length, depth=self._depth
        )
        suffixes = (
            select_keyed_texts(documents)
            .drop("doc_id")
            .mapInArrow(sample_fn, f"{_TIES_SCHEMA}, prefix binary, tied boolean")
        )
        with materialize_table(suffixes, "suffixes") as suffixes:
            prefix, is_tied = F.col("prefix"), F.col("tied")
            prefix_count = F.count("*").over(Window.partitionBy("prefix"))
            bucketed = self.levels.bucketed(suffixes.filter(prefix.isNotNull()))
            new_run = self.levels.write(
                bucketed.withColumn("tied", is_tied | (prefix_count > 1))
            )

            candidates = [
                suffixes.filter(prefix.isNull()),
                new_run.rows.filter(is_tied),
            ]
            for level in self.levels.runs:
                for left, right in (
                    (new_run.rows, level.rows),
                    (level.rows, new_run.rows),
                ):
                    candidates.append(
                        left.filter(~is_tied).join(
                            right.hint("merge"), "prefix", "left_semi"
                        )
                    )
            candidate_table = materialize_table(
                reduce(DataFrame.unionByName, candidates).select(
                    *ROW_KEY, *_LOCATION_COLUMNS
                ),
                "batch",
                self._ties_folder,
            )
        self.levels.commit(new_run, candidate_table.folder.name)
        self.levels.compact()

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Deduplicate as in `remove_repeated_passages`. `documents` must be all the documents indexed so far."""
        texts = select_keyed_texts(documents)
        candidates = self._ties()
        known_ranges = candidates.filter(F.col("lead").isNull()).select(
            *ROW_KEY, "start", (candidates.start + candidates.length).alias("end")
        )
        with materialize_table(
            self._spans(texts, candidates.filter(F.col("lead").isNotNull())), "spans"
        ) as spans:
            start = F.col("start") + F.col("first")
            end = F.col("start") + F.col("last") + self._min_length
            matched_ranges = spans.join(self._shared_strings(spans), "digest").select(
                *ROW_KEY, start, end
            )
            by_document = known_ranges.union(matched_ranges).groupBy(*ROW_KEY)
            duplicate_ranges = materialize_table(
                by_document.agg(
                    F.collect_set(F.struct("start", "end")).alias("repeats")
                ),
                "repeats",
            ).rows
        return (
            texts.join(duplicate_ranges, ROW_KEY, "left")
            .select("doc_id", "text", "repeats")
            .mapInArrow(cut_out, _RESULT_SCHEMA)
        )

    def _ties(self) -> DataFrame:
        """Read candidates from committed batches only, as an interrupted `add` may have used other span boundaries."""
        paths = [
            f"{self._ties_folder}/{name}"
            for run in self.levels.runs
            for name in run.attached
        ]
        return self._spark.read.schema(_TIES_SCHEMA).parquet(*paths)

    def _spans(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extract each candidate's span from its text and add the span's digest."""
        locations = candidates.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct(*_LOCATION_COLUMNS)).alias("places")
        )
        binary_texts = texts.select(*ROW_KEY, F.col("text").cast("binary")).join(
            locations, ROW_KEY
        )
        spans = binary_texts.select(*ROW_KEY, "text", F.inline("places")).select(
            *ROW_KEY,
            "start",
            "lead",
            F.substring("text", F.col("start") + 1, F.col("length")).alias("span"),
        )
        return spans.withColumn("digest", _digest(F.col("span")))

    def _shared_strings(self, spans: DataFrame) -> DataFrame:
        """Return the `first` and `last` offset of the duplicate substrings, which all overlap, per span digest."""
        prefix = F.substring("span", F.col("lead") + 1, F.lit(self._depth))
        with materialize_table(
            spans.groupBy("digest", "span", prefix.alias("prefix")).count(),
            "distinct-spans",
        ) as distinct_spans:
            exact_duplicates = distinct_spans.filter(F.col("count") > 1).select(
                "digest", F.lit(0), F.length("span") - self._min_length
            )
            group_sizes = (
                distinct_spans.groupBy("prefix")
                .agg(F.count("*").alias("spans"))
                .filter(F.col("spans") > 1)
            )
            with materialize_table(
                group_sizes, "groups"
            ) as group_sizes, materialize_table(
                distinct_spans.join(group_sizes, "prefix"), "rivals"
            ) as candidates:
                is_small_group, candidates = F.col(
                    "spans"
                ) <= self._max_group, candidates.drop("count")
                matches = self._compared(candidates.filter(is_small_group)).union(
                    self._taken_apart(candidates.filter(~is_small_group))
                )
                return materialize_table(
                    matches.union(exact_duplicates), "shared-strings"
                ).rows

    def _compared(self, spans: DataFrame) -> DataFrame:
        partitioned = spans.repartition(
            self.levels.buckets, "prefix"
        ).sortWithinPartitions("prefix")
        return partitioned.mapInArrow(
            partial(compare_spans, min_length=self._min_length), SHARED_DIGESTS_SCHEMA
        )

    def _taken_apart(self, spans: DataFrame) -> DataFrame:
        num_partitions = max(
            spans.count() * self._min_length // _STRINGS_PER_PARTITION,
            self.levels.buckets,
        )
        partition_fn = partial(
            deal_strings, min_length=self._min_length, parts=num_partitions
        )
        substrings = (
            spans.select("digest", "span")
            .repartition("digest")
            .mapInArrow(partition_fn, PARTITIONED_STRINGS_SCHEMA)
        )
        return (
            substrings.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(match_strings, SHARED_DIGESTS_SCHEMA)
        )


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 200, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never cross a
    document boundary. All occurrences are removed, so duplicate rows lose their text like any other duplicate.

    Returns `doc_id`, `n_bytes`, the merged `removed` byte ranges (half-open), and the `kept` bytes, which may
    begin or end mid-character. Nothing is removed from texts that are null, empty or shorter than `min_length`.
    The corpus is added to a new index in `batches` batches; their number does not affect the result.
    """
    spark = documents.sparkSession
    index = SuffixIndex(spark, scratch_folder(spark, "suffix-index"), min_length)
    for batch_id in range(batches):
        index.add(
            select_keyed_texts(documents).filter(batch_number(batches) == batch_id)
        )
    return index.remove_repeats(documents)


def _digest(value: Column) -> Column:
    """Return the SHA-256 digest truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
