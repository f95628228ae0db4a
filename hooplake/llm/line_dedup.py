"""Remove boilerplate lines that appear in many documents, using only built-in Spark functions.

Each line is normalized to a key by trimming ASCII whitespace and lowercasing A-Z. Keys are compared by a 128-bit
hash, and their document frequencies are stored in levelled sorted runs.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.documents import (
    ROW_KEY,
    batch_number,
    select_keyed_rows,
    select_keyed_texts,
)
from hooplake.llm.runs import SortedRuns
from hooplake.llm.storage import materialize_table
from hooplake.operators.joins import broadcast_if_small
from hooplake.session import scratch_folder

_HASH_COLUMNS = ["high", "low"]
_WHITESPACE = " \t\n\v\f\r"


class LineIndex:
    """An incremental index of each line's document frequency, stored in a folder that later sessions can reopen.

    Each new batch is filtered by a sort-merge anti join against the frequent keys of every existing run, and the
    remaining keys are written as a new run. A boilerplate line therefore stops growing the index once it reaches
    `min_documents`. Keys shorter than `min_chars` code points are never counted. An index must be reopened with
    the settings it was built with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_chars: int = 1,
        fanout: int = 2,
    ):
        self._spark = spark
        self._min_documents = min_documents
        self._min_chars = min_chars
        self.levels = SortedRuns(spark, folder, _HASH_COLUMNS, fanout)

    def lines_of(self, documents: DataFrame) -> DataFrame:
        """Return the row key, line number and hash of each eligible line, as expected by `add` and `strip`."""
        lines = select_keyed_texts(documents).select(
            *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        trimmed = lines.select(
            *ROW_KEY, "number", F.btrim("line", F.lit(_WHITESPACE)).alias("line")
        )
        normalized = trimmed.filter(F.length("line") >= self._min_chars).withColumn(
            "key", _lower_ascii(F.col("line"))
        )
        hashed = normalized.withColumns(
            {"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")}
        )
        return hashed.select(*ROW_KEY, "number", *_HASH_COLUMNS)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines to the index. Their documents must not have appeared in an earlier batch."""
        counts = lines.groupBy(*_HASH_COLUMNS).agg(
            F.count_distinct(*ROW_KEY).alias("documents")
        )
        pending_counts = self.levels.bucketed(counts)
        for run in self.levels.runs:
            pending_counts = pending_counts.join(
                self._frequent(run.rows).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        self.levels.commit(self.levels.write(pending_counts))
        self.levels.compact(_sum_document_counts)

    def strip(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove lines that are frequent in the batches indexed so far. `lines` must be `lines_of(documents)`."""
        runs = [run.rows for run in self.levels.runs]
        counts = (
            reduce(DataFrame.unionByName, runs)
            if runs
            else lines.limit(0).withColumn("documents", F.lit(0))
        )
        # Materialize the lookup table unbucketed so it is reshuffled, letting Spark split skewed join partitions.
        with materialize_table(
            self._frequent(_sum_document_counts(counts)), "frequent-lines"
        ) as frequent_lines:
            matches_by_doc = lines.join(
                frequent_lines, _HASH_COLUMNS, "left_semi"
            ).groupBy(*ROW_KEY)
            dropped_lines = materialize_table(
                matches_by_doc.agg(F.collect_set("number").alias("dropped")),
                "dropped-lines",
            ).rows

        n_dropped = dropped_lines.agg(F.sum(F.size("dropped"))).first()[0] or 0
        joined = select_keyed_rows(documents).join(
            broadcast_if_small(dropped_lines, n_dropped), ROW_KEY, "left"
        )
        with_lines = joined.withColumn(
            "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
        )
        retained_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        cleaned_text = F.array_join(
            F.transform(retained_line_numbers, lambda i: F.col("lines")[i]), "\n"
        )
        return with_lines.select(
            F.col("row.doc_id").alias("doc_id"),
            F.coalesce(cleaned_text, "row.text", F.lit("")).alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
            F.col("row").alias("original"),
        )

    def _frequent(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self._min_documents).select(
            *_HASH_COLUMNS
        )


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 3
) -> DataFrame:
    """Remove all occurrences of lines whose key appears in at least `min_documents` documents.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_dropped` and the input row as the struct `original`.
    A null or empty text is treated as one empty line. Rows with the same id and text count as one document, but
    all of them are returned. The corpus is added to a new index in `batches` batches; the batch count does not
    affect the result.
    """
    spark = documents.sparkSession
    index = LineIndex(
        spark, scratch_folder(spark, "line-index"), min_documents, min_chars
    )
    with materialize_table(index.lines_of(documents), "lines") as lines:
        for batch in range(batches):
            index.add(lines.filter(batch_number(batches) == batch))
        return index.strip(documents, lines)


def _sum_document_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only.

    `lower` is several times faster than `translate` but also changes non-ASCII letters, so it is used only for
    ASCII text.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
