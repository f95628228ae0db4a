"""Five-stage pipeline that turns raw documents into packed training sequences.

    from corpus_pipeline import run
    run(spark, "TABLES").write.parquet("PIECES")

`TABLES` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the previous stage's output. All
stages except the last preserve their input columns, including extra ones, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.decontamination import drop_contaminated
from hooplake.llm.line_dedup import drop_frequent_lines
from hooplake.llm.quality import fit_quality
from hooplake.llm.queries import build_packed_segments, read_table
from hooplake.llm.simhash import drop_near_duplicates
from hooplake.llm.storage import materialize_table


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the weak-label quality classifier. Null and blank texts are dropped; duplicates score the same."""
    return fit_quality(docs).keep_good(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    All rows are retained, even if no text remains. Null text becomes an empty string, and duplicate rows count once.
    """
    stripped = drop_frequent_lines(docs, min_documents=10, min_chars=1)
    doc_with_text = stripped.original.withField("text", stripped.text)
    doc_with_length = doc_with_text.withField(
        "n_chars", F.length(stripped.text).cast("bigint")
    )
    return stripped.select(doc_with_length.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each cluster's lowest id. Duplicate rows form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark n-grams. Null and blank texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the segments. Null text yields only the end token."""
    return build_packed_segments(docs)


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = materialize_table(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
