"""Queries that run each operator with production settings over full tables in a folder of Parquet tables.

The tables are `documents`, `labels`, `benchmark` and `conversations`. Where an operator returns text or ids,
these queries return their digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm.chat import rotate_perspectives
from hooplake.llm.decontamination import find_contamination
from hooplake.llm.katz import fit_katz
from hooplake.llm.line_dedup import drop_frequent_lines
from hooplake.llm.packing import pack_sequences, explode_segments
from hooplake.llm.quality import fit_quality
from hooplake.llm.simhash import near_duplicate_groups
from hooplake.llm.suffix_dedup import remove_repeated_passages
from hooplake.llm.tokens import Vocabulary
from hooplake.llm.toxicity import fit_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected toxicity severity from 0 to 3, training on binary labels only."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_toxicity(documents, labels, grades=2, split_highest=3).score(documents)


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted with 1/7 of the documents held out."""
    documents = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    model = fit_katz(documents.filter(~held_out), order=3)
    train_tokens = F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each segment."""
    return build_packed_segments(read_table(spark, folder, "documents")).drop("ids")


def build_packed_segments(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the `harmonic_packing` segments with their `ids`. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    segments = explode_segments(
        pack_sequences(
            documents, Vocabulary(path, end_id=2, by_word=True), capacity=4096
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each conversation into training examples from each speaker's perspective."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    matches = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing all 200-byte substrings that also occur elsewhere."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    deduplicated = drop_frequent_lines(
        read_table(spark, folder, "documents"), min_documents=10, min_chars=1
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group, linking pairs within Hamming distance 3."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and `keep` flag from a model fitted on the unlabelled corpus."""
    documents = read_table(spark, folder, "documents")
    return fit_quality(documents).score(documents)


def _array_size(column: str) -> Column:
    return F.size(column).cast("bigint")
