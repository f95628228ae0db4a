"""A join key for matching results to their source documents, even when `doc_id` is null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_digest"]
ROW_KEY_DDL = "row_id bigint, row_digest bigint"


def _key() -> list[Column]:
    digest = F.xxhash64(F.col("doc_id").isNull(), F.coalesce("text", F.lit("")))
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("row_id"),
        digest.alias("row_digest"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `ROW_KEY`, `doc_id` and a non-null `text`.

    The key is never null. Rows with the same id and text have the same key.
    """
    return documents.select(
        *_key(),
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text")
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest the input columns in a `row` struct to avoid name collisions in joins."""
    return documents.select(*_key(), F.struct("*").alias("row"))


def batch_number(num_batches: int) -> Column:
    """Return a batch number that distributes rows evenly across `num_batches` by hashing `ROW_KEY`."""
    return F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_batches))
