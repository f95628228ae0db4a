"""Small synthetic corpora and shared helpers for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_digest",
    "count",
    "label",
    "fingerprint",
    "lines",
    "dropped",
    "original",
    "quality",
]

_SYLLABLES = [
    "ka",
    "lo",
    "min",
    "ter",
    "sha",
    "vu",
    "ré",
    "ban",
    "oß",
    "pel",
    "ni",
    "dor",
    "ust",
    "ge",
]
_SHORT_WORDS = ["the", "of", "and", "to", "in", "a", "is", "it", "on"]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, sentences: int = 12) -> str:
    generated = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in generated).rstrip()


def make_edge_case_rows(
    rng: random.Random, long_sentences: int = 3000
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and long texts, and null, duplicate, negative and very large IDs.

    One row is an exact duplicate of another.
    """
    duplicate_text = prose(rng)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "One"),
        (9005, "ÉCOLE \0 nul and 🙂 İ"),
        (9006, prose(rng, long_sentences)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, prose(rng)),
        (9008, prose(rng)),
        (None, prose(rng)),
        (None, prose(rng)),
        (None, None),
        (-5, prose(rng)),
        (2**62 + 1, prose(rng)),
    ]


def make_corpus(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    return documents.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
