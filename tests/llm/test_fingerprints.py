"""Tests for the multiset hash: its definition, algebraic properties and similarity estimates."""

import random
import struct
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from hooplake.llm.fingerprints import (
    compare_revisions,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.llm.corpora import sort_rows, make_corpus, make_edge_case_rows


def reference_fingerprint(text):
    vectors = [
        struct.unpack("<128h", shake_128(line.encode()).digest(256))
        for line in (text or "").split("\n")
        if line
    ]
    return struct.pack(
        "<128I",
        *(sum(vector[lane] | 1 for vector in vectors) % 2**32 for lane in range(128)),
    )


def test_matches_reference_with_edge_cases_and_overflow(spark):
    rows = make_edge_case_rows(random.Random(1), 15_000) + [(1, "again\n" * 70_000)]
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert sort_rows(
        fingerprint_documents(make_corpus(spark, rows)).collect()
    ) == sort_rows(expected)


def test_ignores_line_order_but_not_multiplicity(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a b\nc"]
    fingerprints = dict(
        fingerprint_documents(make_corpus(spark, list(enumerate(texts)))).collect()
    )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints.values())) == 4


def test_incremental_update_matches_full_rehash(spark):
    edits = [
        ("a\nb\nc", "b", "d\ne", "a\nd\ne\nc"),
        ("a\na", "a", None, "a"),
        (None, "", "a", "a"),
        ("a", "a", "", None),
    ]
    df = spark.createDataFrame(
        edits, "old string, deleted string, inserted string, new string"
    )
    old_fingerprint = F.when(F.col("old").isNotNull(), fingerprint("old"))
    result = df.select(
        update_fingerprint(old_fingerprint, "deleted", "inserted"),
        update_fingerprint(old_fingerprint, "old", "new"),
    )
    assert [tuple(row) for row in result.collect()] == [
        (reference_fingerprint(edit[3]),) * 2 for edit in edits
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(f"paragraph {n}" for n in range(start, start + 100))

    pairs = [(make_text(0), make_text(start)) for start in (0, 10, 50, 100)] + [
        (None, ""),
        ("", "a"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    result = df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b")),
        compare_revisions("a", "b", "a"),
    ).collect()
    assert [similarity for similarity, _ in result] == pytest.approx(
        [1, 0.9, 0.5, 0, 1, 0], abs=0.2
    )
    for (a, b), (similarity, comparison) in zip(pairs, result, strict=True):
        assert tuple(comparison) == (
            reference_fingerprint(a),
            reference_fingerprint(b),
            similarity,
            1.0,
        )


def test_empty_input(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
