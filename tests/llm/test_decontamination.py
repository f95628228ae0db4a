"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window search."""

import random
import re
from fractions import Fraction

import pytest

from hooplake.llm import queries
from hooplake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    make_corpus,
    lower_ascii,
    make_edge_case_rows,
    words,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def window_matches(window, doc_span, rule):
    width = min(len(window), rule.shingle_words)
    offsets = range(len(window) - width + 1)
    n_matches = sum(window[i : i + width] == doc_span[i : i + width] for i in offsets)
    return n_matches >= len(offsets) * float(rule.min_containment)


def brute_force_contamination(rows, items, rule):
    windows = [
        (item_id, tokens[i : i + rule.window_words])
        for item_id, text in items
        if (tokens := tokenize(text))
        for i in range(max(len(tokens) - rule.window_words + 1, 1))
    ]
    for doc_id, text in rows:
        tokens, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(tokens) - len(window) + 1):
                if window_matches(window, tokens[start : start + len(window)], rule):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            tokens
        )
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), contaminated


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(8, 2, Fraction(5, 8))])
def test_matches_brute_force_with_edge_cases(spark, rule):
    rng = random.Random(1)
    passages = [words(rng, size) for size in (25, 14, 13, 12, 5, 3)] + [
        ["two", "Words"],
        ["école"],
        ["echo"] * 15,
    ]
    items = [(n + 7, ", ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "nameless item"),
        (101, None),
        (102, "?!"),
    ]
    rows = [
        (900, "A nameless_item!"),
        (901, "two"),
        (902, "words"),
        (903, "echo " * 40),
        *make_edge_case_rows(rng, 300),
    ]
    for doc_id in range(40):
        passage = list(rng.choice(passages))[rng.choice([0, 0, 1]) :]
        if passage and rng.random() < 0.3:
            passage[rng.randrange(len(passage))] = "swapped"
        rows.append(
            (
                doc_id,
                " ".join(
                    words(rng, rng.randint(0, 30))
                    + passage
                    + words(rng, rng.choice([0, 90]))
                ),
            )
        )
    result = find_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), rule
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_contamination(rows, items, rule)
    )


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [
        (1, passage + " x" * 247),
        (2, passage + " x" * 248),
        (3, None),
        (1, "clean"),
        (4, "x " * 900_000 + passage),
    ]
    documents = make_corpus(spark, rows)
    clean_df = drop_contaminated(documents, make_benchmark(spark, [(1, passage)]))
    assert sort_rows(clean_df.collect()) == sort_rows(documents.collect()[1:])


@pytest.mark.parametrize("rows, items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_empty_inputs(spark, rows, items):
    result = find_contamination(make_corpus(spark, rows), make_benchmark(spark, items))
    assert sort_rows(result.collect()) == [(1, 3, [], [], False)] * len(rows)


def test_query_matches_reference_sql(spark, small_feeds):
    result = queries.benchmark_contamination(spark, small_feeds)
    assert_matches_sql(result, load_statement("benchmark_contamination"), small_feeds)


def test_drop_contaminated_handles_duplicate_items_without_item_ids(spark):
    rng = random.Random(5)
    passage, clean_text = (" ".join(words(rng, 30)) for _ in range(2))
    documents = make_corpus(
        spark, [(n, f"{passage} {n}") for n in range(300)] + [(300, clean_text)]
    )
    benchmark = spark.createDataFrame([(passage,)] * 2000, "text string")
    assert [
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    ] == [300]
