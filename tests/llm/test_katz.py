"""Tests for the sharded Katz model against an in-memory reference whose distributions are verified to sum to 1."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from hooplake.llm import queries
from hooplake.llm.katz import KatzModel, TaskSizes, fit_katz
from hooplake.llm.katz_tasks import RESERVED_MASS
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    get_physical_plan,
    split_words,
)

END, UNKNOWN, K = "", " ", 5


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][word] += 1
        self.spectrum = Counter(
            (len(h), count)
            for h, seen in self.followers.items()
            for count in seen.values()
        )
        self.followers = {(): Counter(), **self.followers}
        self.totals = {
            context: seen.total() + RESERVED_MASS
            for context, seen in self.followers.items()
        }
        self.weight = cache(self.weight)

    def events(self, text):
        tokens = [END, *split_words(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def discount(self, context_len, r):
        n = [self.spectrum[context_len, count] for count in range(K + 2)]
        if r > K or n[1] in (0, (K + 1) * n[K + 1]):
            return 1
        tail = (K + 1) * n[K + 1] / n[1]
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
        return ratio if 0 < ratio <= 1 else 1

    def weight(self, context):
        seen = self.followers.get(context, ())
        backoff_mass = 1 - sum(self.chance(context, word) for word in seen)
        return (
            backoff_mass / (1 - sum(self.chance(context[1:], word) for word in seen))
            if context
            else backoff_mass
        )

    def chance(self, context, word):
        if count := self.followers.get(context, {}).get(word):
            return self.discount(len(context), count) * count / self.totals[context]
        return self.weight(context) * (self.chance(context[1:], word) if context else 1)

    def report(self, text):
        events = self.events(text)
        unigrams = self.followers[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        baseline = sum(
            log10((unigrams[word] + 1) / smoothed_total) for _, word in events
        )
        return (
            len(events),
            sum(w in unigrams for _, w in events),
            baseline,
            sum(log10(self.chance(*e)) for e in events),
        )


def make_zipf_rows(rng, count, first_id=0):
    vocabulary = [f"w{n}" for n in range(600)]
    weights = [1 / (n + 1) for n in range(600)]
    return [
        (first_id + n, " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40))))
        for n in range(count)
    ]


def assert_scores(result, rows, reference):
    def sort_reports(reports):
        return sorted(reports, key=lambda report: (str(report[0]), report[1]))

    expected = sort_reports((doc_id, *reference.report(text)) for doc_id, text in rows)
    for actual_row, expected_row in zip(
        sort_reports(result.collect()), expected, strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-6
        )


def test_reference_distributions_sum_to_one():
    reference = ReferenceKatz(
        [text for _, text in make_zipf_rows(random.Random(0), 100)]
        + ["always after"] * 9,
        3,
    )
    assert any(reference.discount(context_len, 1) < 1 for context_len in range(3))
    for context in [
        *list(reference.followers)[::25],
        ("always",),
        (END, "always"),
        ("w1", "never"),
    ]:
        assert sum(
            reference.chance(context, word)
            for word in [*reference.followers[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, sizes", [(2, TaskSizes()), (3, TaskSizes(2000, 1500)), (4, TaskSizes(5000))]
)
def test_saved_model_matches_reference_with_edge_cases(spark, tmp_path, order, sizes):
    rng = random.Random(order)
    train_rows = (
        make_zipf_rows(rng, 150)
        + make_edge_case_rows(rng, 100)
        + [(n, "always after") for n in range(200, 209)]
    )
    rows = (
        train_rows
        + make_zipf_rows(rng, 40, 300)
        + make_edge_case_rows(rng, 6000)[5:6]
        + [(400, "always w1"), (401, "novel w1 w2")]
    )
    fit_katz(make_corpus(spark, train_rows), order, sizes=sizes).save(str(tmp_path))
    result = KatzModel.load(spark, str(tmp_path)).score(make_corpus(spark, rows))
    assert_scores(result, rows, ReferenceKatz([text for _, text in train_rows], order))


def test_empty_inputs(spark):
    model = fit_katz(make_corpus(spark, []))
    assert [
        tuple(row) for row in model.score(make_corpus(spark, [(1, "a b")])).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(make_corpus(spark, [])).count() == 0


def test_query_holds_out_one_seventh_and_shuffles_only_lookup_requests_and_responses(
    spark, small_feeds
):
    rows = (
        queries.read_table(spark, small_feeds, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    result = queries.katz_scores(spark, small_feeds)
    assert get_physical_plan(result).count("Exchange") == 2
    assert_scores(result.drop("held_out", "train_tokens"), rows, reference)
    train_tokens = reference.followers[()].total()
    assert {
        (row.doc_id, row.train_tokens) for row in result.collect() if row.held_out
    } == {(i, train_tokens) for i in held_out}
