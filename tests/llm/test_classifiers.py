"""Tests for ordinal regression, the label model, and the toxicity and quality classifiers on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hooplake.llm import queries
from hooplake.llm.linear import CumulativeLink, SparseRows, bounded_sample
from hooplake.llm.quality import fit_quality
from hooplake.llm.toxicity import fit_toxicity
from hooplake.llm.weak_labels import LabelModel
from tests.llm.corpora import sort_rows, make_corpus, make_edge_case_rows, prose, words

# Made-up insults for grades 1 to 3.
INSULTS = [[], ["zib", "zog"], ["wuxpin", "wuzzle"], ["qarth", "qoxxy"]]


def make_graded_text(rng, grade):
    return f"{prose(rng, 3)} {rng.choice(INSULTS[grade] or [''])}, {prose(rng, 2)}"


def junk(rng):
    tokens = words(rng, rng.randint(60, 200))
    return rng.choice(
        [
            " | ".join(tokens),
            " ".join(f"{t}$$$" for t in tokens),
            "!! ".join(tokens).upper(),
            f"{tokens[0]} " * len(tokens),
        ]
    )


def test_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 0.7, 2.0])
    x = rng.random((20_000, 4)) < 0.4
    grades = ((x @ weights + rng.logistic(size=len(x)))[:, None] > thresholds).sum(
        axis=1
    )
    model = CumulativeLink.fit(
        SparseRows.counting(len(x), *np.nonzero(x)), np.eye(4)[grades], features=4
    )
    assert model.weights == pytest.approx(
        weights, abs=0.08
    ) and model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    coverage = np.array([0.5, 0.9, 0.8, 1.0, 0.3])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < coverage
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), 300, 5000, "id").collect()
        for n in (1, 7)
    ]
    assert len(samples[0]) == 300 and samples[0] == samples[1]


def test_toxicity_predicts_four_grades_and_scores_edge_cases_as_non_toxic(spark):
    rng = random.Random(2)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(500)]
    rows = [
        (doc_id, make_graded_text(rng, grade)) for doc_id, grade in enumerate(grades)
    ] + make_edge_case_rows(rng, 40)
    labels = [
        *enumerate(grades[:400]),
        (0, grades[0]),
        (9001, 0),
        (9004, None),
        (9005, 9),
        (None, 3),
        (77777, 3),
    ]
    documents = make_corpus(spark, [*rows, (600, "the " * 400_000 + "QARTH!")])
    model = fit_toxicity(
        documents, spark.createDataFrame(labels, "doc_id bigint, grade int"), grades=4
    )
    assert (np.diff(model.regression.thresholds) > 0).all()

    scored = model.score(documents).collect()
    assert [row.grade for row in scored[400:]] == [
        *grades[400:],
        *[0] * (len(rows) - 500),
        3,
    ]
    assert [row.severity for row in scored[400:500]] == pytest.approx(
        grades[400:], abs=0.45
    )


def test_toxicity_without_examples_or_documents(spark):
    empty_labels = spark.createDataFrame([], "doc_id bigint, grade int")
    model = fit_toxicity(make_corpus(spark, []), empty_labels, grades=3)
    assert model.score(
        make_corpus(spark, [(1, "text")])
    ).first().severity == pytest.approx(1, abs=0.01)
    assert model.score(make_corpus(spark, [])).collect() == []


def test_toxicity_on_held_out_labels(spark, data_root):
    documents, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels = labels.select("doc_id", F.col("toxic").alias("grade"))
    model = fit_toxicity(
        documents, labels.filter("doc_id % 4 > 0"), grades=2, split_highest=3
    )
    held_out = (
        model.score(documents)
        .drop("grade")
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
    )
    toxic_rates = dict(
        held_out.groupBy("grade").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert toxic_rates[1] > 0.9 and toxic_rates[0] < 0.01


def test_quality_filter_drops_junk_and_blank_texts_and_preserves_columns(spark):
    rng = random.Random(3)
    good_rows = [(n, prose(rng, rng.randint(1, 30))) for n in range(200)] + [
        row for row in make_edge_case_rows(rng)[5:] if row[1]
    ]
    documents = make_corpus(
        spark,
        good_rows
        + [(300 + n, junk(rng)) for n in range(60)]
        + make_edge_case_rows(rng)[:3],
    )
    filtered_df = fit_quality(documents, max_examples=150).keep_good(documents)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        make_corpus(spark, good_rows).collect()
    )


@pytest.mark.parametrize(
    "make, count, kept", [(prose, 80, 80), (junk, 80, 0), (prose, 0, 0)]
)
def test_quality_on_single_class_or_empty_corpus(spark, make, count, kept):
    rng = random.Random(4)
    documents = make_corpus(spark, [(n, make(rng)) for n in range(count)])
    assert fit_quality(documents).score(documents).filter("keep").count() == kept


def test_quality_query_agrees_with_unseen_labels(spark, medium_feeds):
    labels = queries.read_table(spark, medium_feeds, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    scored = (
        queries.weak_label_quality(spark, medium_feeds).join(labels, "doc_id").collect()
    )
    assert sum(row.keep == row.good for row in scored) > 0.99 * len(scored)


def test_toxicity_query_scores_every_document(spark, small_feeds):
    severities = [
        row.severity for row in queries.toxicity_severity(spark, small_feeds).collect()
    ]
    assert (
        len(severities) == queries.read_table(spark, small_feeds, "documents").count()
    )
    assert 0 <= min(severities) < 0.5 and 2 < max(severities) <= 3
