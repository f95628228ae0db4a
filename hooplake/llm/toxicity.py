"""Score toxicity as expected severity, using cumulative-link ordinal regression on sparse text features.

Features are binary indicators of words and word prefixes, so an insult has the same weight regardless of text
length, and inflected forms share features. Words are runs of letters and digits, with A-Z lowercased. There is no
built-in blocklist: toxicity is learned from the labelled examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import factorize, find_in_sorted, to_list_array
from hooplake.llm.linear import (
    SPARSE_ROW_SCHEMA,
    CumulativeLink,
    SparseRows,
    bounded_sample,
)
from hooplake.llm.storage import materialize_table
from hooplake.llm.text import (
    NOT_ALPHANUMERIC,
    Words,
    iter_chunks,
    hash_values,
    apply_text_udf,
)

_STEM_BYTES = (4, 6)
# A feature that is independent of the grade reaches this log-likelihood ratio with a probability of about 1 in 400.
_MIN_LIKELIHOOD_RATIO_SCORE = 4
_DROPOUT_COPIES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected features and the ordinal regression fitted on them."""

    features: np.ndarray
    regression: CumulativeLink

    def exceedance(self, text: Column | str) -> Column:
        """Return the non-increasing probabilities P(grade > 0), P(grade > 1), ... for each text."""
        return apply_text_udf(
            partial(
                _predict_exceedance, features=self.features, regression=self.regression
            ),
            "array<double>",
            text,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, expected `severity`, median `grade` and `toxic` flag (`grade` > 0).

        Texts with no known features, including null and empty ones, are scored from the thresholds alone.
        """
        scored = documents.select("doc_id", self.exceedance("text").alias("above"))
        grade = F.size(F.filter("above", lambda prob: prob > 0.5))
        severity = F.aggregate("above", F.lit(0.0), lambda acc, prob: acc + prob)
        return scored.select(
            "doc_id",
            severity.alias("severity"),
            grade.alias("grade"),
            (grade > 0).alias("toxic"),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grades: int,
    split_highest: int = 1,
    max_examples: int = 30_000,
    max_features: int = 4_096,
    l1: float = 0.3,
    dropout: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model on `labels`, which map a `doc_id` to a `grade` from 0 (harmless) to `grades` - 1.

    Labels are often coarser than the target scale, e.g. binary. `split_highest` splits the highest grade into
    that many quantile bins, based on each example's score from an initial fit.

    At most `max_examples` labelled documents are used, sampled by hash. Spark first selects the `max_features`
    features most strongly associated with high grades. Only those are collected, and the L1 penalty zeroes most.
    Each example is augmented with copies that drop a `dropout` fraction of its features. Otherwise co-occurring
    insults would share their weight, and a text with only one or two would go undetected.

    Labels that are null, out of range or without a matching document are ignored, and examples are deduplicated
    by text and grade. With no examples, all grades are equally likely.
    """
    if grades < 2 or split_highest < 1:
        raise ValueError("grades must be at least 2, and split_highest at least 1")
    valid_labels = (
        labels.select("doc_id", F.col("grade").cast("int"))
        .dropna()
        .filter(F.col("grade").between(0, grades - 1))
    )
    sampled_labels = F.broadcast(
        bounded_sample(
            valid_labels, max_examples, valid_labels.count(), "doc_id", "grade"
        )
    )
    labelled_texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "grade")
        .distinct()
    )
    with materialize_table(labelled_texts, "toxicity-examples") as examples:
        num_examples, *exceedance_counts = examples.agg(
            *(F.count_if(F.col("grade") >= grade) for grade in range(grades))
        ).first()
        features = _select_features(
            examples,
            [count / max(num_examples, 1) for count in exceedance_counts],
            max_features,
        )
        feature_vector = apply_text_udf(
            lambda texts: _binary_features(texts, features).to_arrow(),
            SPARSE_ROW_SCHEMA,
            "text",
        )
        sample = bounded_sample(
            examples, max_examples, num_examples, feature_vector.alias("row"), "grade"
        ).toArrow()
    feature_matrix = SparseRows.from_arrow(sample["row"]).thinned(
        _DROPOUT_COPIES, dropout
    )
    targets = np.tile(sample["grade"].to_numpy(), _DROPOUT_COPIES)

    def fit(num_grades: int, target_grades: np.ndarray) -> CumulativeLink:
        return CumulativeLink.fit(
            feature_matrix,
            np.eye(num_grades)[target_grades] / _DROPOUT_COPIES,
            len(features),
            l1=l1,
            l2=l1 / 100,
        )

    if split_highest > 1 and (is_highest := targets == grades - 1).any():
        scores = feature_matrix.dot(fit(grades, targets).weights)
        bin_edges = np.quantile(
            scores[is_highest], np.arange(1, split_highest) / split_highest
        )
        targets = targets + is_highest * np.searchsorted(bin_edges, scores)
    return ToxicityModel(features, fit(grades + split_highest - 1, targets))


def _select_features(
    examples: DataFrame, exceedance_rates: list[float], max_features: int
) -> np.ndarray:
    """Select features whose texts exceed some grade threshold more often than expected, by likelihood-ratio test."""

    def log_likelihood_ratio(threshold: int, base_rate: float) -> Column:
        observed = F.sum(F.when(F.col("grade") > threshold, F.col("texts")))
        expected = F.sum("texts") * base_rate
        return F.when(
            observed > expected,
            observed * F.log(F.try_divide(observed, expected)) - (observed - expected),
        )

    max_score = F.array_max(
        F.array(*starmap(log_likelihood_ratio, enumerate(exceedance_rates)))
    ).alias("surprise")
    by_feature = examples.mapInArrow(
        _count_features_by_grade, "feature bigint, grade bigint, texts bigint"
    ).groupBy("feature")
    significant_features = (
        by_feature.agg(max_score)
        .filter(F.col("surprise") > _MIN_LIKELIHOOD_RATIO_SCORE)
        .orderBy(F.desc("surprise"), "feature")
    )
    return np.sort(
        significant_features.limit(max_features).toArrow()["feature"].to_numpy()
    )


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word, containing the hashes of the word and its prefixes."""
    columns = [hash_values(vocabulary.to_numpy(zero_copy_only=False))]
    for stem_length in _STEM_BYTES:
        codes, stems = factorize(
            pc.binary_replace_slice(vocabulary, stem_length, 2**31 - 1, b"-")
        )
        columns.append(hash_values(stems.to_numpy(zero_copy_only=False))[codes])
    return np.stack(columns, axis=1).view(np.int64)


def _count_features_by_grade(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
        codes, vocabulary = words.factorize()
        features, feature_indices = np.unique(
            _word_features(vocabulary), return_inverse=True
        )
        feature_matrix = SparseRows.counting(
            chunk.num_rows, words.owners[:, None], feature_indices[codes]
        )
        doc_counts = SparseRows.counting(
            len(features),
            feature_matrix.feature,
            chunk["grade"].to_numpy()[feature_matrix.row],
        )
        yield pa.record_batch(
            {
                "feature": features[doc_counts.row],
                "grade": doc_counts.feature,
                "texts": doc_counts.value,
            }
        )


def _binary_features(texts: pa.Array, features: np.ndarray) -> SparseRows:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    codes, vocabulary = words.factorize()
    hashes = _word_features(vocabulary)
    feature_indices = find_in_sorted(hashes.ravel(), features).reshape(hashes.shape)
    matched_words = np.flatnonzero((feature_indices >= 0).any(axis=1)[codes])
    match_rows, match_cols = np.nonzero(feature_indices[codes[matched_words]] >= 0)
    feature_matrix = SparseRows.counting(
        len(texts),
        words.owners[matched_words[match_rows]],
        feature_indices[codes[matched_words[match_rows]], match_cols],
    )
    return replace(feature_matrix, value=np.ones(len(feature_matrix.row)))


def _predict_exceedance(
    texts: pa.Array, features: np.ndarray, regression: CumulativeLink
) -> pa.Array:
    probabilities = regression.exceedance(_binary_features(texts, features))
    return to_list_array(
        np.full(len(texts), probabilities.shape[1]), probabilities.ravel()
    )
