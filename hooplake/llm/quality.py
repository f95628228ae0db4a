"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote pattern counts
estimates their accuracies (see `weak_labels`). The resulting probabilities are soft labels for a logistic
regression on hashed features, which gives smooth scores even where the labelling functions abstain or disagree.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import mix64
from hooplake.llm.linear import (
    SPARSE_ROW_SCHEMA,
    CumulativeLink,
    SparseRows,
    bounded_sample,
)
from hooplake.llm.storage import configure_arrow_batch_size
from hooplake.llm.text import flatten, hash_values, apply_text_udf, to_binary_array
from hooplake.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    WordShapes,
    apply_labelling_functions,
)

_FEATURE_BITS = 14
_MAX_LITERAL_WORD_BYTES = 3


@dataclass(frozen=True)
class QualityModel:
    """A label model fitted on a corpus, and a scorer trained on its soft labels."""

    labels: LabelModel
    scorer: CumulativeLink

    def quality(self, text: Column | str) -> Column:
        """Return the probability that a text is high-quality prose, or 0 if it is null or has no words."""
        return apply_text_udf(
            partial(_score_quality, scorer=self.scorer), "double", text
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each document's `doc_id`, its `quality`, and a `keep` flag for scores of at least `threshold`."""
        scored = documents.select("doc_id", self.quality("text").alias("quality"))
        return scored.withColumn("keep", F.col("quality") >= threshold)

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents that score at least `threshold`, preserving all columns."""
        return documents.filter(self.quality("text") >= threshold)


def fit_quality(
    documents: DataFrame, max_examples: int = 10_000, l2: float = 0.02
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a hash-based sample of at most `max_examples`.

    Only the vote pattern counts (at most 3^n for n labelling functions) and the sample's features and votes are
    collected to the driver. A model fitted on an empty corpus gives 0.5 for every text that contains words.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    votes = apply_text_udf(_compute_packed_votes, "binary", "text").alias("votes")
    patterns = texts.select(votes).groupBy("votes").count().toArrow()
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(_unpack_votes(patterns["votes"]), counts)

    features = apply_text_udf(
        lambda batch: _extract_features(batch).to_arrow(), SPARSE_ROW_SCHEMA, "text"
    ).alias("row")
    sample = bounded_sample(
        texts, max_examples, int(counts.sum()), features, votes
    ).toArrow()
    soft_labels = label_model.posterior(_unpack_votes(sample["votes"]))
    rows = SparseRows.from_arrow(sample["row"])
    targets = np.stack([1 - soft_labels, soft_labels], axis=1)
    return QualityModel(
        label_model, CumulativeLink.fit(rows, targets, 1 << _FEATURE_BITS, l2=l2)
    )


def _compute_packed_votes(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        apply_labelling_functions(texts).tobytes(),
        np.arange(len(texts) + 1) * len(LABELLING_FUNCTIONS),
    )


def _unpack_votes(votes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(flatten(votes.combine_chunks())[0], np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return relative frequencies of hashed word shapes, shape bigrams, short words and lengths of longer words."""
    words = WordShapes(texts)
    shapes = words.kinds.astype(np.int64) << 1 | words.is_echo
    shape_bigrams = np.where(words.opens_text, shapes, np.roll(shapes, 1)) << 8 | shapes
    word_hashes = hash_values(words.vocabulary.to_numpy(zero_copy_only=False)).view(
        np.int64
    )[words.codes]
    word_features = np.where(
        words.sizes <= _MAX_LITERAL_WORD_BYTES,
        word_hashes,
        -np.minimum(words.sizes, 30),
    )
    features = (
        mix64(np.stack([shapes, shape_bigrams, word_features])) >> (64 - _FEATURE_BITS)
    ).view(np.int64)
    rows = SparseRows.counting(len(texts), words.owners, features)
    return replace(rows, value=rows.value / words.counts[rows.row])


def _score_quality(texts: pa.Array, scorer: CumulativeLink) -> pa.Array:
    rows = _extract_features(texts)
    return pa.array(
        scorer.exceedance(rows)[:, 0]
        * (np.bincount(rows.row, minlength=rows.count) > 0)
    )
