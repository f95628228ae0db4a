"""Document fingerprints based on a homomorphic multiset hash, updatable without rereading the document.

A paragraph is a non-empty line. SHAKE-128 maps each paragraph to a vector of 128 odd integers between -2^15 and
2^15. A text's fingerprint is the sum of its paragraph vectors modulo 2^32, encoded as 512 bytes. As a result:

* Texts with the same multiset of paragraphs have the same fingerprint, regardless of paragraph order.
* Inserting or deleting paragraphs adds or subtracts their fingerprint.
* The sum is a random projection of the paragraph counts, so the cosine similarity of two fingerprints estimates
  that of the counts with an error of about 0.09, unless a paragraph occurs more than 65,000 times.

A null or empty text has the zero fingerprint. The hash width protects against accidental collisions, but not
adversarial ones.
"""

from collections import Counter
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.text import flatten, to_binary_array

DIMENSIONS = 128

_SUM_DTYPE = np.dtype("<i4")
_ZERO_FINGERPRINT = bytes(DIMENSIONS * _SUM_DTYPE.itemsize)
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(_sum_paragraph_vectors(texts))

    return F.arrow_udf(fingerprint_batch, "binary")(text)


def update_fingerprint(
    previous: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update the `previous` fingerprint by removing the paragraphs in `deleted` and adding those in `inserted`.

    Paragraphs present in both texts cancel out without being hashed, so the full old and new versions can also be
    passed. A null fingerprint is treated as the fingerprint of an empty text.
    """

    def update_batch(
        fingerprints: pa.Array, deletions: pa.Array, insertions: pa.Array
    ) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(fingerprints)
            + _sum_paragraph_vectors(insertions, deletions)
        )

    return F.arrow_udf(update_batch, "binary")(previous, deleted, inserted)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Compute the cosine similarity of two fingerprints, clipped to [0, 1]. Equal fingerprints always score 1."""

    def similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return _cosine_similarity(
            _decode_fingerprints(left), _decode_fingerprints(right)
        )

    return F.arrow_udf(similarity_batch, "double")(first, second)


def compare_revisions(
    text: Column | str, revision: Column | str, other: Column | str
) -> Column:
    """Compare a text with its revision and with another text in a single pass.

    Returns a struct with the original `fingerprint`, the `revised` fingerprint as `update_fingerprint` computes it,
    and the original's `fingerprint_similarity` to the revision (`near_revised`) and the other text (`near_other`).
    """

    def compare_batch(
        texts: pa.Array, revisions: pa.Array, others: pa.Array
    ) -> pa.Array:
        original = _sum_paragraph_vectors(texts)
        revised = original + _sum_paragraph_vectors(revisions, texts)
        fields = [
            _encode_fingerprints(original),
            _encode_fingerprints(revised),
            _cosine_similarity(original, revised),
            _cosine_similarity(original, _sum_paragraph_vectors(others)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["fingerprint", "revised", "near_revised", "near_other"]
        )

    return_type = (
        "fingerprint binary, revised binary, near_revised double, near_other double"
    )
    return F.arrow_udf(compare_batch, return_type)(text, revision, other)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of each document."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def _sum_paragraph_vectors(
    inserted: pa.Array, deleted: pa.Array | None = None
) -> np.ndarray:
    """Return one vector per row: the sum of the paragraph vectors in `inserted` minus those in `deleted`."""
    sums = np.zeros((len(inserted), DIMENSIONS), _SUM_DTYPE)
    for row, row_sum in enumerate(sums):
        counts = Counter(_split_paragraphs(inserted[row]))
        if deleted is not None:
            counts.subtract(_split_paragraphs(deleted[row]))
        deltas = (
            (paragraph, count)
            for paragraph, count in counts.items()
            if paragraph and count
        )
        while batch := dict(islice(deltas, _PARAGRAPH_BATCH_SIZE)):
            digests = b"".join(
                [shake_128(paragraph).digest(2 * DIMENSIONS) for paragraph in batch]
            )
            row_sum += np.fromiter(batch.values(), _SUM_DTYPE) @ (
                np.frombuffer(digests, "<i2").reshape(-1, DIMENSIONS) | 1
            )
    return sums


def _split_paragraphs(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else []


def _cosine_similarity(first: np.ndarray, second: np.ndarray) -> pa.Array:
    a = first.astype(np.float64)
    b = second.astype(np.float64)
    cosine = (a * b).sum(axis=1) / np.maximum(
        np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1
    )
    return pa.array(np.where((first == second).all(axis=1), 1.0, np.clip(cosine, 0, 1)))


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data, _ = flatten(pc.fill_null(fingerprints, _ZERO_FINGERPRINT))
    return np.frombuffer(data, _SUM_DTYPE).reshape(len(fingerprints), DIMENSIONS)


def _encode_fingerprints(sums: np.ndarray) -> pa.Array:
    return to_binary_array(
        sums.tobytes(), np.arange(len(sums) + 1) * len(_ZERO_FINGERPRINT)
    )
