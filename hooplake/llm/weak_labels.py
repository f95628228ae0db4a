"""Labelling functions that vote on whether a text is prose, and a label model that estimates their accuracies.

The heuristics use word shape rather than meaning, so they apply to any whitespace-delimited language.
Every non-ASCII byte is treated as a lowercase letter.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hooplake.llm.linear import SparseRows
from hooplake.llm.text import Words

LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, DOUBLED = (1 << bit for bit in range(6))
LETTER = LOWER | UPPER

# Punctuation common in prose. All other ASCII punctuation and control characters are classified as symbols.
_PROSE_PUNCTUATION = b".,;:!?'\"()-"
_SENTENCE_ENDS = b".!?"
# Ratios computed over fewer words than this are unreliable.
_MIN_WORDS = 12
_SHORT_WORD_BYTES = 4


def _classify_byte(byte: int) -> int:
    char_classes = {
        string.ascii_lowercase: LOWER,
        string.ascii_uppercase: UPPER,
        string.digits: DIGIT,
        " ": 0,
    }
    fallback = (
        LOWER if byte > 127 else PUNCTUATION if byte in _PROSE_PUNCTUATION else SYMBOL
    )
    return next(
        (
            char_class
            for chars, char_class in char_classes.items()
            if chr(byte) in chars
        ),
        fallback,
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WordShapes:
    """Word shape features for a batch of texts. Words are split on whitespace, preserving case."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts, lower=False)
        self.counts = words.counts
        self.owners = words.owners
        self.codes, self.vocabulary = words.factorize()
        self.sizes = np.diff(words.starts) - 1

        data = np.frombuffer(words.data, np.uint8)
        classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
        is_doubled = (classes >= PUNCTUATION) & (data == np.roll(data, 1))
        self.kinds = np.bitwise_or.reduceat(
            classes | is_doubled * np.uint8(DOUBLED), words.starts[:-1]
        )
        self.last_bytes = data[words.starts[1:] - 2]
        self.opens_text = np.diff(self.owners, prepend=-1) > 0
        self.is_echo = (self.codes == np.roll(self.codes, 1)) & ~self.opens_text
        self.is_plain = (
            self.has(LETTER)
            & ~self.has(DIGIT | SYMBOL | DOUBLED)
            & ~self.is_capitals
            & ~self.is_echo
        )

    @property
    def is_capitals(self) -> np.ndarray:
        """Whether each word is all caps and longer than two bytes."""
        return self.has(UPPER) & ~self.has(LOWER) & (self.sizes > 2)

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a byte from any character class in `class_mask`."""
        return self.kinds & class_mask > 0

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `word_mask`, or 0 for a text with no words."""
        return np.bincount(
            self.owners[word_mask], minlength=len(self.counts)
        ) / np.maximum(self.counts, 1)

    def vote(
        self, good: np.ndarray | bool = False, bad: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return one vote per text: 1 for good, -1 for bad and 0 to abstain."""
        return np.zeros(len(self.counts), np.int8) + good - bad


def _vote_prose_flow(shapes: WordShapes) -> np.ndarray:
    plain_bigram_ratio = shapes.share(
        shapes.is_plain & (np.roll(shapes.is_plain, 1) | shapes.opens_text)
    )
    return shapes.vote(good=plain_bigram_ratio >= 0.6, bad=plain_bigram_ratio < 0.35)


def _vote_function_words(shapes: WordShapes) -> np.ndarray:
    short_word_ratio = shapes.share(
        shapes.is_plain & (shapes.sizes <= _SHORT_WORD_BYTES)
    )
    return shapes.vote(
        good=short_word_ratio >= 0.25,
        bad=(short_word_ratio < 0.12) & (shapes.counts >= _MIN_WORDS),
    )


def _vote_sentence_endings(shapes: WordShapes) -> np.ndarray:
    is_sentence_end = shapes.is_plain & np.isin(shapes.last_bytes, list(_SENTENCE_ENDS))
    ending_ratio = shapes.share(
        is_sentence_end & (np.roll(shapes.is_plain, 1) | shapes.opens_text)
    )
    return shapes.vote(
        good=ending_ratio >= 0.06,
        bad=(ending_ratio < 0.01) & (shapes.counts >= 5 * _MIN_WORDS),
    )


def _vote_lexical_diversity(shapes: WordShapes) -> np.ndarray:
    """Flag texts with too few distinct words for their length (Heaps' law), or where one word exceeds 25%."""
    term_counts = SparseRows.counting(len(shapes.counts), shapes.owners, shapes.codes)
    vocab_sizes = np.bincount(term_counts.row, minlength=term_counts.count)
    is_dominated = (
        np.bincount(
            term_counts.row[4 * term_counts.value > shapes.counts[term_counts.row]],
            minlength=term_counts.count,
        )
        > 0
    )
    return shapes.vote(
        bad=((vocab_sizes < shapes.counts**0.7) | is_dominated)
        & (shapes.counts >= 2 * _MIN_WORDS)
    )


LABELLING_FUNCTIONS: dict[str, Callable[[WordShapes], np.ndarray]] = {
    "flowing_prose": _vote_prose_flow,
    "function_words": _vote_function_words,
    "sentences": _vote_sentence_endings,
    "vocabulary": _vote_lexical_diversity,
    "echoes": lambda shapes: shapes.vote(bad=shapes.share(shapes.is_echo) > 0.35),
    "symbols": lambda shapes: shapes.vote(bad=shapes.share(shapes.has(SYMBOL)) > 0.25),
    "runs_of_marks": lambda shapes: shapes.vote(
        bad=shapes.share(shapes.has(DOUBLED)) > 0.25
    ),
    "capitals": lambda shapes: shapes.vote(bad=shapes.share(shapes.is_capitals) > 0.35),
    "no_letters": lambda shapes: shapes.vote(
        bad=shapes.share(~shapes.has(LETTER)) > 0.35
    ),
}


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return the label matrix: one row per text and one column per entry in `LABELLING_FUNCTIONS`."""
    shapes = WordShapes(texts)
    return np.stack(
        [labelling_fn(shapes) for labelling_fn in LABELLING_FUNCTIONS.values()], axis=1
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labelling function's accuracy when it does not abstain.

    Labelling functions are assumed to be conditionally independent (Dawid and Skene, 1979), so their accuracies
    can be estimated from their agreement on overlapping votes, without ground-truth labels.
    """

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximisation over the distinct vote patterns and their counts.

        Each accuracy is smoothed with pseudo-counts of 8 correct and 2 incorrect votes, and floored at 0.5.
        This prevents label switching, even in a corpus that contains only one class.
        """
        model = cls(0.5, np.full(patterns.shape[1], 0.8))
        for _ in range(1000):
            good_counts = counts * model.posterior(patterns)
            correct_votes = good_counts @ (patterns > 0) + (counts - good_counts) @ (
                patterns < 0
            )
            accuracies = np.maximum(
                (correct_votes + 8) / (counts @ (patterns != 0) + 10), 0.5
            )
            previous = model
            model = cls((good_counts.sum() + 1) / (counts.sum() + 2), accuracies)
            if (
                np.abs(accuracies - previous.accuracies).max()
                + abs(model.good_share - previous.good_share)
                < 1e-9
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        log_odds = _logit(self.good_share) + votes @ _logit(self.accuracies)
        return np.exp(-np.logaddexp(0, -log_odds))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
