"""Tests for the vectorized batch helpers against row-by-row reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hooplake.llm.arrays import merge_ranges, sort_with_order, rebatch_by_key
from hooplake.llm.cells import pack, unpack
from hooplake.llm.text import NOT_ALPHANUMERIC, Words, iter_full_chunks
from tests.llm.corpora import lower_ascii, split_words

text_lists = st.lists(
    st.none() | st.text("aZé0 _\t\n\x1c\0.🙂", max_size=12), min_size=1, max_size=6
)
quick_settings = settings(max_examples=200, deadline=None, database=None)


def to_word_lists(words: Words) -> list[list[str]]:
    codes, vocabulary = words.factorize()
    flat_words = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    return [
        flat_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@quick_settings
@given(text_lists)
def test_tokenizes_sliced_column(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(Words.of(column)) == [split_words(text) for text in texts]
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in texts
    ]
    assert to_word_lists(Words.of(column, NOT_ALPHANUMERIC)) == alphanumeric


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_ranges(ranges):
    coverage_mask = "".join(
        "x" if any(s <= i < s + n for s, n in ranges) else " " for i in range(40)
    )
    starts, sizes = np.array(ranges, np.int64).reshape(-1, 2).T
    assert list(zip(*merge_ranges(starts, starts + sizes), strict=True)) == [
        m.span() for m in re.finditer("x+", coverage_mask)
    ]


@quick_settings
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), max_size=4
    )
)
def test_pack_unpack_round_trip(columns):
    assert [
        column.tolist()
        for column in unpack(pack([np.array(c, np.int64) for c in columns]))
    ] == columns


@quick_settings
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 5)))
def test_sort_is_stable_for_small_and_large_integers(numbers):
    sorted_values, order = sort_with_order(np.array(numbers, np.int64))
    assert list(zip(sorted_values, order, strict=True)) == sorted(
        (number, i) for i, number in enumerate(numbers)
    )


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2, 2], [2, 3, 4])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1, 1, 1],
        [2, 2, 2, 2, 3],
        [4],
    ]


@quick_settings
@given(st.lists(text_lists | st.just([]), max_size=5), st.integers(1, 60))
def test_chunks_flush_at_size_threshold_regardless_of_batch_boundaries(
    text_batches, target_bytes
):
    expected, chunk_bytes = [], target_bytes
    for text in (text for batch in text_batches for text in batch):
        if chunk_bytes >= target_bytes:
            expected.append([])
            chunk_bytes = 0
        expected[-1].append(text)
        chunk_bytes += len((text or "").encode()) + 1

    batches = [
        pa.record_batch({"text": pa.array(batch, pa.string())})
        for batch in text_batches
    ]
    assert [
        chunk["text"].to_pylist() for chunk in iter_full_chunks(batches, target_bytes)
    ] == expected
