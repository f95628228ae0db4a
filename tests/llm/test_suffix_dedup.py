"""Tests for suffix-array deduplication against a brute-force substring count."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from hooplake.llm import queries
from hooplake.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from tests.llm.corpora import sort_rows, make_corpus, make_edge_case_rows, prose


def brute_force_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def collect_results(result):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    )


def make_repeated_passage_rows(rng, length):
    def random_text(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    source = prose(rng, 60)
    common = random_text(length * 3 // 4)
    excerpts = [
        source[
            (start := rng.randrange(len(source))) : start + rng.randint(1, 3 * length)
        ]
        for _ in range(25)
    ]
    texts = [
        random_text(50) + excerpt + random_text(rng.randint(0, 50))
        for excerpt in excerpts
    ]
    texts += [
        random_text(length)
        + common
        + rng.choice([random_text(length), source[:length]])
        for _ in range(25)
    ]
    exact = random_text(length)
    too_short = random_text(length - 1)
    split_text = random_text(length)
    texts += [
        exact,
        f"<{exact}>",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:7],
        split_text[7:],
        split_text,
    ]
    texts += [
        "a" * length,
        "b" * (length + 1),
        "xyz" * length,
        "\0" * (length + 1),
        (random_text(length) + "é") * 2,
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("length, batches", [(200, 3), (9, 1)])
def test_matches_brute_force_with_edge_cases(spark, length, batches):
    rng = random.Random(length)
    rows = (
        make_repeated_passage_rows(rng, length)
        + make_edge_case_rows(rng)
        + [(500, "ab " * 50_000)]
    )
    assert collect_results(
        remove_repeated_passages(make_corpus(spark, rows), length, batches)
    ) == sort_rows(brute_force_suffix_dedup(rows, length))


def test_reopened_index_compacts_runs_and_splits_large_groups(spark, tmp_path):
    rows = make_repeated_passage_rows(random.Random(5), 80)
    levels = []
    for batch in range(4):
        index = SuffixIndex(spark, str(tmp_path), min_length=80, max_group=2)
        index.add(make_corpus(spark, rows[batch::4]))
        levels.append([run.batches for run in index.levels.runs])
    assert levels == [[1], [2], [2, 1], [4]]
    assert collect_results(index.remove_repeats(make_corpus(spark, rows))) == sort_rows(
        brute_force_suffix_dedup(rows, 80)
    )


def test_ignores_duplicates_from_uncommitted_batch(spark, tmp_path, monkeypatch):
    text = prose(random.Random(6))
    failing_index = SuffixIndex(spark, str(tmp_path))
    monkeypatch.setattr(failing_index.levels, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_index.add(make_corpus(spark, [(1, text), (2, text)]).coalesce(1))
    index = SuffixIndex(spark, str(tmp_path))
    documents = make_corpus(spark, [(1, text)])
    index.add(documents)
    assert index.remove_repeats(documents).first().kept == text.encode()


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, []), batches=2).count() == 0


def test_query_hashes_deduplicated_text(spark, small_feeds):
    rows = (
        queries.read_table(spark, small_feeds, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, n, n - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest())
        for i, n, spans, kept_bytes in brute_force_suffix_dedup(rows, 200)
    ]
    assert sort_rows(
        queries.suffix_array_dedup(spark, small_feeds).collect()
    ) == sort_rows(expected)
