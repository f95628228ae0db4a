"""Tests that sequence packing preserves all token IDs, fills size classes evenly and keeps padding low."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from hooplake.llm import queries
from hooplake.llm.packing import (
    Segment,
    bin_pack_segments,
    pack_sequences,
    split_segment_lengths,
    explode_segments,
)
from hooplake.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import make_corpus, make_edge_case_rows, get_physical_plan, prose


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_exactly_once_with_edge_cases(spark, name, by_word):
    rng = random.Random(1)
    edge_case_text = "It's  O'Neil's é ́x ΟΔΟΣ 12,5<|endoftext|>tail   \x1c"
    rows = (
        [(n, prose(rng, rng.randint(1, 30))) for n in range(60)]
        + make_edge_case_rows(rng)
        + [(70, edge_case_text)]
    )
    vocabulary = Vocabulary(tokenizer_path(name), end_id=2, pad_id=7, by_word=by_word)
    sequences = pack_sequences(
        make_corpus(spark, rows), vocabulary, capacity=200, max_slack=3
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    packed_tokens = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for segment in sequence.pieces:
            assert segment.offset == offset
            segment_tokens = enumerate(
                ids[offset : offset + segment.length], segment.start
            )
            packed_tokens.update(
                (segment.doc_id, segment.doc_tokens, *token) for token in segment_tokens
            )
            offset += segment.length
        assert offset == sequence.n_tokens <= 200
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (200 - offset))

    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for i, text in rows
    ]
    assert packed_tokens == Counter(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(2)
    vocabulary = Vocabulary(tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True)
    parts = [
        *"aSstréÉßİΣ1'.,!<=| \n\u0301\u0338\u00a0",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ]
    encode = Encoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(2000)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected


def test_only_latin1_alphabetic_words_bypass_full_tokenizer(monkeypatch):
    rng = random.Random(3)
    vocabulary = Vocabulary(tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True)
    letters = [chr(code) for code in range(256) if chr(code).isalpha()]
    fallback_words = ["it's", "e\u0301", "ΟΔΟΣ", "r2d2", "<|endoftext|>"]
    texts = [
        *letters,
        *fallback_words,
        *("".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(5000)),
    ]
    calls, original_encode = [], Encoder._encoded
    monkeypatch.setattr(
        Encoder,
        "_encoded",
        lambda self, words: calls.append(words) or original_encode(self, words),
    )
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert Encoder(vocabulary)(pa.array(texts)).to_pylist() == expected
    assert pa.concat_arrays(calls).to_pylist() == fallback_words


@pytest.mark.parametrize("rule", ["added token", "pair of letters"])
def test_per_word_encoding_respects_added_tokens_and_normalizers(tmp_path, rule):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    path = str(tmp_path / "changed.json")
    if rule == "added token":
        tokenizer.add_tokens(["assi"])
    else:
        tokenizer.normalizer = normalizers.Replace("ss", "z")
    tokenizer.save(path)
    encode = Encoder(Vocabulary(path, end_id=2, by_word=True))
    text = "a classic pass"
    assert encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_segments_fill_slots_within_max_slack():
    for n_tokens in range(1, 9000):
        lengths = list(split_segment_lengths(n_tokens, 4096, 16))
        assert sum(lengths) == n_tokens and all(
            0 <= 4096 // (4096 // n) - n <= 16 for n in lengths
        )
    assert list(split_segment_lengths(4096 + 2049, 4096, 4096)) == [4096, 2049]


def test_size_class_k_packs_k_segments_and_leftovers_share_sequences():
    segments = [
        Segment(n, 0, length, length, b"")
        for n, length in enumerate([60, 40, 30, 34, 26, 33, 45, 20, 9])
    ]
    packed_lengths = [
        [segment.length for segment in sequence]
        for sequence in bin_pack_segments(segments, 100)
    ]
    assert packed_lengths == [[60], [40, 34], [30, 26, 33], [45, 20, 9]]


def test_empty_input(spark):
    vocabulary = Vocabulary(tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert (
        explode_segments(pack_sequences(make_corpus(spark, []), vocabulary)).count()
        == 0
    )


def test_query_has_valid_segment_checksums_low_padding_and_no_shuffle(
    spark, medium_feeds
):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = queries.read_table(spark, medium_feeds, "documents").collect()
    ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for row in rows
    }
    result = queries.harmonic_packing(spark, medium_feeds)
    sequence_lengths = defaultdict(int)
    for segment in result.collect():
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.98 * 4096 * len(sequence_lengths)
    )
    assert "Exchange" not in get_physical_plan(result)
