"""Encode batches of texts as token ids, using a vocabulary file from the `tokenizers` library."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hooplake.llm.arrays import invert_permutation, to_list_array
from hooplake.llm.text import Words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 2_000
# Matches a Latin-1 letter followed by trailing ASCII punctuation. Excludes brackets, which special tokens use.
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-zß-öø-ÿ])([!-/:;?]+)$"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file with its end-of-document and padding token ids.

    Set `by_word` if the tokenizer drops whitespace, never merges a letter with the punctuation after it, and has no
    rule that rewrites or splits specific words. Each distinct word is then encoded only once, which gives the same
    ids many times faster.
    """

    path: str
    end_id: int
    pad_id: int = 0
    by_word: bool = False


class Encoder:
    """Encodes texts as token ids without adding special tokens. A null text encodes to an empty list.

    The encoder holds the contents of the vocabulary file (a few megabytes) and is meant to be broadcast. Each worker
    then builds its tokenizer once and reuses a bounded cache of encoded words across tasks.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._definition = Path(vocabulary.path).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.vocabulary.by_word:
            return _encode_by_word(texts, self._without_attached_marks)
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table that reproduces normalization and pre-tokenization for Latin-1 letters.

        None if the tokenizer may split a sequence of letters or normalize a letter differently in context.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [normalized]
                if pre_tokenizer is None
                else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            )

        if any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return None
        translation_table = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
        return (
            translation_table
            if all(translation_table.values())
            and pre_tokenize(all_pairs) == [all_pairs.translate(translation_table)]
            else None
        )

    def _without_attached_marks(self, words: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._recalled,
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cache_to_input = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_hits = np.flatnonzero(cache_to_input >= 0)
        cache_misses = np.delete(np.arange(len(words)), cache_to_input[cache_hits])
        is_alpha = pc.match_substring_regex(
            words.take(cache_misses), f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        is_alpha = is_alpha & (self._spelling is not None)
        fast_path_indices = cache_misses[is_alpha]
        fallback_indices = cache_misses[~is_alpha]
        encoded_batches = [
            *_encode_in_batches(self._modelled, words.take(fast_path_indices)),
            *_encode_in_batches(self._encoded, words.take(fallback_indices)),
        ]
        cache_misses = np.append(fast_path_indices, fallback_indices)
        ids = pa.concat_arrays([self._ids.take(cache_hits), *encoded_batches]).take(
            invert_permutation(np.append(cache_to_input[cache_hits], cache_misses))
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        return ids

    def _modelled(self, words: pa.Array) -> pa.ListArray:
        """Pass alphabetic words directly to the model, as normalizing and pre-tokenizing cost several times more."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        token_counts = []
        ids = []
        for word in words.to_numpy(zero_copy_only=False):
            tokens = tokenize(word.translate(translation_table))
            token_counts.append(len(tokens))
            ids += [token.id for token in tokens]
        return to_list_array(token_counts, pa.array(ids, pa.uint32()))

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(token_counts, pa.array(encoding.ids, pa.uint32()))


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.ListArray], words: pa.Array
) -> list[pa.ListArray]:
    return [
        encode(words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(words), _WORDS_PER_CALL)
    ]


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = Words.of(texts, lower=False)
    codes, distinct_words = words.factorize()
    ids = encode_distinct(distinct_words.cast(pa.string())).take(codes)
    return to_list_array(np.diff(ids.offsets.to_numpy()[words.bounds]), ids.values)
