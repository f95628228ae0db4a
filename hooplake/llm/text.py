"""Vectorized word splitting and hashing for batches of texts, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from hooplake.llm.arrays import factorize, sizes_to_offsets, owners, slice_by_size

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches the seed of Spark's built-in `xxhash64`, so both produce the same hashes.
HASH_SEED = 42
# Approximate amount of text a task processes at a time, chosen to bound memory use and suit the CPU caches.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` bytes in the `text` column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), target_bytes):
            yield batch[row_slice]


def iter_full_chunks(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks`, but coalesce small batches so that every chunk except the last reaches `min_bytes`.

    Each text counts one extra byte for its terminator.
    """
    pending, remaining_bytes = [], min_bytes
    for batch in batches:
        offsets = sizes_to_offsets(byte_lengths(batch["text"]) + 1)
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= batch.num_rows:
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = min_bytes
            start = end
        if start < batch.num_rows:
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_size(byte_lengths(texts), CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def flatten(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts into one byte string and return it with their start offsets, followed by the total length."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
        null_handling="replace",
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terminated) + 1)
    return data.to_pybytes()[: offsets[-1]], offsets


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and its value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Return the slice of `data` for each half-open range. Ranges may overlap."""
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Each word in `data` is followed by one space, so any n-gram is a slice.

    Word i starts at byte `starts[i]`, and text j at word `bounds[j]`. Both offset arrays end with the total length.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> Words:
        """Split texts on runs of the ASCII `separators`, which include the space. `lower` lowercases A-Z only."""
        data, offsets = flatten(texts, b" ")
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        normalized = np.frombuffer(
            data.translate(translation_table.lower() if lower else translation_table),
            np.uint8,
        )
        is_word_byte = normalized != _SPACE
        prev_is_word_byte = np.roll(is_word_byte, 1)
        collapsed = normalized[is_word_byte | prev_is_word_byte]
        starts = np.concatenate([[0], np.flatnonzero(collapsed == _SPACE) + 1])
        return cls(
            collapsed.tobytes(),
            starts,
            np.searchsorted(np.flatnonzero(is_word_byte & ~prev_is_word_byte), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(self.counts)

    def runs(
        self, start_indices: np.ndarray, num_words: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the space-separated n-grams of `num_words` words (at least one) starting at the given word indices."""
        return slice_ranges(
            self.data,
            self.starts[start_indices],
            self.starts[start_indices + num_words] - 1,
        )

    def factorize(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the vocabulary as a binary array."""
        codes, terminated_words = factorize(to_binary_array(self.data, self.starts))
        return codes, pc.binary_replace_slice(terminated_words, -1, 2**31 - 1, b"")
