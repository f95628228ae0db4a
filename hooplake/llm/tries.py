"""Sharded n-gram tries stored as sorted arrays.

A trie has one key array per n-gram order, starting at 2, and stores words in reverse order. A bigram's key is
`last word << 32 | previous word`. A longer n-gram's key is `suffix index << 32 | first word`. N-grams are sharded
by their last two words, so each is co-located with the n-grams it backs off to.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from hooplake.llm.arrays import (
    find_in_sorted,
    invert_permutation,
    sizes_to_offsets,
    sort_with_order,
)
from hooplake.llm.cells import pack, unpack

WORD_MASK = 0xFFFFFFFF
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

Trie = list[np.ndarray]


def sort_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort items by shard, the distinct shard ids, and their boundary offsets."""
    sorted_ids, order = sort_with_order(shard_ids)
    starts = np.flatnonzero(
        np.append(len(order) > 0, sorted_ids[1:] != sorted_ids[:-1])
    )
    return order, sorted_ids[starts], np.append(starts, len(order))


def distinct_keys(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack high and low halves into keys, returning the sorted distinct keys and each input pair's index in them."""
    low_bit_width = int(low.max(initial=0)).bit_length()
    sorted_keys, order = sort_with_order(high.astype(np.int64) << low_bit_width | low)
    is_first = np.ones(len(order), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    inverse = np.empty(len(order), np.int32)
    unique_keys = sorted_keys[np.flatnonzero(is_first)]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return (
        unique_keys >> low_bit_width << 32 | unique_keys & (1 << low_bit_width) - 1,
        inverse,
    )


class ShardedTrie:
    """A trie of the distinct n-grams in a set of word windows, with each level sorted by shard.

    `windows` holds one array per word position, last word first. If `ids` lists the word ids in ascending order,
    the windows hold indices into that list, which sort faster. `places[k][i]` is the index of window i's n-gram
    of order k + 2.
    """

    def __init__(
        self,
        windows: Sequence[np.ndarray],
        num_shards: int,
        ids: np.ndarray | None = None,
    ):
        keys, inverse = distinct_keys(windows[0], windows[1])
        if ids is not None:
            keys = ids[keys >> 32] << 32 | ids[keys & WORD_MASK]
        order, self._shards, shard_offsets = sort_by_shard(
            (keys * _HASH_MULTIPLIER >> 32 & WORD_MASK) * num_shards >> 32
        )
        self.keys = [keys[order]]
        self.places = [invert_permutation(order)[inverse]]
        self._cuts = [shard_offsets]
        for words in windows[2:]:
            keys, inverse = distinct_keys(self.places[-1], words)
            self.keys.append(
                keys if ids is None else keys & ~WORD_MASK | ids[keys & WORD_MASK]
            )
            self.places.append(inverse)
            self._cuts.append(np.searchsorted(keys, self._cuts[-1] << 32))

    def cells(
        self, columns: Sequence[tuple[int, np.ndarray]] = ()
    ) -> Iterator[tuple[int, bytes]]:
        """Serialize each shard's trie with its slice of `columns`, given as (level, one value per key) pairs."""
        for i, shard_id in enumerate(self._shards.tolist()):
            level_slices = [
                slice(shard_offsets[i], shard_offsets[i + 1])
                for shard_offsets in self._cuts
            ]
            base_offsets = [
                0,
                *(level_slice.start << 32 for level_slice in level_slices[:-1]),
            ]
            trie = [
                keys[level_slice] - base
                for keys, level_slice, base in zip(
                    self.keys, level_slices, base_offsets, strict=True
                )
            ]
            yield shard_id, pack_trie(
                trie, [values[level_slices[level]] for level, values in columns]
            )


def pack_trie(trie: Trie, columns: Sequence[np.ndarray]) -> bytes:
    """Serialize a trie and columns into one cell, delta-encoding the keys' high halves as they increase slowly."""
    return pack(
        [
            *(
                half
                for keys in trie
                for half in (np.diff(keys >> 32, prepend=0), keys & WORD_MASK)
            ),
            *columns,
        ]
    )


def unpack_trie(cell: bytes, num_levels: int) -> tuple[Trie, list[np.ndarray]]:
    """Deserialize a trie with `num_levels` levels, and its columns, from the output of `pack_trie`."""
    columns = unpack(cell)
    return [
        np.cumsum(columns[2 * k]) << 32 | columns[2 * k + 1] for k in range(num_levels)
    ], columns[2 * num_levels :]


def merge_tries(tries: Sequence[Trie]) -> tuple[Trie, list[np.ndarray]]:
    """Return the union of `tries` and, for each level, the new indices of their concatenated keys."""
    merged, merged_indices = [], []
    for level, key_arrays in enumerate(zip(*tries, strict=True)):
        keys = np.concatenate(key_arrays)
        high = keys >> 32
        if level:
            base_offsets = np.repeat(
                sizes_to_offsets([len(trie[level - 1]) for trie in tries])[:-1],
                list(map(len, key_arrays)),
            )
            high = merged_indices[-1][high + base_offsets]
        unique_keys, inverse = distinct_keys(high, keys & WORD_MASK)
        merged.append(unique_keys)
        merged_indices.append(inverse)
    return merged, merged_indices


def find_key_indices(query_tries: Sequence[Trie], table: Trie) -> list[np.ndarray]:
    """For each level, return the indices in `table` of the concatenated keys of `query_tries`, or -1 if missing."""
    # Look up keys in sorted order, which is several times faster than random access into the table.
    merged, merged_indices = merge_tries(query_tries)
    table_indices = []
    for level, keys in enumerate(merged):
        table_indices.append(
            find_in_sorted(
                (
                    table_indices[-1][keys >> 32] << 32 | keys & WORD_MASK
                    if level
                    else keys
                ),
                table[level],
            )
        )
    return [
        merged_to_table[query_to_merged]
        for merged_to_table, query_to_merged in zip(
            table_indices, merged_indices, strict=True
        )
    ]


def decode_ngrams(trie: Trie, level: int) -> list[np.ndarray]:
    """Decode a level's n-grams into one array of word ids per position, last word first."""
    high = trie[level] >> 32
    first_words = trie[level] & WORD_MASK
    return (
        [*(words[high] for words in decode_ngrams(trie, level - 1)), first_words]
        if level
        else [high, first_words]
    )
