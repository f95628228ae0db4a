"""Executor-side tasks for the Katz model. Each operates on one block of documents or one model shard at a time.

Words are identified by their XXH64 hash until the vocabulary assigns them an id. A word's shard is its id modulo
the number of shards. Id 0 represents both an unknown word and padding before the start of a text. The end-of-text
token is treated as a word, and also serves as the context of a text's first word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from hooplake.llm.arrays import (
    factorize,
    invert_permutation,
    sizes_to_offsets,
    concat_ranges,
    sort_with_order,
    take_or_default,
)
from hooplake.llm.cells import pack, unpack
from hooplake.llm.text import Words, iter_full_chunks, hash_values
from hooplake.llm.tries import (
    WORD_MASK,
    ShardedTrie,
    Trie,
    distinct_keys,
    find_key_indices,
    merge_tries,
    pack_trie,
    sort_by_shard,
    decode_ngrams,
    unpack_trie,
)

BLOCKS_SCHEMA = (
    "block bigint, doc_ids array<bigint>, tokens bigint, stream binary, words binary"
)
SHARDS_SCHEMA = "shard int, words binary, ngrams binary, histogram array<bigint>"
MESSAGES_SCHEMA = "shard int, block bigint, cell binary"
CONTEXT_SUMS_SCHEMA = "shard int, context_order bigint, cell binary"

# Pseudocount added to every context count. Without it, a context whose continuations are all too frequent to be
# discounted would leave no probability mass for unseen words.
RESERVED_MASS = 0.01


@dataclass(frozen=True)
class ModelConfig:
    """The maximum n-gram order, the highest count that is discounted, and the number of shards."""

    order: int
    max_discounted: int
    shards: int


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters estimated from the training corpus.

    `tokens` is the token count and `words` is the vocabulary size. `losses[n - 1][r]` is the amount discounted
    from an n-gram of order n with count r.
    """

    tokens: int
    words: int
    losses: np.ndarray
    lost_by_words: float

    @classmethod
    def good_turing(cls, num_tokens: int, histograms: np.ndarray) -> Smoothing:
        """Estimate Katz discounts from per-order count-of-counts histograms with bins 0, 1 ... k + 1 and overflow.

        Discount ratios that are undefined or outside (0, 1], as happens in tiny corpora, default to 1.
        """
        count_freqs = histograms.astype(np.float64)
        k = histograms.shape[1] - 3
        counts = np.arange(1, k + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            tail = (k + 1) * count_freqs[:, [k + 1]] / count_freqs[:, [1]]
            ratios = (
                (counts + 1)
                * count_freqs[:, counts + 1]
                / (counts * count_freqs[:, counts])
                - tail
            ) / (1 - tail)
        discounts = np.pad(
            counts * (1 - np.where((ratios > 0) & (ratios <= 1), ratios, 1)),
            [(0, 0), (1, 1)],
        )
        return cls(
            num_tokens,
            int(histograms[0].sum()),
            discounts,
            float(discounts[0] @ count_freqs[0, :-1]),
        )

    def lost(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each count at this order, which is redistributed to unseen n-grams."""
        return self.losses[order - 1].take(counts, mode="clip")


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into dictionary-encoded blocks, each with its own vocabulary in descending frequency order."""
    for chunk_index, chunk in enumerate(iter_full_chunks(batches, block_bytes)):
        words = Words.of(chunk["text"])
        codes, vocabulary = words.factorize()
        codes = np.insert(codes, words.bounds[1:], len(vocabulary))
        counts = np.bincount(codes)
        _, frequency_order = sort_with_order(counts.max() - counts)
        hashes = hash_values([*vocabulary.to_numpy(zero_copy_only=False), b""]).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 24 | chunk_index],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, chunk.num_rows], chunk["doc_id"]
                ),
                "tokens": [len(codes)],
                "stream": [
                    pack([invert_permutation(frequency_order)[codes], words.counts + 1])
                ],
                "words": [pack([hashes[frequency_order], counts[frequency_order]])],
            }
        )


def send_words(
    batches: Iterator[pa.RecordBatch], shape: ModelConfig, counted: bool
) -> Iterator[pa.RecordBatch]:
    """Route each block's word hashes to their shards, including their counts if `counted` is true."""
    for block in _iter_rows(batches):
        columns = unpack(block["words"])[: 1 + counted]
        yield _build_messages(
            _pack_by_shard(columns[0] % shape.shards, columns), block["block"]
        )


def count_words(messages: pa.Table, shape: ModelConfig) -> pa.Table:
    """Build a shard's vocabulary, sorted by descending frequency so that common words get small ids."""
    hashes, counts = _concat_cells(messages["cell"])
    indices, distinct_hashes = factorize(pa.array(hashes))
    if (len(distinct_hashes) + 1) * shape.shards >= 1 << 31:
        raise OverflowError("The vocabulary has more words than 31-bit ids can number")
    totals = _sum_by_index(indices, counts)
    _, frequency_order = sort_with_order(totals.max() - totals)
    words = pack(
        [
            distinct_hashes.to_numpy()[frequency_order],
            totals[frequency_order],
            np.ones(len(frequency_order)),
        ]
    )
    return _build_shard_row(
        messages["shard"][0].as_py(), words, None, _histogram(totals, shape)
    )


def answer_words(table: pa.Table, requests: pa.Table, shape: ModelConfig) -> pa.Table:
    """Look up the id, count and backoff weight of each word requested from a shard."""
    if not requests.num_rows:
        return _build_responses(requests, [])
    hashes, counts, weights = _unpack_words(table)
    query_hashes = [unpack(cell.as_py())[0] for cell in requests["cell"]]
    indices = pc.fill_null(
        pc.index_in(np.concatenate(query_hashes), pa.array(hashes)), -1
    ).to_numpy()
    ids = np.where(
        indices < 0, 0, (indices + 1) * shape.shards + requests["shard"][0].as_py()
    )
    columns = [
        ids,
        take_or_default(counts, indices, 0),
        take_or_default(weights, indices, 1),
    ]
    return _build_responses(requests, [(column, query_hashes) for column in columns])


def attach_words(block: pa.Table, responses: pa.Table, shape: ModelConfig) -> pa.Table:
    """Replace a block's word hashes with their ids, counts and backoff weights."""
    return block.drop_columns("words").append_column(
        "words", pa.array([pack(_merge_word_responses(block, responses, shape))])
    )


def send_counts(block: pa.Table, responses: pa.Table, shape: ModelConfig) -> pa.Table:
    """Route a block's distinct n-grams to their shards, with local counts and the global count of each last word."""
    (codes, lengths), (ids, word_counts, _) = unpack(
        block["stream"][0].as_py()
    ), _merge_word_responses(block, responses, shape)
    trie = _build_block_trie(ids, codes, lengths, shape)
    last_words = np.zeros(len(trie.keys[0]), np.int32)
    last_words[trie.places[0]] = codes
    columns = [(0, word_counts[last_words]), *enumerate(map(np.bincount, trie.places))]
    return pa.table(_build_messages(trie.cells(columns), block["block"][0].as_py()))


def ask_for_ngrams(
    batches: Iterator[pa.RecordBatch], shape: ModelConfig
) -> Iterator[pa.RecordBatch]:
    """Build per-shard lookup requests for each block's distinct n-grams."""
    for block in _iter_rows(batches):
        trie = _build_block_trie(
            unpack(block["words"])[0], *unpack(block["stream"]), shape
        )
        yield _build_messages(trie.cells(), block["block"])


def count_ngrams(table: pa.Table, messages: pa.Table, shape: ModelConfig) -> pa.Table:
    """Aggregate a shard's n-gram counts across blocks and build a count-of-counts histogram for each order."""
    if not messages.num_rows:
        return table
    tries, columns = zip(
        *(unpack_trie(cell.as_py(), shape.order - 1) for cell in messages["cell"]),
        strict=True,
    )
    trie, indices = merge_tries(tries)
    received_last_word_counts, *partial_counts = map(
        np.concatenate, zip(*columns, strict=True)
    )
    counts = list(map(_sum_by_index, indices, partial_counts))
    last_word_counts = np.zeros(len(trie[0]), np.int64)
    last_word_counts[indices[0]] = received_last_word_counts

    words = _unpack_words(table)
    unpadded_counts = [
        order_counts[keys & WORD_MASK != 0]
        for keys, order_counts in zip(trie, counts, strict=True)
    ]
    histogram = np.concatenate(
        [
            _histogram(order_counts, shape)
            for order_counts in [words[1], *unpadded_counts]
        ]
    )
    ngrams = pack_trie(trie, [last_word_counts, *counts])
    return _build_shard_row(
        messages["shard"][0].as_py(), pack(words), ngrams, histogram
    )


def send_context_sums(
    batches: Iterator[pa.RecordBatch], shape: ModelConfig, smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    """Emit each shard's partial sums per context: discounts, lower-order counts and lower-order discounts."""
    for shard in _iter_rows(batches):
        trie, counts = unpack_trie(shard["ngrams"], shape.order - 1)
        for level, order in enumerate(range(2, shape.order + 1)):
            _, *context = decode_ngrams(trie, level)
            unpadded = context[-1] != 0
            context, ngram_counts, lower_counts = (
                [words[unpadded] for words in context],
                counts[order - 1],
                _lower_order_counts(trie, counts, level),
            )
            terms = [
                smoothing.lost(order, ngram_counts[unpadded]),
                lower_counts[unpadded],
                smoothing.lost(order - 1, lower_counts[unpadded]),
            ]
            if order == 2:
                ids, indices = distinct_keys(np.zeros_like(context[0]), context[0])
                sums = [
                    ids // shape.shards - 1,
                    *(_sum_by_index(indices, term) for term in terms),
                ]
                cells = _pack_by_shard(ids % shape.shards, sums)
            else:
                context_trie = ShardedTrie(context, shape.shards)
                cells = context_trie.cells(
                    [
                        (level - 1, _sum_by_index(context_trie.places[-1], term))
                        for term in terms
                    ]
                )
            yield _build_messages(cells, order - 1, "context_order")


def weigh_contexts(
    table: pa.Table, messages: pa.Table, shape: ModelConfig, smoothing: Smoothing
) -> pa.Table:
    """Compute the backoff weight of each context in a shard so that its next-word probabilities sum to 1."""
    hashes, word_counts, _ = _unpack_words(table)
    trie, counts = _unpack_ngrams(table, shape)
    weights = []
    for order in range(1, shape.order):
        context_counts = counts[order - 1] if order > 1 else word_counts
        lower_counts = (
            _lower_order_counts(trie, counts, order - 2)
            if order > 1
            else smoothing.tokens
        )
        cells = messages.filter(pc.field("context_order") == order)["cell"]
        discounts, lower_seen_counts, lower_discounts = _sum_by_context(
            cells, trie, order, len(context_counts)
        )
        backoff_mass = (discounts + RESERVED_MASS) / (context_counts + RESERVED_MASS)
        lower_unseen_mass = (
            lower_counts - lower_seen_counts + lower_discounts + RESERVED_MASS
        ) / (lower_counts + RESERVED_MASS)
        weights.append(
            np.where(lower_seen_counts > 0, backoff_mass / lower_unseen_mass, 1)
        )
    words = pack([hashes, word_counts, weights[0]])
    ngrams = pack_trie(trie, [*counts[1 : shape.order], *weights[1:]])
    return _build_shard_row(table["shard"][0].as_py(), words, ngrams, [])


def answer_ngrams(table: pa.Table, requests: pa.Table, shape: ModelConfig) -> pa.Table:
    """Look up the n-grams requested from a shard, returning per-order counts followed by backoff weights."""
    if not requests.num_rows:
        return _build_responses(requests, [])
    trie, columns = _unpack_ngrams(table, shape)
    num_levels = shape.order - 1
    query_tries = [
        unpack_trie(cell.as_py(), num_levels)[0] for cell in requests["cell"]
    ]
    indices = find_key_indices(query_tries, trie)
    response_columns = []
    for column_index, level in enumerate([*range(num_levels), *range(num_levels - 1)]):
        values = take_or_default(
            columns[column_index],
            indices[level],
            default=0 if column_index < num_levels else 1,
        )
        response_columns.append(
            (values, [query_trie[level] for query_trie in query_tries])
        )
    return _build_responses(requests, response_columns)


def evaluate(
    block: pa.Table, responses: pa.Table, shape: ModelConfig, smoothing: Smoothing
) -> pa.Table:
    """Score each document in a block by summing the log10 probabilities of its tokens."""
    codes, lengths = unpack(block["stream"][0].as_py())
    ids, word_counts, word_weights = unpack(block["words"][0].as_py())
    indices = [codes, *_build_block_trie(ids, codes, lengths, shape).places]
    columns = _concat_cells(responses.sort_by("shard")["cell"])
    counts = [word_counts, *columns[: shape.order - 1]]
    weights = [word_weights, *columns[shape.order - 1 :]]
    offsets_in_doc = concat_ranges(0, lengths)

    def compute_probabilities(order: int, positions: np.ndarray) -> np.ndarray:
        """Return the discounted probability of seen n-grams, or the weighted lower-order probability of unseen ones."""
        count = counts[order - 1][indices[order - 1][positions]]
        discounted_count = count - smoothing.lost(order, count)
        if order == 1:
            return np.where(
                count > 0, discounted_count, smoothing.lost_by_words + RESERVED_MASS
            ) / (smoothing.tokens + RESERVED_MASS)
        context = indices[order - 2][positions - 1]
        has_context = offsets_in_doc[positions] >= order - 2
        probabilities = discounted_count / (counts[order - 2][context] + RESERVED_MASS)
        needs_backoff = (count == 0) | ~has_context
        weight = np.where(
            has_context[needs_backoff], weights[order - 2][context[needs_backoff]], 1
        )
        probabilities[needs_backoff] = weight * compute_probabilities(
            order - 1, positions[needs_backoff]
        )
        return probabilities

    scores = np.log10(compute_probabilities(shape.order, np.arange(len(codes))))
    add_one_scores = np.log10(
        (word_counts + 1) / (smoothing.tokens + smoothing.words + 1)
    )
    doc_starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (word_counts > 0)[codes], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(add_one_scores[codes], doc_starts),
            "score": np.add.reduceat(scores, doc_starts),
        }
    )


def _merge_word_responses(
    block: pa.Table, responses: pa.Table, shape: ModelConfig
) -> list[np.ndarray]:
    """Merge the shards' word lookup responses and restore the block's vocabulary order."""
    indices = invert_permutation(
        sort_by_shard(unpack(block["words"][0].as_py())[0] % shape.shards)[0]
    )
    return [
        column[indices] for column in _concat_cells(responses.sort_by("shard")["cell"])
    ]


def _build_block_trie(
    ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray, shape: ModelConfig
) -> ShardedTrie:
    """Build a sharded trie of a block's n-grams.

    Every block ends with an end-of-text token, so rolling the stream also places one before its first word.
    """
    sorted_ids, ranks = distinct_keys(
        np.zeros(len(ids) + 1, np.int64), np.append(ids, 0)
    )
    stream = ranks[codes]
    doc_starts = sizes_to_offsets(lengths)[:-1]
    windows = [np.roll(stream, lag) for lag in range(shape.order)]
    for lag in range(2, shape.order):
        windows[lag][concat_ranges(doc_starts, np.minimum(lengths, lag - 1))] = 0
    return ShardedTrie(windows, shape.shards, sorted_ids)


def _sum_by_context(
    cells: pa.ChunkedArray, trie: Trie, order: int, num_contexts: int
) -> list[np.ndarray]:
    """Aggregate the shards' partial sums for each context of the given order."""
    if not len(cells):
        return [np.zeros(num_contexts)] * 3
    context_tries, columns = zip(
        *(unpack_trie(cell.as_py(), order - 1) for cell in cells), strict=True
    )
    columns = list(map(np.concatenate, zip(*columns, strict=True)))
    indices = find_key_indices(context_tries, trie)[-1] if order > 1 else columns[0]
    return [np.bincount(indices, column, num_contexts) for column in columns[-3:]]


def _lower_order_counts(trie: Trie, counts: list[np.ndarray], level: int) -> np.ndarray:
    """For each n-gram at a trie level, return the count of the (n-1)-gram obtained by dropping its first word."""
    return counts[level][trie[level] >> 32] if level else counts[0]


def _unpack_words(table: pa.Table) -> list[np.ndarray]:
    return (
        unpack(table["words"][0].as_py())
        if table.num_rows
        else [np.zeros(0, np.int64)] * 3
    )


def _unpack_ngrams(
    table: pa.Table, shape: ModelConfig
) -> tuple[Trie, list[np.ndarray]]:
    cell = table["ngrams"][0].as_py() if table.num_rows else None
    empty = np.zeros(0, np.int64)
    return (
        unpack_trie(cell, shape.order - 1)
        if cell
        else ([empty] * (shape.order - 1), [empty] * 2 * shape.order)
    )


def _sum_by_index(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(places, values).astype(values.dtype)


def _histogram(counts: np.ndarray, shape: ModelConfig) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, shape.max_discounted + 2), minlength=shape.max_discounted + 3
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _concat_cells(cells: pa.ChunkedArray) -> list[np.ndarray]:
    return list(
        map(np.concatenate, zip(*(unpack(cell.as_py()) for cell in cells), strict=True))
    )


def _pack_by_shard(
    shard_ids: np.ndarray, columns: list[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    sort_order, shards, offsets = sort_by_shard(shard_ids)
    for i, shard in enumerate(shards.tolist()):
        yield shard, pack(
            [column[sort_order[offsets[i] : offsets[i + 1]]] for column in columns]
        )


def _build_messages(
    cells: Iterable[tuple[int, bytes]], sender: int, sender_column: str = "block"
) -> pa.RecordBatch:
    cells_by_shard = dict(cells)
    shards = pa.array(cells_by_shard.keys(), pa.int32())
    payloads = pa.array(cells_by_shard.values(), pa.binary())
    return pa.record_batch(
        {"shard": shards, sender_column: np.full(len(shards), sender), "cell": payloads}
    )


def _build_responses(
    requests: pa.Table, columns: list[tuple[np.ndarray, list[np.ndarray]]]
) -> pa.Table:
    """Split result columns into one response per requesting block.

    Each entry in `columns` pairs the result values with the keys requested by each block.
    """
    parts = (
        np.split(values, sizes_to_offsets(list(map(len, keys)))[1:-1])
        for values, keys in columns
    )
    cells = pa.array(map(pack, zip(*parts, strict=True)), pa.binary())
    return pa.table(
        {"shard": requests["shard"], "block": requests["block"], "cell": cells}
    )


def _build_shard_row(
    shard: int, words: bytes, ngrams: bytes | None, histogram: Iterable[int]
) -> pa.Table:
    cells = [pa.array([cell], pa.binary()) for cell in (words, ngrams)]
    columns = [
        pa.array([shard], pa.int32()),
        *cells,
        pa.array([histogram], pa.list_(pa.int64())),
    ]
    return pa.table(columns, ["shard", "words", "ngrams", "histogram"])
