"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Text is split into words on ASCII whitespace, punctuation and control characters, and A-Z is lowercased.
A *window* is a sequence of consecutive words in a benchmark item, represented as a set of (shingle, offset)
pairs. If a document must contain m of a window's n shingles, it must contain one of any n - m + 1 of them. So:

1. Scan the corpus to count the frequency of each benchmark shingle.
2. Index each window by its prefix: its n - m + 1 rarest shingles. Exact matching needs only one.
3. Scan the corpus again for prefix shingles and join the occurrences with the index.
4. Drop candidate pairs where the document is too short or the window would be out of bounds at that position.
5. Verify the remaining candidates word by word against a document span of the same length as the window.

Both scans prefilter shingles with a bitmap of bounded size. The benchmark itself is never broadcast and can be
arbitrarily large, and the document texts are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.llm.arrays import to_list_array, owners, concat_ranges
from hooplake.llm.documents import (
    ROW_KEY,
    ROW_KEY_DDL,
    select_keyed_rows,
    select_keyed_texts,
)
from hooplake.llm.storage import configure_arrow_batch_size, materialize_table
from hooplake.llm.text import NOT_ALPHANUMERIC, Words, iter_chunks, hash_values
from hooplake.operators.joins import broadcast_if_small

_BITS_PER_SHINGLE = 1024
_MAX_BITMAP_BITS = 1 << 28
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBES_SCHEMA = "array<struct<shingle: bigint, position: bigint, context_start: bigint, context: string>>"


@dataclass(frozen=True)
class OverlapRule:
    """Matching parameters and thresholds for contamination.

    A window has `window_words` words; a shorter item is a single window. A window matches where at least
    `min_containment` of its shingles appear at their expected offsets, so 1 requires an exact match. A document
    is contaminated if it has a match and the fraction of its words covered by matches is at least `min_hit_share`.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: Fraction = Fraction(1)
    min_hit_share: Fraction = Fraction(1, 20)

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and min_containment must be above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Returns `doc_id`, `n_words`, the sorted `hit_words` (zero-based positions covered by any window match), the
    `item_ids` of those windows as sorted strings, and `contaminated`. Null text has no words, and items without
    words have no windows. Duplicate items count once. Items with a null id add to `hit_words` but not `item_ids`.
    """
    return _compute_overlaps(documents, benchmark, rule).drop(*ROW_KEY)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns.

    Item ids are not read, so the cost of a window does not depend on how many items share it.
    """
    items = benchmark.select(F.lit(None).alias("item_id"), "text")
    flagged = materialize_table(
        _compute_overlaps(documents, items, rule)
        .filter("contaminated")
        .select(*ROW_KEY),
        "contaminated",
    ).rows
    return (
        select_keyed_rows(documents)
        .join(broadcast_if_small(flagged, flagged.count()), ROW_KEY, "left_anti")
        .select("row.*")
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_keyed_texts(documents)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = items.mapInArrow(
        partial(_extract_windows, rule=rule),
        "item_id string, window string, size bigint, shingles array<bigint>",
    )
    with materialize_table(windows, "windows") as windows:
        width = F.least("size", F.lit(rule.shingle_words))
        widths = sorted(windows.agg(F.collect_set(width)).first()[0])
        with materialize_table(
            _build_prefix_index(texts, windows, widths, rule), "prefixes"
        ) as prefixes:
            probe_fn = partial(
                _probe_documents,
                bitmap=_broadcast_bitmap(prefixes),
                widths=widths,
                reach=rule.window_words,
            )
            scan = texts.mapInArrow(
                probe_fn,
                f"{ROW_KEY_DDL}, doc_id bigint, n_words bigint, probes {_PROBES_SCHEMA}",
            )
            scanned = materialize_table(scan, "probes").rows
            hits = materialize_table(
                _aggregate_hits(_find_window_matches(scanned, prefixes, rule), windows),
                "hits",
            ).rows

    hit_words = F.coalesce("hit_words", F.array().cast("array<bigint>"))
    n_hit = F.size(hit_words).cast("bigint")
    threshold = rule.min_hit_share
    return (
        scanned.drop("probes")
        .join(hits, ROW_KEY, "left")
        .withColumns(
            {
                "hit_words": hit_words,
                "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
                "contaminated": (n_hit > 0)
                & (
                    n_hit * threshold.denominator
                    >= F.col("n_words") * threshold.numerator
                ),
            }
        )
    )


def _build_prefix_index(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int], rule: OverlapRule
) -> DataFrame:
    """Index each distinct window by its rarest shingles, with their offsets and the required match count."""
    distinct_windows = windows.select("window", "size", "shingles").dropDuplicates(
        ["window"]
    )
    count_fn = partial(
        _count_shingles,
        bitmap=_broadcast_bitmap(
            windows.select(F.explode("shingles").alias("shingle"))
        ),
        widths=widths,
    )
    counts = texts.select("text").mapInArrow(
        count_fn, "shingle bigint, frequency bigint"
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))

    total = F.size("shingles").cast("bigint")
    threshold = rule.min_containment
    min_matches = F.ceil(total * threshold.numerator / threshold.denominator)
    shingles = distinct_windows.select(
        "window",
        "size",
        total.alias("total"),
        min_matches.alias("needed"),
        F.posexplode("shingles").alias("at", "shingle"),
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "at"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    in_prefix = F.col("rank") <= F.col("total") - F.col("needed") + 1
    return ranked.filter(in_prefix & F.col("frequency").isNotNull()).drop(
        "rank", "frequency"
    )


def _find_window_matches(
    scanned: DataFrame, prefixes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the document key, window and start position of each verified match."""
    probes = scanned.select(*ROW_KEY, "n_words", F.inline("probes"))
    candidates = probes.join(prefixes, "shingle").withColumn(
        "start", F.col("position") - F.col("at")
    )
    long_enough = F.col("size") <= F.col("n_words")
    in_bounds = F.col("start").between(0, F.col("n_words") - F.col("size"))
    is_match = F.when(
        long_enough & in_bounds, _count_matching_shingles(rule) >= F.col("needed")
    )
    return candidates.filter(is_match).select(*ROW_KEY, "window", "start")


def _count_matching_shingles(rule: OverlapRule) -> Column:
    """Count the window's shingles that appear at their expected offsets in the document span at `start`."""
    slice_start = (F.col("start") - F.col("context_start") + 1).cast("int")
    span_words = F.slice(
        F.split("context", " "), slice_start, F.col("size").cast("int")
    )
    word_matches = F.zip_with(
        span_words, F.split("window", " "), lambda actual, expected: actual == expected
    )
    width = F.least("size", F.lit(rule.shingle_words))

    def accumulate(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc.run + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc.found + (run_length >= width).cast("int")).alias("found"),
        )

    return F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("found")),
        accumulate,
    ).found


def _aggregate_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    hit_ranges = F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1))
    by_document = matches.join(
        windows.select("window", "size", "item_id").distinct(), "window"
    ).groupBy(*ROW_KEY)
    return by_document.agg(
        F.sort_array(F.array_distinct(F.flatten(hit_ranges))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _broadcast_bitmap(shingles: DataFrame) -> Broadcast:
    """Broadcast a bitmap (32 MB max) indexed by the high bits of `shingle`. Collisions only add false positives."""
    num_distinct = shingles.agg(F.approx_count_distinct("shingle")).first()[0]
    slot_bits = (
        min(max(num_distinct, 1) * _BITS_PER_SHINGLE, _MAX_BITMAP_BITS) - 1
    ).bit_length()
    slots = shingles.select(
        F.shiftrightunsigned("shingle", 64 - slot_bits).alias("slot")
    )
    by_word = slots.groupBy(F.shiftright("slot", 6).alias("word"))
    nonzero_words = by_word.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (slot_bits - 6), "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _hash_words(words: Words) -> np.ndarray:
    codes, vocabulary = words.factorize()
    return hash_values(vocabulary.to_numpy(zero_copy_only=False))[codes]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word shingle starting at each word. Hashes that cross the end of a text are invalid."""
    hashes = word_hashes
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + np.roll(word_hashes, -offset)
    return hashes


def _filter_shingles(
    words: Words, bitmap: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word index and hash of each shingle that passes the bitmap, sorted by start."""
    word_hashes = _hash_words(words)
    slot_bits = (8 * len(bitmap) - 1).bit_length()
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingles = _hash_shingles(word_hashes, width)
        slots = (shingles >> (64 - slot_bits)).view(np.int64)
        starts = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        in_bounds = starts + width <= words.bounds[text_idx + 1]
        candidates.append(
            np.stack([text_idx, starts, shingles[starts].view(np.int64)])[:, in_bounds]
        )
    text_idx, starts, hashes = np.hstack(candidates)
    order = np.argsort(starts, kind="stable")
    return text_idx[order], starts[order], hashes[order]


def _extract_windows(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
        word_hashes = _hash_words(words)
        sizes = np.minimum(words.counts, rule.window_words)
        for size in np.unique(sizes[sizes > 0]):
            window_counts = np.where(sizes == size, words.counts - size + 1, 0)
            starts = concat_ranges(words.bounds[:-1], window_counts)
            width = min(size, rule.shingle_words)
            shingle_counts = np.full(len(starts), size - width + 1)
            shingles = _hash_shingles(word_hashes, width).view(np.int64)[
                concat_ranges(starts, shingle_counts)
            ]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(owners(window_counts)),
                    "window": pa.array(words.runs(starts, size), pa.string()),
                    "size": np.full(len(starts), size),
                    "shingles": to_list_array(shingle_counts, shingles),
                }
            )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], bitmap: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        *_, shingles = _filter_shingles(
            Words.of(chunk["text"], NOT_ALPHANUMERIC), bitmap.value, widths
        )
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "frequency"]
        )


def _probe_documents(
    batches: Iterator[pa.RecordBatch],
    bitmap: Broadcast,
    widths: Sequence[int],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and candidate shingles, with enough context to verify any enclosing window."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
        text_idx, starts, shingles = _filter_shingles(words, bitmap.value, widths)
        low = np.maximum(starts - reach + 1, words.bounds[text_idx])
        high = np.minimum(starts + reach, words.bounds[text_idx + 1])
        probes = pa.record_batch(
            {
                "shingle": shingles,
                "position": starts - words.bounds[text_idx],
                "context_start": low - words.bounds[text_idx],
                "context": pa.array(words.runs(low, high - low), pa.string()),
            }
        )
        probes_by_text = to_list_array(
            np.bincount(text_idx, minlength=chunk.num_rows), probes.to_struct_array()
        )
        with_counts = chunk.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("probes", probes_by_text)
