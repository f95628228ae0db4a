"""SimHash near-duplicate detection, using Golay-code blocking keys to find fingerprints at a small Hamming distance.

Fingerprints are deduplicated before the search. Those that share a blocking key are compared exactly, in tiles
of bounded size, and each task emits only the edges needed to preserve its connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import owners, concat_ranges, rebatch_by_key
from hooplake.llm.components import connected_components, find_local_roots
from hooplake.llm.documents import ROW_KEY, select_keyed_rows, select_keyed_texts
from hooplake.llm.golay import MAX_DISTANCE, fuzzy_keys
from hooplake.llm.storage import configure_arrow_batch_size, materialize_table
from hooplake.llm.text import Words, hash_values, apply_text_udf
from hooplake.operators.joins import broadcast_if_small

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts. Text with
    fewer than `shingle_words` words forms a single shingle. Text that is null or has no words gives 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates and return each document's `doc_id`, `fingerprint` and `component_id`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    lowest id in the connected component, or null if all its ids are null. Texts without words share fingerprint
    0 and are linked like any others.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    groups = materialize_table(
        members.groupBy("label").agg(F.min("doc_id").alias("component_id")), "groups"
    ).rows
    return members.join(groups, "label").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    counts = members.groupBy(
        "label", F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY
    ).count()
    canonical = (
        counts.groupBy("label")
        .agg(F.min(F.struct("unnamed", *ROW_KEY, "count")).alias("first"))
        .select("first.*")
    )
    canonical = materialize_table(canonical, "representatives").rows

    drop_keys = members.join(
        canonical.filter(F.col("count") == 1), ROW_KEY, "left_anti"
    ).select(*ROW_KEY)
    drop_keys = materialize_table(drop_keys.distinct(), "duplicates").rows
    deduped = select_keyed_rows(documents).join(
        broadcast_if_small(drop_keys, drop_keys.count()), ROW_KEY, "left_anti"
    )
    # Deduplicating rows with identical id and text requires aggregating full rows. Usually there are none.
    tied_keys = canonical.filter(F.col("count") > 1)
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            select_keyed_rows(documents)
            .dropDuplicates(ROW_KEY)
            .join(tied_keys, ROW_KEY, "left_semi")
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, slice_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same connectivity as all near-duplicate pairs.

    A skewed key with more than `slice_size` fingerprints is salted into slices of about that size, and each pair
    of slices forms one tile. No pair is missed, and no task has to hold an entire bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    with materialize_table(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    ) as distinct:
        keyed = distinct.mapInArrow(_add_blocking_keys, "key int, fingerprint bigint")
        shared_keys = keyed.groupBy("key").count().filter(F.col("count") > 1)
        with materialize_table(
            shared_keys.select(
                "key", F.ceil(F.col("count") / slice_size).alias("slices")
            ),
            "buckets",
        ) as buckets:
            salt = F.pmod(F.xxhash64("fingerprint"), "slices")
            other_salt = F.col("other")
            replicated = keyed.join(buckets, "key").withColumn(
                "other", F.explode(F.sequence(F.lit(0), buckets.slices - 1))
            )
            tile = F.xxhash64(
                "key", F.least(salt, other_salt), F.greatest(salt, other_salt)
            )
            tiles = (
                replicated.select(tile.alias("tile"), "fingerprint")
                .repartition("tile")
                .sortWithinPartitions("tile")
            )
            edges = tiles.mapInArrow(
                partial(_verify_candidates, max_distance=max_distance),
                "a bigint, b bigint",
            )
            return materialize_table(edges, "links").rows


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's row key, id, fingerprint and connected component label."""
    configure_arrow_batch_size(documents.sparkSession)
    hashed = select_keyed_texts(documents).select(
        *ROW_KEY, "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    with materialize_table(hashed, "fingerprints") as hashed:
        labels = connected_components(link_fingerprints(hashed, max_distance)).toDF(
            "fingerprint", "label"
        )
        members = hashed.join(labels, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
        return materialize_table(members, "members").rows


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = owners(shingle_counts)
    shingle_hashes = hash_values(
        words.runs(concat_ranges(words.bounds[:-1], shingle_counts), widths[text_idx])
    )
    hash_bytes = shingle_hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _add_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        indices, keys = fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and link each matched fingerprint to the root of its local component."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
        rows = np.arange(len(tiles))
        max_offsets = np.searchsorted(tiles, tiles, side="right") - rows - 1
        edges = [np.empty((2, 0), np.int64)]
        for offset in range(1, max_offsets.max() + 1):
            rows = rows[max_offsets[rows] >= offset]
            matches = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            edges.append(np.stack([node_ids[matches], node_ids[matches + offset]]))
        roots = distinct[find_local_roots(len(distinct), *np.hstack(edges))]
        yield pa.record_batch(
            {"a": roots[roots != distinct], "b": distinct[roots != distinct]}
        )
