"""Tests for SimHash grouping against an all-pairs reference, Golay key recall, and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hooplake.llm import queries
from hooplake.llm.components import connected_components
from hooplake.llm.golay import fuzzy_keys, nearby_indices
from hooplake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    sort_rows,
    make_corpus,
    make_edge_case_rows,
    split_words,
    words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    tokens = split_words(text)
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates(rng):
    texts = []
    for _ in range(6):
        tokens = words(rng, 400)
        for _ in range(12):
            tokens[rng.randrange(len(tokens))] = "changed"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    return list(enumerate(texts + [texts[0].upper().replace(" ", "\t ")] * 30))


def test_23_bit_word_maps_to_one_or_six_golay_indices():
    positions, indices = nearby_indices(
        np.random.default_rng(0).integers(0, 1 << 23, 5000)
    )
    assert (
        set(np.bincount(positions)) == {1, 6}
        and 0 <= indices.min()
        and indices.max() < 4096
    )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    masks = np.array(
        [
            sum(1 << b for b in bits)
            for n in range(4)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    for fingerprint in [
        np.uint64(0),
        *np.random.default_rng(1).integers(0, 2**64, 12, np.uint64),
    ]:
        positions, keys = fuzzy_keys(fingerprint ^ masks)
        assert len(np.unique(positions[np.isin(keys, keys[positions == 0])])) == len(
            masks
        )


@pytest.mark.parametrize("distance, slice_size", [(3, 512), (3, 7), (1, 7)])
def test_dense_cluster_components_match_all_pairs(spark, distance, slice_size):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << b for b in rng.sample(range(0, 64, 3), rng.randint(0, 6)))
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint")
    edges = link_fingerprints(df, distance, slice_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_groups_match_all_pairs_with_edge_cases(spark):
    rng = random.Random(3)
    rows = make_near_duplicates(rng) + make_edge_case_rows(rng)
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 3))
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(bits):
        return min(
            (
                i
                for (i, _), b in zip(rows, fingerprints, strict=True)
                if b in components[bits] and i is not None
            ),
            default=None,
        )

    documents = make_corpus(spark, rows)
    expected = [
        (doc_id, bits, get_min_doc_id(bits))
        for (doc_id, _), bits in zip(rows, fingerprints, strict=True)
    ]
    assert sort_rows(near_duplicate_groups(documents).collect()) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [get_min_doc_id(min(members))] for members in set(components.values())
    )


def test_long_chain_and_star_form_two_components(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(300)]
        + [(5000, 5000)]
    )
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert (
        len(labels) == 601
        and len({(node < 1000, label) for node, label in labels.items()}) == 2
    )
    assert labels[0] != labels[1000]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_groups(make_corpus(spark, []), max_distance=4)


def test_query_formats_fingerprints_as_hex(spark, small_feeds):
    rows = queries.read_table(spark, small_feeds, "documents").collect()
    expected = [
        (row.doc_id, f"{reference_simhash(row.text) % 2**64:016x}") for row in rows
    ]
    assert sort_rows(
        queries.simhash_groups(spark, small_feeds).drop("component_id").collect()
    ) == sort_rows(expected)
