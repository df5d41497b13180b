"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfhouse.llm import queries, simhash
from shelfhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    compute_fingerprints,
    find_near_duplicate_groups,
    tiling_masks,
)
from shelfhouse.sources.scratch import materialize
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    split_on_whitespace,
)


def reference_fingerprint(text, shingle_size=3):
    words = split_on_whitespace(text, lowered=True)
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(values, radius):
    bits = np.array([value % 2**64 for value in values], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(n, n) for n in range(30)
    ]
    for batch in (texts, ["", " "]):
        actual = compute_fingerprints(pa.array(batch), size).view(np.uint64)
        assert actual.tolist() == [reference_fingerprint(text, size) for text in batch]


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_hamming_pairs(fingerprints, 3)]
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))
    expected = [
        (n, f"{value:016x}", component_ids[n]) for n, value in zip(ids, fingerprints)
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 4096), (3, 100), (3, 8), (6, 8), (0, 8)]
)
def test_tiling_preserves_connectivity_of_chains_and_dense_cluster(
    spark, radius, tile_size
):
    rng = random.Random(radius)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = {0, 2**64 - 1, 2**63, *(flip_bits(2**63 + 12345, 2) for _ in range(500))}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(10):
            values.add(value := flip_bits(value, rng.randint(1, radius + 1)))
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(table(spark, zip(values), "fingerprint long"))

    edges = find_fingerprint_edges(fingerprints_df, radius, tile_size).collect()
    expected = [
        (values[a], values[b])
        for a, b in brute_force_hamming_pairs(values, radius)
        if a < b
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)
    assert len(edges) <= len(expected) / 2


@pytest.mark.parametrize("size", [0, 10**4, 10**5, 10**9, 10**10, 10**11])
def test_masks_cover_all_three_bit_flips_and_bound_comparisons_per_fingerprint(size):
    masks = tiling_masks(size, 3)
    for positions in combinations(range(64), 3):
        flipped_bits = sum(1 << position for position in positions)
        assert any(not mask & flipped_bits for mask in masks)
    assert sum(size >> mask.bit_count() for mask in masks) <= 40 * simhash.TILE_SIZE


def test_large_corpus_tiling_finds_same_edges(spark, monkeypatch):
    monkeypatch.setattr(simhash, "tiling_masks", lambda *_: tiling_masks(10**12, 3))
    rng = random.Random(1)
    originals = [rng.getrandbits(64) for _ in range(500)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for value in originals
    ]
    pairs = np.array([originals, near_duplicates], np.uint64).view(np.int64)
    fingerprints_df = materialize(
        table(spark, zip(pairs.ravel().tolist()), "fingerprint long")
    )
    assert_same_rows(
        find_fingerprint_edges(fingerprints_df),
        list(zip(*np.sort(pairs, axis=0).tolist())),
    )


EDGE_CASE_ROWS = [
    (5, generate_prose(1), "a"),
    (5, generate_prose(1), "b"),
    (9, generate_prose(1).encode().upper().decode(), None),
    (None, generate_prose(1), None),
    (5, generate_prose(2), None),
    (None, generate_prose(3), None),
    (None, generate_prose(3), None),
    (7, None, None),
    (3, " ", None),
    (4, generate_prose(4), "c"),
]


def test_grouping_handles_duplicates_and_nulls(spark):
    docs = table(spark, EDGE_CASE_ROWS, "doc_id long, text string, fingerprint string")
    expected = [
        (5, 5),
        (5, 5),
        (9, 5),
        (None, 5),
        (5, 5),
        (None, None),
        (None, None),
        (7, 3),
    ]
    result_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_same_rows(result_df, [*expected, (3, 3), (4, 4)])


def test_deduplication_keeps_one_row_per_group(spark, nothing_is_small):
    duplicates = [(100 + n, generate_prose(4), None) for n in range(300)]
    docs = table(
        spark, EDGE_CASE_ROWS + duplicates, "doc_id long, text string, _key string"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, generate_prose(1)),
        (5, generate_prose(2)),
        (None, generate_prose(3)),
        (3, " "),
        (4, generate_prose(4)),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
