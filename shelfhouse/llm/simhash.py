"""Near-duplicate detection with SimHash, using an exact tiled Hamming distance search.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
They are deduplicated, then packed into bounded-size tiles that each hold a single population count.
Two fingerprints whose population counts differ by more than the radius cannot match, so those tile
pairs are pruned. The remaining pairs are distributed across the cluster and compared exhaustively
using XOR and popcount.

On its own, this is quadratic in the corpus size. However, when the bits are split into bands, two
matching fingerprints differ in at most ``radius`` bands (Manku et al., "Detecting near-duplicates
for web crawling", 2007). A large corpus is therefore tiled once per combination of matching bands,
using enough of their bits as a blocking key to keep the blocks small. Blocking loses no matches.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfhouse.functions.columns import (
    get_comparable_columns,
    named,
    get_unused_column_name,
)
from shelfhouse.llm.arrays import coalesce_matrices
from shelfhouse.llm.frames import (
    document_key,
    sanitise_text,
    join_results,
    with_computed_columns,
)
from shelfhouse.llm.words import split_words, hash_strings
from shelfhouse.operators.components import connected_components
from shelfhouse.operators.joins import join_dimension
from shelfhouse.sources.scans import shuffle_partitions
from shelfhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 4096

_TILES_PER_SET = 4
_MOST_TILINGS = 64
_STRIP_ROWS = 32
_LINKS_IN_MEMORY = 500_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash as the bitwise strict majority of its shingles' XXH64 hashes.

    A-Z is lowercased, words are joined by one space and repeated shingles count each time. A text
    with too few words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = split_words(pc.ascii_lower(texts))
    positions = np.arange(len(words.codes))
    ends = np.cumsum(words.counts)[words.rows]
    lengths = np.minimum(words.counts, shingle_words)[words.rows]
    starts = np.flatnonzero(positions + lengths <= ends)
    parts = [
        words.distinct.take(
            pa.array(
                words.codes.take(starts + offset, mode="clip"),
                mask=offset >= lengths[starts],
            )
        )
        for offset in range(shingle_words)
    ]
    space = pa.scalar(" ", words.distinct.type)
    hashes = hash_strings(
        pc.binary_join_element_wise(*parts, space, null_handling="skip")
    )

    rows = words.rows[starts]
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the lowest id in its group).

    Fingerprints within Hamming distance ``radius`` are grouped transitively. Null and empty texts
    have fingerprint zero and match like any other. Duplicate rows are preserved. ``component_id``
    is null only if every id in the group is null. Only the id and text columns are read.
    """
    members = _assign_groups(docs, shingle_words, radius, id_column, text_column)
    return members.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the lowest id is kept, nulls last. Ties are broken by hash.
    """
    members = _assign_groups(docs, shingle_words, radius, id_column, text_column)
    leader_flag = get_unused_column_name("leads", docs)
    key_counts = members.filter("has_company").groupBy("key", "leader").count()
    flags = key_counts.select(
        "key", (col("key") == col("leader")).alias(leader_flag), "count"
    )
    flags = materialize(
        flags.filter(~col(leader_flag) | (col("count") > 1)).drop("count")
    )

    key = document_key(id_column, text_column)
    flagged = join_results(docs, key, flags)
    unique_rows = flagged.filter(isnull(leader_flag)).drop(leader_flag)
    if flags.filter(col(leader_flag)).isEmpty():
        return unique_rows
    first_row = min_by(
        struct(*map(named, docs.columns)), xxhash64(*get_comparable_columns(docs))
    )
    deduplicated = (
        flagged.filter(col(leader_flag))
        .groupBy(key.alias("key"))
        .agg(first_row.alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``leader`` and ``has_company`` flag.

    ``leader`` is the lowest key in the group. ``has_company`` is true for groups of multiple rows.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "shingles need at least one word, and the radius must be from 0 to 63"
        )

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {"fingerprint": compute_fingerprints(texts, shingle_words)}

    keyed = docs.select(
        document_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    fingerprints = with_computed_columns(
        keyed, col("text"), fingerprint_batch, "fingerprint long"
    )
    fingerprints = materialize(fingerprints.drop("text"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("leader"), count("*").alias("size")
        )
    )

    components = connected_components(
        materialize(find_fingerprint_edges(distinct_fingerprints, radius))
    )
    grouped = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    grouped = grouped.filter((col("size") > 1) | isnotnull("component"))
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders = materialize(
        grouped.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    leader_lookup = join_dimension(
        grouped.select("fingerprint", "component"), leaders, "component"
    )
    members = join_dimension(
        fingerprints,
        materialize(leader_lookup.drop("component")),
        "fingerprint",
        "left",
    )
    return members.withColumns(
        {"has_company": isnotnull("leader"), "leader": coalesce("leader", "key")}
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task emits a spanning
    forest of its matches, so a dense group of near duplicates does not produce all of its pairs.
    """
    bucketed = fingerprints.select(
        "fingerprint",
        explode(_blocking_keys(fingerprints.count(), radius, tile_size)).alias("set"),
        bit_count("fingerprint").alias("bits"),
    )
    bucketed = bucketed.select("fingerprint", struct("set", "bits").alias("stack"))
    tile_counts = bucketed.groupBy("stack").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tile_counts = materialize(tile_counts)
    tile_index = pmod(xxhash64("fingerprint"), col("n_tiles")).alias("number")
    tiles = join_dimension(bucketed, tile_counts, "stack").groupBy(
        struct("stack", tile_index).alias("tile")
    )
    tiles = materialize(tiles.agg(collect_list("fingerprint").alias("values")))

    popcount = col("tile.stack.bits")
    probes = tiles.withColumn("bits", explode(sequence(popcount, popcount + radius)))
    probes = probes.withColumn(
        "stack", struct(col("tile.stack.set").alias("set"), "bits")
    )
    tile_indices = explode(sequence(lit(0).cast("long"), col("n_tiles") - 1))
    candidates = join_dimension(probes, tile_counts, "stack").withColumn(
        "number", tile_indices
    )
    candidates = candidates.select(
        "tile", "values", struct("stack", "number").alias("partner")
    )
    candidates = candidates.filter(col("tile") <= col("partner"))
    # This stage is CPU-heavy on little data, so set the partition count instead of sizing by bytes.
    candidates = candidates.repartition(
        shuffle_partitions(fingerprints.sparkSession), "partner"
    )
    pairs = candidates.join(tiles.toDF("partner", "partner_values"), "partner")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            edges
            for batch in batches
            for left, right in zip(*batch.columns)
            for edges in _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
        )
        for edges in coalesce_matrices(matches, _LINKS_IN_MEMORY):
            yield pa.record_batch(list(_build_spanning_forest(edges)), names=["a", "b"])

    return (
        pairs.select("values", "partner_values")
        .mapInArrow(compare_tiles, "a long, b long")
        .distinct()
    )


def tiling_masks(
    n_fingerprints: int, radius: int, tile_size: int = TILE_SIZE
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` agree under at least one.

    More bands give longer masks but more of them. The layout with the fewest candidate pairs is
    chosen: at radius 3, four masks for a billion fingerprints and up to ten for a hundred billion.
    """
    max_mask_bits = math.ceil(
        math.log2(max(n_fingerprints / (tile_size * _TILES_PER_SET), 1))
    )

    def build_masks(n_bands: int) -> list[int]:
        band_subsets = combinations(range(n_bands), n_bands - radius)
        positions = (
            [bit for bit in range(64) if bit * n_bands // 64 in subset]
            for subset in band_subsets
        )
        return sorted(
            {sum(1 << bit for bit in bits[:max_mask_bits]) for bits in positions}
        )

    band_counts = (
        n for n in range(radius + 1, 65) if math.comb(n, radius) <= _MOST_TILINGS
    )
    layouts = [[0], *map(build_masks, band_counts)]
    return min(
        layouts, key=lambda masks: sum(0.5 ** mask.bit_count() for mask in masks)
    )


def _blocking_keys(n_fingerprints: int, radius: int, tile_size: int) -> Column:
    """Return a fingerprint's blocking keys. Fingerprints within ``radius`` share at least one."""
    masks = np.array(tiling_masks(n_fingerprints, radius, tile_size), np.uint64).view(
        np.int64
    )
    value = col("fingerprint")
    return array(
        *(xxhash64(lit(mask), value.bitwiseAND(mask)) for mask in masks.tolist())
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs from two tiles within Hamming distance ``radius``, in cache-sized chunks."""
    for start in range(0, len(left), _STRIP_ROWS):
        chunk = left[start : start + _STRIP_ROWS]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if len(rows):
            yield np.vstack([chunk[rows], right[columns]])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each component's lowest fingerprint to each of its other members."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.vstack([nodes[roots], nodes])[:, nodes[roots] != nodes]
