"""Score document quality by k-nearest-neighbour voting in a latent space.

Terms capture both topic and style: lowercased words, word shapes (``Aa,`` for ``Well,``) and shape
bigrams, flagged where a word occurs three times in a row. Each term is weighted by the square root
of its count, multiplied by its inverse document frequency (IDF) over the whole corpus. A signed
random projection reduces the dimensionality of these vectors, and latent semantic analysis keeps
their top components, following Papadimitriou et al., "Latent semantic indexing: a probabilistic
analysis" (1998).

A bounded sample of labelled documents is broadcast as unit vectors. Documents are compared with all
of them by brute force, in blocks, so the neighbour search is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfhouse.llm.arrays import hash_tuples
from shelfhouse.llm.frames import (
    sample_labelled_documents,
    iter_slices,
    sanitise_text,
    with_computed_columns,
)
from shelfhouse.llm.words import split_words, hash_strings

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
N_NEIGHBOURS = 15
NEUTRAL_SCORE = 0.5

_TERM_HASH_BITS = 18
_SKETCH_WIDTH = 1024
_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9
# Word shape symbols for runs of lowercase or caseless letters, uppercase letters, and digits.
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))


class VotingModel(NamedTuple):
    """Embedding parameters and labelled examples. Its size is bounded regardless of corpus size."""

    rarities: np.ndarray
    """The inverse document frequency of each hashed term."""
    basis: np.ndarray
    """The latent components, one per column."""
    examples: np.ndarray
    """A unit vector for each labelled document."""
    labels: np.ndarray


def fit_voting_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> VotingModel:
    """Compute IDF on all ``docs`` and fit the latent space on up to ``max_examples`` labelled ones.

    ``labels`` contains the id column and ``quality`` (0 or 1). Null labels are ignored.
    """
    idf = _compute_idf(docs.select(sanitise_text(text_column)))

    def sketch_batch(texts: pa.Array) -> dict:
        return {
            "sketch": [
                row.tobytes() for row in _compute_sketches(texts, idf).astype("<f4")
            ]
        }

    sample = sample_labelled_documents(
        docs, labels, max_examples, id_column, text_column
    )
    sketches_df = with_computed_columns(
        sample, col("text"), sketch_batch, "sketch binary"
    ).drop("text")
    table = sketches_df.toArrow().sort_by("id")
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), "<f4")
    sketches = sketches.reshape(-1, _SKETCH_WIDTH)
    eigenvalues, eigenvectors = np.linalg.eigh((sketches.T @ sketches).astype(float))
    is_significant = eigenvalues > 1e-4 * max(eigenvalues[-1], 1)
    basis = np.ascontiguousarray(eigenvectors[:, is_significant][:, -dimensions:])
    return VotingModel(
        idf, basis, _l2_normalise(sketches @ basis), table["label"].to_numpy()
    )


def score_by_neighbours(
    docs: DataFrame,
    model: VotingModel,
    neighbours: int = N_NEIGHBOURS,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``score``: the nearest examples' mean label, weighted by cosine similarity.

    The score depends only on the document's full text. Examples tied with the last of the
    ``neighbours`` are all included. A text with no similar examples gets ``NEUTRAL_SCORE``, as do
    null and empty texts, and all texts if the model has no examples. All rows are preserved,
    including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        local_model = VotingModel(*broadcast_model.value)
        vectors = compute_latent_vectors(texts, local_model)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return {
            "score": np.concatenate(
                [
                    _compute_knn_scores(block, local_model, neighbours)
                    for block in blocks
                ]
            )
        }

    return with_computed_columns(
        docs, sanitise_text(text_column), score_batch, "score double"
    )


def compute_latent_vectors(texts: pa.Array, model: VotingModel) -> np.ndarray:
    """Return each text's unit vector in the latent space, or zeros if its projection is zero."""
    return _l2_normalise(_compute_sketches(texts, model.rarities) @ model.basis)


def _compute_knn_scores(
    vectors: np.ndarray, model: VotingModel, neighbours: int
) -> np.ndarray:
    scores = np.full(len(vectors), NEUTRAL_SCORE)
    if len(model.labels):
        similarities = vectors @ model.examples.T
        kth = max(len(model.labels) - neighbours, 0)
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= threshold), len(model.labels)
        )
        weights = similarities[rows, neighbour_indices]
        total_weight = np.bincount(rows, weights, len(vectors))
        weighted_sum = np.bincount(
            rows, weights * model.labels[neighbour_indices], len(vectors)
        )
        np.divide(weighted_sum, total_weight, out=scores, where=total_weight > 0)
    return scores.round(9)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term hash and count for each distinct term in each text."""
    words = split_words(texts)
    shapes = words.distinct
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_hashes = hash_tuples([hash_strings(shapes)])[words.codes]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    has_previous = np.diff(words.rows, prepend=-1) == 0
    is_repeat = has_previous & (word_hashes == np.roll(word_hashes, 1))
    ends = np.flatnonzero(has_previous)
    bigram_hashes = hash_tuples(
        [
            shape_hashes[ends - 1],
            shape_hashes[ends],
            is_repeat[ends - 1] & is_repeat[ends],
        ]
    )

    terms = (
        np.concatenate([word_hashes, shape_hashes, bigram_hashes])
        >> np.uint64(64 - _TERM_HASH_BITS)
    ).view(np.int64)
    rows = np.concatenate([words.rows, words.rows, words.rows[ends]])
    packed_keys, counts = np.unique(rows << _TERM_HASH_BITS | terms, return_counts=True)
    return (
        packed_keys >> _TERM_HASH_BITS,
        packed_keys & ((1 << _TERM_HASH_BITS) - 1),
        counts,
    )


def _compute_sketches(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Project each text's TF-IDF weights to a fixed-width unit vector by signed feature hashing."""
    rows, terms, counts = _count_terms(texts)
    weights = np.sqrt(counts) * idf[terms] * np.where(terms & _SKETCH_WIDTH, 1, -1)
    flat_indices = rows * _SKETCH_WIDTH + terms % _SKETCH_WIDTH
    return _l2_normalise(
        np.bincount(flat_indices, weights, len(texts) * _SKETCH_WIDTH).reshape(
            len(texts), -1
        )
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's IDF, adding one so that common terms still contribute to similarity.

    An extra slot after the hashed terms holds the total document count.
    """
    doc_count_index = 1 << _TERM_HASH_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_index + 1, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch[0]):
                counts += np.bincount(_count_terms(chunk)[1], minlength=len(counts))
                counts[doc_count_index] += len(chunk)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    counts_df = (
        texts.mapInArrow(count_partition, "term long, texts long")
        .groupBy("term")
        .sum("texts")
    )
    terms, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    doc_freqs = np.bincount(terms, totals, doc_count_index + 1)
    return 1 + np.log(
        (doc_freqs[doc_count_index] + 2) / (doc_freqs[:doc_count_index] + 1)
    )
