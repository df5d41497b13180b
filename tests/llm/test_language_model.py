"""Test the n-gram model against a reference implementation, and test its stored hash tables."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfhouse.llm import hash_arrays, queries
from shelfhouse.llm.hash_arrays import ShardedHashTable
from shelfhouse.llm.language_model import (
    estimate_discounts,
    load_language_model,
    score_texts,
    train_language_model,
)
from shelfhouse.llm.queries_sql import UNIGRAM_SCORES
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    run_on_documents,
    table,
    split_on_whitespace,
)


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(*(counts_of_counts[c] for c in (1, 2, 3, 4))),
            ]
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, text):
        tokens = (
            [" start"] * (self.order - 1)
            + split_on_whitespace(text, lowered=True)
            + [" end"]
        )
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def log10(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = [f"W{n}" for n in range(300)]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "blocks"), [(1, 512), (2, 512), (3, 512), (3, 3), (5, 512)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, blocks):
    monkeypatch.setattr("shelfhouse.llm.ngram_counts.MOST_BLOCKS_PER_TALLY", blocks)
    for module in ("language_model", "ngram_counts"):
        monkeypatch.setattr(f"shelfhouse.llm.{module}.TALLY_SIZE", 50 * order)
    train_texts = generate_zipf_texts(1, 200) + ["w0 w1 w2 w3"] * 100 + EDGE_CASE_TEXTS
    eval_texts = (
        generate_zipf_texts(2, 20)
        + train_texts[:5]
        + EDGE_CASE_TEXTS
        + ["never seen before"]
    )
    model = train_language_model(
        documents(spark, train_texts).repartition(3), order=order
    )
    assert model.ngrams[-1].shards > 5

    reference = ReferenceKneserNeyModel(train_texts, order)
    for row in score_texts(documents(spark, eval_texts), model).collect():
        assert row.log10 == pytest.approx(reference.log10(row.text), rel=1e-12)
        assert row.perplexity == pytest.approx(10 ** (-row.log10 / row.n_tokens))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(generate_zipf_texts(1, 200), 3)
    tokens = [*reference.followers[()], "unknown"]
    for context in [
        (" start", " start"),
        ("w0", "w1"),
        ("unknown", "w0"),
        ("w0", "unknown"),
    ]:
        assert sum(
            reference.probability((*context, t)) for t in tokens
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(7, 0, 0, 0)
        == estimate_discounts(9, 1, 90, 1)
        == [0.5, 1.0, 1.5]
    )


def test_perplexity_query_matches_sql_and_beats_baseline_on_held_out_texts(
    spark, corpus_dir
):
    rows = read_rows(corpus_dir, "documents")
    rows = [
        row | {"held_out": zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1} for row in rows
    ]
    actual = sorted(queries.document_perplexity(spark, corpus_dir).collect())
    expected = sorted(run_on_documents(UNIGRAM_SCORES, rows)[1])
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_saved_model_scores_edge_case_rows_and_overwrites_conflicting_columns(
    spark, tmp_path
):
    rows = [
        (1, "a b", "old", "kept"),
        (1, "a b", "old", "kept"),
        (None, None, None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, log10 string, _results string")
    model_dir = str(tmp_path / "model")
    scored_df = score_texts(docs, train_language_model(docs, model_dir))
    assert_same_rows(
        score_texts(docs, load_language_model(spark, model_dir)), scored_df
    )
    assert_same_rows(
        scored_df.select("_results", "n_tokens"), [("kept", 3), ("kept", 3), (None, 1)]
    )
    assert dict(scored_df.dtypes)["log10"] == "double"
    with pytest.raises(FileExistsError):
        train_language_model(docs, model_dir)


def test_model_trained_on_empty_corpus(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, ["a b"]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


@pytest.mark.parametrize("tail_bytes", [4, 8])
def test_hash_table_lookup_matches_only_stored_keys(tmp_path, tail_bytes):
    rng = np.random.default_rng(0)
    keys = np.unique(
        np.append(rng.integers(0, 2**64, 5000, np.uint64), np.uint64([0, 2**64 - 1]))
    )
    values = rng.integers(1, 40, (2, len(keys)))
    hash_table = ShardedHashTable(f"file:{tmp_path}", 7, 2, tail_bytes)
    for shard, key_range in hash_table.shard_ranges(keys):
        hash_table.write_shard(shard, keys[key_range], values[:, key_range])
    assert (hash_table.lookup(keys[::-1]) == values.T[::-1]).all()
    assert not hash_table.lookup(keys ^ np.uint64(1)).any()


def test_table_too_large_to_distribute_requires_mounted_directory(spark, monkeypatch):
    oversized_bytes = hash_arrays.MAX_DISTRIBUTED_BYTES + 1
    monkeypatch.setattr(
        hash_arrays.folders, "size_in_bytes", lambda *_: oversized_bytes
    )
    hash_arrays.prepare_for_mmap(spark, ShardedHashTable("file:/models/words", 1, 1))
    with pytest.raises(ValueError, match="mounted"):
        hash_arrays.prepare_for_mmap(
            spark, ShardedHashTable("hdfs://store/models/words", 1, 1)
        )
