"""Tests for windowed word co-occurrence counts."""

import random
import re
from collections import Counter

import pytest

from shelfhouse.jobs.search_index import build_index, build_term_relations
from shelfhouse.operators.near_words import CHUNK_SIZE, count_cooccurrences
from tests.builders import generate_books
from tests.compare import assert_same_rows


@pytest.mark.parametrize("run_length", [1, 100, CHUNK_SIZE])
def test_counts_are_exact_regardless_of_chunk_size(spark, run_length):
    rng = random.Random(4)
    window_size = 5
    min_count = 9
    vocabulary = [f"{prefix}{n}" for prefix in ("a", "é", "ｚ", "𐐨") for n in range(12)]
    documents = [rng.sample(vocabulary, rng.randrange(25)) for _ in range(200)]
    documents += [None, [], ["alone"], ["rare", "a0"]]
    pair_counts, word_totals = Counter(), Counter()
    for words in filter(None, documents):
        for position, word in enumerate(words):
            for context_word in words[position + 1 : position + 1 + window_size]:
                pair_counts[min(word, context_word), max(word, context_word)] += 1
                word_totals.update([word, context_word])

    df = spark.createDataFrame([(words,) for words in documents], "words array<string>")
    pairs_df, word_totals_df = count_cooccurrences(
        df, window_size, min_count, 3, run_length
    )
    assert_same_rows(
        pairs_df,
        [(*pair, freq) for pair, freq in pair_counts.items() if freq >= min_count],
    )
    assert_same_rows(word_totals_df, [*word_totals.items(), ("alone", 0)])


def test_empty_and_null_documents_have_no_cooccurrences(spark):
    df = spark.createDataFrame([([],), (None,)], "words array<string>")
    assert all(result_df.isEmpty() for result_df in count_cooccurrences(df, 5, 1, 2))


def test_building_term_relations_avoids_shuffle_by_word_pair(
    spark, warehouse, written_plans
):
    build_index(warehouse, generate_books(spark, 100))
    build_term_relations(warehouse)
    assert not re.search(r"hashpartitioning\([^)]*#[^)]*#", "".join(written_plans))
