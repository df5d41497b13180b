"""Tests that the number of rows each task sorts or groups stays bounded as the catalogue grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, input_file_name, lit, split

from shelfhouse.jobs import search_index
from shelfhouse.operators.regression import with_pooled_features
from shelfhouse.plans import blurbs
from shelfhouse.plans.search import create_query_table, query_terms
from shelfhouse.sources.scratch import materialize
from tests.builders import generate_books

pytestmark = pytest.mark.usefixtures("small_portions")


def max_rows_per_task(materialized_df):
    return (
        materialized_df.groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def assert_task_size_bounded(spark, build_table):
    """Assert that task size stays bounded, measured from the files that ``build_table`` writes."""
    small_input_max, large_input_max = (
        max_rows_per_task(build_table(generate_books(spark, n))) for n in (1_000, 4_000)
    )
    assert large_input_max < 1.6 * small_input_max


def test_summary_word_count_has_bounded_task_size(spark, monkeypatch):
    def build_word_counts(books_df):
        materialized_dfs = []
        monkeypatch.setattr(
            blurbs,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
        blurbs.with_abstractive_summary(books_df)
        return next(df for df in materialized_dfs if "phrase_ends" in df.columns)

    assert_task_size_bounded(spark, build_word_counts)


def test_feature_pooling_has_bounded_task_size(spark):
    terms = split("description", ", ")
    assert_task_size_bounded(
        spark,
        lambda books_df: materialize(with_pooled_features(books_df, "book_id", terms)),
    )


def test_terms_for_one_key_are_pooled_across_partitions(spark):
    def collect_features(num_partitions):
        df = spark.range(0, 200, 1, num_partitions).withColumn("key", lit(1))
        return with_pooled_features(df, "key", array(col("id") % 70)).collect()

    assert collect_features(8) == collect_features(1)


def test_postings_sort_has_bounded_task_size(spark, warehouse):
    def build_postings(books_df):
        search_index.build_index(warehouse, books_df)
        return warehouse.read(search_index.POSTINGS)

    assert_task_size_bounded(spark, build_postings)


@pytest.mark.parametrize("broadcast", [True, False])
def test_match_scoring_has_bounded_task_size(spark, warehouse, monkeypatch, broadcast):
    monkeypatch.setattr(
        "shelfhouse.operators.joins.fits_broadcast", lambda _: broadcast
    )

    def build_scores(books_df):
        search_index.build_index(warehouse, books_df)
        query_terms_df = query_terms(
            create_query_table(spark, [f"word{n} word{n + 1}" for n in range(9)])
        )
        return materialize(search_index.open_index(warehouse).scores(query_terms_df))

    assert_task_size_bounded(spark, build_scores)


def test_postings_sort_on_refresh_has_bounded_task_size(spark, warehouse):
    def build_incremental_postings(books_df):
        search_index.build_index(warehouse, books_df.limit(1))
        search_index.refresh_index(warehouse, books_df, "later")
        return warehouse.read(search_index.POSTINGS, ["later"])

    assert_task_size_bounded(spark, build_incremental_postings)
