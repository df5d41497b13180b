"""Tests for sentiment scoring and summarisation, using synthetic text."""

import pytest

from shelfhouse.jobs.bronze import enrich_bronze
from shelfhouse.model import RAW_BOOKS
from shelfhouse.operators.word_tables import MAX_INLINE_WORDS
from shelfhouse.plans.enrichment import Enricher, SentimentScorer, Summariser
from shelfhouse.queries import enrichment
from shelfhouse.queries.enrichment_sql import enriched
from tests import example
from tests.builders import book, make_df
from tests.compare import assert_same_rows, to_multiset, run_sql

parametrize_inline_and_join = pytest.mark.parametrize(
    "inline_limit", [MAX_INLINE_WORDS, 0], ids=["inline", "joined"]
)


def make_word_list_df(spark, name):
    return make_df(spark, example.WORD_LISTS[name], name)


def make_books_with_descriptions(spark, descriptions):
    return make_df(spark, [book(1, description=text) for text in descriptions] * 2)


@parametrize_inline_and_join
def test_sentiment_scores(spark, inline_limit):
    expected = {
        None: None,
        "": 0.0,
        "Unhappy happiness": 0.0,
        "HAPPY, happy; wonderful": 3 / 4,
        "Love is not... happy": -1 / 2,
        "never sad, not very sad, brutal": -1 / 4,
        "filler " * 50_000 + "sad": -1 / 2,
    }
    scorer = SentimentScorer(make_word_list_df(spark, "opinion_words"), inline_limit)
    actual_df = scorer(make_books_with_descriptions(spark, expected)).select(
        "description", "ai_sentiment"
    )
    assert_same_rows(actual_df, list(expected.items()) * 2)


@parametrize_inline_and_join
def test_extractive_summaries(spark, inline_limit):
    expected = {
        None: None,
        " ...\n": "...",
        "?! \n": "",
        "  Only one  ": "Only one",
        "One. Two. Three.": "One. Two.",
        "The the the. Cats nap! Dogs bark. Cats, cats?!": "Cats nap! Cats, cats?!",
        "Go. Stop now\nGo.": "Go. Go.",
        "".join(f"w{n}. " for n in range(50_000)) + "Last last.": "w0. Last last.",
    }
    summariser = Summariser(
        make_word_list_df(spark, "stop_words"), inline_limit=inline_limit
    )
    actual_df = summariser(make_books_with_descriptions(spark, expected)).select(
        "description", "ai_summary"
    )
    assert_same_rows(actual_df, list(expected.items()) * 2)


def test_empty_word_lists_are_allowed(spark):
    enricher = Enricher(
        make_df(spark, [], "opinion_words"), make_df(spark, [], "stop_words")
    )
    actual_df = enricher(
        make_books_with_descriptions(spark, ["Happy. A a. B."])
    ).select("ai_sentiment", "ai_summary")
    assert actual_df.first() == (0.0, "Happy. A a.")


def test_rerunning_enrichment_fills_only_nulls(spark, warehouse):
    stop_words_df = make_word_list_df(spark, "stop_words")
    warehouse.replace(
        RAW_BOOKS, make_df(spark, [book(1, description="Happy."), book(2)])
    )
    enrich_bronze(
        warehouse, Enricher(make_word_list_df(spark, "opinion_words"), stop_words_df)
    )
    incremental_df = spark.createDataFrame(
        [
            (3, "Happy.", None, None),
            (4, "Happy.", 0.25, None),
            (5, "Happy.", None, "By hand"),
        ],
        "book_id long, description string, ai_sentiment double, ai_summary string",
    )
    warehouse.append_once(RAW_BOOKS, "later", incremental_df)

    inverted_enricher = Enricher(
        make_df(spark, [("happy", -1)], "opinion_words"), stop_words_df
    )
    for _ in range(2):
        enrich_bronze(warehouse, inverted_enricher)
        assert_same_rows(
            warehouse.read(RAW_BOOKS).select("book_id", "ai_sentiment", "ai_summary"),
            [
                (1, 0.5, "Happy."),
                (2, None, None),
                (3, -0.5, "Happy."),
                (4, 0.25, "Happy."),
                (5, -0.5, "By hand"),
            ],
        )


@pytest.mark.parametrize(
    "query, count, shown",
    [
        (enrichment.summary_preview, 10, "title, description[:150], ai_summary"),
        (
            enrichment.enriched_preview,
            5,
            "book_id, title, description[:100], ai_sentiment, ai_summary[:200]",
        ),
    ],
    ids=["summaries", "both"],
)
def test_preview_is_subset_of_enriched_table(spark, data_dir, query, count, shown):
    sql = f"SELECT {shown} FROM {enriched()} WHERE description IS NOT NULL"
    _, candidates = run_sql(data_dir, sql)
    preview = to_multiset(query(spark, data_dir))
    assert preview.total() == count and preview <= to_multiset(candidates)
