"""Tests for the ML jobs: held-out accuracy, label leakage and insufficient training data."""

import random
import re
from collections import Counter, defaultdict

import numpy
import pytest
from pyspark.sql.functions import col, expr, isnull

from shelfhouse.operators import regression
from shelfhouse.plans.blurbs import with_abstractive_summary
from shelfhouse.plans.learning import learned_sentiment, predicted_ratings
from shelfhouse.queries import learning
from shelfhouse.queries.common import raw_books
from shelfhouse.sources.inputs import read_input
from tests.builders import book, make_df, read_rows
from tests.compare import assert_same_rows, run_sql


def test_sentiment_correlates_with_held_out_labels(spark, large_dir):
    rows = learning.sentiment_model(spark, large_dir).collect()
    sql = """SELECT DISTINCT book_id, book_id % 5 = 0 FROM raw_books
        WHERE book_id IS NOT NULL AND description IS NOT NULL"""
    assert_same_rows([row[:2] for row in rows], run_sql(large_dir, sql)[1])
    assert all(-1 <= row.ai_sentiment <= 1 for row in rows)

    scores = {row.book_id: row.ai_sentiment for row in rows if row.held_out}
    score_label_pairs = [
        (scores[label["book_id"]], label["sentiment"])
        for label in read_rows(large_dir, "sentiment_labels")
        if label["book_id"] in scores and label["sentiment"] is not None
    ]
    assert numpy.corrcoef(*zip(*score_label_pairs))[0, 1] >= 0.5


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    books = raw_books(spark, sample_dir)
    labels = read_input(spark, sample_dir, "sentiment_labels")
    modified_labels = labels.withColumn(
        "sentiment", expr("if(book_id % 5 = 0, -1, sentiment)")
    )
    assert_same_rows(
        learned_sentiment(books, modified_labels), learned_sentiment(books, labels)
    )


def test_sentiment_model_handles_negation_and_uses_only_text(spark):
    texts = ["fine", "not fine", "grim", "not grim"]
    books = make_df(spark, [book(n, description=texts[n % 4]) for n in range(200)])
    labels = make_df(
        spark, [(n, n, (1, -1, -1, 1)[n % 4]) for n in range(200)], "sentiment_labels"
    )
    scores = (
        learned_sentiment(books, labels)
        .selectExpr("book_id % 4", "ai_sentiment")
        .distinct()
    )
    assert [score > 0 for _, score in sorted(scores.collect())] == [
        True,
        False,
        False,
        True,
    ]


def test_sentiment_is_neutral_without_valid_training_labels(spark):
    books = make_df(
        spark, [book(1, description=""), book(-5, description="x"), book(2), book(None)]
    )
    labels = make_df(
        spark, [(1, -5, 1), (2, 2, 1), (3, 1, None), (4, 1, 2)], "sentiment_labels"
    )
    assert_same_rows(
        learned_sentiment(books, labels), [(1, False, 0.0), (-5, True, 0.0)]
    )


def test_rating_model_beats_mean_baseline_without_label_leakage(spark, sample_dir):
    rows = learning.rating_model(spark, sample_dir).collect()
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    rated_rows = [row for row in rows if row.known_rating is not None]
    train_mean = numpy.mean(
        [row.known_rating for row in rated_rows if not row.held_out]
    )
    y_true, y_pred = numpy.array([row[1::2] for row in rated_rows if row.held_out]).T
    assert numpy.linalg.norm(y_true - y_pred) <= 0.88 * numpy.linalg.norm(
        y_true - train_mean
    )

    modified = expr("if(book_id % 5 = 0, row_index % 7, average_rating)")
    refit = predicted_ratings(
        raw_books(spark, sample_dir).withColumn("average_rating", modified)
    )
    assert_same_rows(
        refit.select("book_id", "predicted_rating"), [row[::3] for row in rows]
    )


def test_rating_model_with_little_or_no_training_data(spark):
    non_training = [
        book(5, "A", rating=5.0),
        book(1, rating=0.0),
        book(None, rating=4.0),
    ]
    expected = [(5, 5.0, True, 3.0), (1, None, False, 3.0)]
    assert_same_rows(predicted_ratings(make_df(spark, non_training)), expected)

    single_book = [book(2, rating=rating) for rating in (1.0, 1.0, 4.0, 8.7)]
    expected = [(5, 5.0, True, 2.0), (1, None, False, 2.0), (2, 2.0, False, 2.0)]
    assert_same_rows(
        predicted_ratings(make_df(spark, non_training + single_book)), expected
    )


def test_rating_model_uses_all_authors_and_records_per_book(spark):
    books = []
    for book_id in range(240):
        coauthor_idx = book_id % 2
        title_idx = book_id // 2 % 2
        rating = 2.0 + coauthor_idx + title_idx
        books.append(
            book(
                book_id, f"Ann, {('Bo', 'Cy')[coauthor_idx]}", rating=rating, title="A"
            )
        )
        books.append(book(book_id, "Zed", title=("dull", "grand")[title_idx]))
    held_out_df = predicted_ratings(make_df(spark, books)).filter("held_out")
    group_means = dict(
        held_out_df.groupBy(col("book_id") % 4).avg("predicted_rating").collect()
    )
    assert (
        group_means[1] - group_means[0] > 0.25
        and group_means[2] - group_means[0] > 0.25
    )


def test_training_raises_if_not_converged_at_max_iterations(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(regression, "MOST_PASSES", 3)
    with pytest.raises(ArithmeticError, match="converge"):
        learning.sentiment_model(spark, sample_dir)


def test_abstractive_summaries_include_character_and_topics(spark):
    rng = random.Random(5)
    topics = [
        ["magic", "dragons", "spells", "runes"],
        ["crime", "clues", "alibis", "motives"],
    ]
    topics += [["war", "forts", "guns", "drums"], ["bread", "soup", "herbs", "tea"]]
    books, expected = [], {}
    for i in range(800):
        topic_terms = topics[i % 4]
        name = rng.choice(["Mira", "Tobin", "Ysolde", "Karel"])
        term_a, term_b = rng.sample(topic_terms, 2)
        text = f"When {name} finds the {term_a}, the {term_b} are near.<br /> "
        text += f"So when {name} runs, so do we."
        books.append(
            book(i, title=f"{name} and the {term_a}", description=f"{text} {i}")
        )
        expected[i] = {name, term_a, term_b}, {name, *topic_terms}

    template_words = {"A", "book", "about", "that", "follows", "and", "touches", "on"}
    num_with_novel_terms = 0
    for row in with_abstractive_summary(make_df(spark, books)).collect():
        terms = (
            set(row.ai_summary.replace(",", "").removesuffix(".").split())
            - template_words
        )
        required, allowed = expected[row.book_id]
        assert required <= terms <= allowed, row.ai_summary
        num_with_novel_terms += terms != required
    assert num_with_novel_terms > 0


def test_inferred_theme_requires_multiple_supporting_terms(spark):
    rng = random.Random(6)
    topics = [
        "magic dragons spells runes",
        "bread soup herbs tea",
        "war forts guns drums",
    ]
    books = []
    for i in range(600):
        theme, *related_terms = topics[i % 3].split()
        text = f"Of {theme}, of {' and of '.join(rng.sample(related_terms, 2))}. {i}"
        books.append(book(i, title=theme, description=text))
    cases = [
        "Of dragons and runes.",
        "Of distant comets and soup.",
        "Of tea and second drums.",
    ]
    books += [book(-i, description=text) for i, text in enumerate(cases, 1)]

    rows = (
        with_abstractive_summary(make_df(spark, books)).filter("book_id < 0").collect()
    )
    summary_words = {
        row.book_id: set(re.findall(r"\w+", row.ai_summary)) for row in rows
    }
    template_words = {"A", "book", "about", "that", "touches", "on", "and"}
    assert summary_words[-1] - template_words == {"magic", "dragons", "runes"}
    assert summary_words[-2] - template_words == {"comets", "soup"}
    assert summary_words[-3] - template_words == {"tea", "drums"}


def test_inferred_themes_agree_with_reader_tags(spark, sample_dir):
    """Tags are noisy, so the baseline is the agreement rate of themes found in the description."""
    tags = read_input(spark, sample_dir, "book_themes").dropna()
    summaries = with_abstractive_summary(raw_books(spark, sample_dir))
    summaries = (
        summaries.select("book_id", "description", "ai_summary").dropna().distinct()
    )
    tag_counts = defaultdict(Counter)
    pairs_by_novelty = {True: [], False: []}
    for row in summaries.join(tags, "book_id").collect():
        description_words = set(re.findall(r"\w+", row.description.lower()))
        for word in description_words:
            tag_counts[word][row.theme] += 1
        for word in re.findall(r"about (\w+)", row.ai_summary):
            pairs_by_novelty[word not in description_words].append((word, row.theme))

    def tag_agreement(pairs):
        return numpy.mean(
            [tag in dict(tag_counts[word].most_common(1)) for word, tag in pairs]
        )

    assert len(pairs_by_novelty[True]) > 500
    assert tag_agreement(pairs_by_novelty[True]) > max(
        0.82, tag_agreement(pairs_by_novelty[False])
    )


def test_every_record_with_description_gets_abstractive_summary(spark, data_dir):
    actual_df = learning.abstractive_summaries(spark, data_dir)
    actual_df = actual_df.withColumn("ai_summary", isnull("ai_summary"))
    sql = "SELECT row_index, book_id, title, description IS NULL FROM raw_books"
    assert_same_rows(actual_df, run_sql(data_dir, sql)[1])


def test_abstractive_summaries_of_empty_and_single_word_descriptions(spark):
    expected = {
        "...": "",
        "": "",
        "Mira": "A book that follows Mira.",
        "tea": "A book about tea.",
    }
    books = make_df(spark, [book(None, description=text) for text in expected])
    actual_df = with_abstractive_summary(books).select("description", "ai_summary")
    assert_same_rows(actual_df, expected.items())
