"""Test document statistics, monotonic boosted trees and the quality filter built on them."""

import numpy as np
from pyspark.sql.functions import avg, col

from shelfhouse.llm import queries
from shelfhouse.llm.boosted_trees import fit_forest
from shelfhouse.llm.frames import sample_labelled_documents
from shelfhouse.llm.inputs import read_corpus
from shelfhouse.llm.quality_rules import (
    assess_quality,
    drop_low_quality_documents,
    fit_quality_trees,
)
from shelfhouse.llm.queries_sql import WORD_STATISTICS
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    generate_prose,
    run_on_documents,
    table,
)


def generate_nonlinear_examples(count, seed):
    rng = np.random.default_rng(seed)
    x = rng.random((count, 3))
    margin = 5 * (x[:, 0] - x[:, 1]) + np.sin(20 * x[:, 0]) + 3 * np.cos(6 * x[:, 2])
    return x, (margin + rng.logistic(size=count) > 0).astype(float)


def test_vectorized_scoring_matches_tree_traversal():
    forest = fit_forest(*generate_nonlinear_examples(2000, 0), [0, 0, 0])

    def get_leaf_value(node, row):
        while forest.children[node, 0] != node:
            node = forest.children[
                node, int(row[forest.feature[node]] > forest.threshold[node])
            ]
        return forest.value[node]

    x, y = generate_nonlinear_examples(500, 1)
    expected_margins = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in x
    ]
    assert np.allclose(forest.margins(x), expected_margins)
    assert ((forest.probabilities(x) > 0.5) == y).mean() > 0.8


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    def compute_margin_diffs(constraints, feature):
        grid = np.repeat(generate_nonlinear_examples(50, 2)[0], 200, axis=0)
        grid[:, feature] = np.tile(np.linspace(-1, 2, 200), 50)
        forest = fit_forest(*generate_nonlinear_examples(2000, 0), constraints)
        return np.diff(forest.margins(grid).reshape(50, 200))

    assert compute_margin_diffs([0, 0, 0], 0).min() < -0.1
    assert compute_margin_diffs([1, -1, 0], 0).min() >= -1e-12
    assert compute_margin_diffs([1, -1, 0], 1).max() <= 1e-12
    assert (
        compute_margin_diffs([1, -1, 0], 2).min()
        < 0
        < compute_margin_diffs([1, -1, 0], 2).max()
    )


def test_quality_query_matches_sql(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    _, expected = run_on_documents(WORD_STATISTICS, read_rows(corpus_dir, "documents"))
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    docs, labels = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    assessed_df = assess_quality(
        docs.filter(is_held_out), fit_quality_trees(docs, labels.filter(~is_held_out))
    )
    passed_rules_df = assessed_df.filter("NOT base_failed").join(labels, "doc_id")
    retention_rate = dict(
        passed_rules_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.995 and retention_rate[0] < 0.02


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    train_df = documents(
        spark,
        [
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n)
            for n in range(120)
        ],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (None, 0),
        (1, None),
        (999, 0),
    ]
    forest = fit_quality_trees(
        train_df, table(spark, labels, "doc_id long, quality int")
    )
    high_quality_rows = [(1, generate_prose(200), "a", "b")] * 2 + [
        (None, generate_prose(201, 9000), None, None)
    ]
    low_quality_rows = [
        (2, text, None, None)
        for text in (
            None,
            "",
            generate_prose(5, 49),
            "a b c " * 99,
            generate_low_quality_text(202),
        )
    ]
    docs = table(
        spark,
        high_quality_rows + low_quality_rows,
        "doc_id long, text string, kept string, _kept string",
    )
    assert_same_rows(drop_low_quality_documents(docs, forest), high_quality_rows)
    assert assess_quality(docs, forest).filter("kept").count() == 3


def test_only_fixed_rules_apply_without_labels(spark):
    docs = documents(
        spark,
        [generate_low_quality_text(1), generate_prose(1, 49), generate_prose(1, 50)],
    )
    forest = fit_quality_trees(docs, table(spark, [], "doc_id long, quality int"))
    assert_same_rows(
        drop_low_quality_documents(docs, forest).select("doc_id"), [(0,), (2,)]
    )
    assert assess_quality(documents(spark, []), forest).collect() == []


def test_training_sample_is_bounded_with_duplicate_ids(spark):
    docs = table(
        spark, [(n % 20, f"text {n}") for n in range(200)], "doc_id long, text string"
    )
    labels = table(
        spark, [(n // 2, n % 2) for n in range(400)], "doc_id long, quality int"
    )
    sample = sample_labelled_documents(docs, labels, 7, "doc_id", "text")
    assert [row.label for row in sample.collect()] == [0.5] * 7
    assert_same_rows(
        sample_labelled_documents(docs.repartition(5), labels, 7, "doc_id", "text"),
        sample,
    )
