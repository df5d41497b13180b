"""Test nearest-neighbour voting against brute force, plus held-out accuracy and label leakage."""

import numpy as np
import pyarrow as pa
import pytest

from shelfhouse.llm import queries
from shelfhouse.llm.neighbour_voting import (
    fit_voting_model,
    compute_latent_vectors,
    score_by_neighbours,
)
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_brute_force_vote(spark):
    texts = (
        [
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n)
            for n in range(300)
        ]
        + [generate_prose(1)] * 30
        + EDGE_CASE_TEXTS
    )
    noisy_labels = [(n, int(n % 4 > 0) ^ (n % 7 == 0)) for n in range(0, len(texts), 2)]
    docs = documents(spark, texts)
    model = fit_voting_model(
        docs, table(spark, noisy_labels, LABELS_SCHEMA), max_examples=150
    )
    assert model.examples.shape[0] == 150

    for row in score_by_neighbours(docs.coalesce(1), model, neighbours=5).collect():
        similarities = (
            model.examples
            @ compute_latent_vectors(pa.array([row.text or ""]), model)[0]
        )
        is_neighbour = (similarities >= sorted(similarities)[-5] - 1e-9) & (
            similarities > 1e-9
        )
        expected = (
            np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
            if is_neighbour.any()
            else 0.5
        )
        assert row.score == pytest.approx(expected, abs=1e-8)


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, large_dir).collect()
    }
    assert len(rows) == len(read_rows(large_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    held_out = [
        label
        for label in read_rows(large_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.93), (1, 0.99)):
        predicted = [
            rows[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predicted.count(quality) / len(predicted) > min_recall


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, corpus_dir, tmp_path):
    projections = {
        "labels": (
            "doc_id",
            "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality",
        ),
        "documents": ("doc_id", "text", "'xx' AS lang", "'other' AS source"),
    }
    for name, columns in projections.items():
        modified_df = spark.read.parquet(f"{corpus_dir}/{name}.parquet").selectExpr(
            *columns
        )
        modified_df.repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        *(queries.quality_scores(spark, str(d)) for d in (tmp_path, corpus_dir))
    )


def test_handles_edge_case_rows_and_empty_training_set(spark):
    rows = [
        (1, generate_prose(1), "old"),
        (1, generate_prose(1), "old"),
        (None, None, None),
        (2, "", None),
    ]
    docs = table(spark, rows, "doc_id long, text string, score string")

    def fit_and_score(labels):
        model = fit_voting_model(docs, table(spark, labels, LABELS_SCHEMA))
        return [row.score for row in score_by_neighbours(docs, model).collect()]

    assert fit_and_score([(1, 1), (2, 0), (None, 0)]) == [1.0, 1.0, 0.5, 0.5]
    assert fit_and_score([(1, None)]) == fit_and_score([(2, 1)]) == [0.5] * 4
    empty_df = documents(spark, [])
    model = fit_voting_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_by_neighbours(empty_df, model).collect() == []
