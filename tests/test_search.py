"""Tests for keyword search, semantic search and index maintenance."""

import json
import math
import random

import pytest
from pyspark.sql.functions import lit

from shelfhouse import Warehouse
from shelfhouse.jobs.search_index import (
    POSTINGS,
    TERMS,
    build_index,
    open_index,
    refresh_index,
)
from shelfhouse.plans import search
from shelfhouse.plans.search import SearchIndex, create_query_table
from shelfhouse.plans.semantic_search import related_terms, search_with_expansion
from shelfhouse.queries.common import raw_books
from shelfhouse.queries.search import semantic_search, text_search_json
from tests.builders import book, make_df, read_rows
from tests.compare import assert_same_rows, to_multiset

HIT_COLUMNS = ["query", "rank_no", "book_id", "score", "title"]


def make_books_with_titles(spark, id_title_pairs):
    return make_df(
        spark, [book(book_id, title=title) for book_id, title in id_title_pairs]
    )


def collect_index_rows(index):
    index_dfs = (
        index.texts,
        index.postings,
        index.terms,
        index.doc_total,
        index.token_total,
    )
    return [to_multiset(df.drop("revision")) for df in index_dfs]


def test_bm25_score_matches_manual_calculation(spark):
    books_df = make_books_with_titles(
        spark, [(1, "War and war"), (2, "Peace"), (3, None), (None, "War")]
    )
    queries_df = create_query_table(spark, ["WAR, war", "nothing", "?"])
    hits_df = (
        SearchIndex.for_queries(books_df, queries_df)
        .search(queries_df)
        .select(HIT_COLUMNS)
    )
    expected_score = (
        math.log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (4 / 3)))
    )
    assert hits_df.collect() == [
        ("WAR, war", 1, 1, round(expected_score, 6), "War and war")
    ]


def test_search_strategies_return_same_results(
    spark, warehouse, sample_dir, monkeypatch
):
    books_df = raw_books(spark, sample_dir)
    queries_df = create_query_table(spark, search.THEME_QUERIES)
    expected = (
        SearchIndex.for_queries(books_df, queries_df)
        .search(queries_df)
        .select(HIT_COLUMNS)
        .collect()
    )
    build_index(warehouse, books_df)
    assert_same_rows(
        open_index(warehouse).search(queries_df).select(HIT_COLUMNS), expected
    )
    monkeypatch.setattr(search, "PUSHED_TERMS", 0)
    assert_same_rows(
        SearchIndex.for_queries(books_df, queries_df)
        .search(queries_df)
        .select(HIT_COLUMNS),
        expected,
    )


def test_incremental_refreshes_match_full_rebuild(spark, warehouse, tmp_path):
    batches = [
        [(1, "old gone"), (2, "kept"), (3, None)],
        [
            (1, "middle"),
            (2, "later sorts last"),
            (2, None),
            (3, "filled"),
            (4, "new kept"),
        ],
        [(1, "first of all"), (4, "...")],
        [(1, "middle"), (4, "...")],
    ]
    build_index(warehouse, make_books_with_titles(spark, batches[0]))
    for batch_index, batch in enumerate(batches[1:]):
        refresh_index(
            warehouse, make_books_with_titles(spark, batch), f"wave-{batch_index}"
        )
    refresh_index(warehouse, make_books_with_titles(spark, batches[1]), "wave-0")

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_index(rebuilt_warehouse, make_books_with_titles(spark, sum(batches, [])))
    assert collect_index_rows(open_index(warehouse)) == collect_index_rows(
        open_index(rebuilt_warehouse)
    )
    assert warehouse.read(POSTINGS, ["wave-2"]).isEmpty()


def test_interrupted_refresh_is_atomic_and_resumable(spark, warehouse):
    class FailingTermsWarehouse(Warehouse):
        def append_once(self, table, *args):
            if table == TERMS:
                raise InterruptedError
            super().append_once(table, *args)

    build_index(warehouse, make_books_with_titles(spark, [(1, "old")]))
    rows_before = collect_index_rows(open_index(warehouse))
    incoming_df = make_books_with_titles(spark, [(1, "new"), (2, "new")])
    with pytest.raises(InterruptedError):
        refresh_index(
            FailingTermsWarehouse(spark, warehouse.location), incoming_df, "later"
        )
    assert collect_index_rows(open_index(warehouse)) == rows_before
    refresh_index(warehouse, incoming_df, "later")
    assert open_index(warehouse).terms.collect() == [("new", 2, 2)]


def test_json_responses_contain_exactly_the_requested_columns(spark, data_dir):
    documents_by_id = {
        row.book_id: row
        for row in search.documents(raw_books(spark, data_dir)).collect()
    }
    request_json_by_id = {
        r["request_id"]: r["request_json"]
        for r in read_rows(data_dir, "search_requests")
    }
    for response in text_search_json(spark, data_dir).collect():
        if not response.is_valid:
            assert response.search_results is None
            continue
        requested_columns = json.loads(request_json_by_id[response.request_id])[
            "columns"
        ]
        hits = [
            documents_by_id[int(book_id)]
            for book_id in response.book_ids.split(",")
            if book_id
        ]
        expected = [{name: hit[name] for name in requested_columns} for hit in hits]
        assert json.loads(response.search_results) == {"results": expected}


def test_semantic_search_finds_same_theme_books_without_keyword_match(spark, warehouse):
    rng = random.Random(3)
    num_themes = 8
    books_per_theme = 60
    books = [
        book(
            theme * books_per_theme + book_index,
            description=" ".join(
                ["the", *(f"plain{rng.randrange(40)}" for _ in range(5))]
                + [f"theme{theme}word{word}" for word in rng.sample(range(10), 4)]
            ),
        )
        for theme in range(num_themes)
        for book_index in range(books_per_theme)
    ]
    build_index(
        warehouse, make_df(spark, [*books, book(None, title="theme0word0"), book(-1)])
    )
    query_texts = [f"the theme{theme}word0" for theme in range(num_themes)] + [
        "unheard"
    ]
    queries_df = create_query_table(spark, query_texts).withColumn(
        "limit", lit(books_per_theme)
    )

    index = open_index(warehouse)
    hits = search_with_expansion(index, related_terms(index), queries_df).collect()
    assert len(hits) == num_themes * books_per_theme
    assert sum(
        hit.book_id // books_per_theme == hit.query_id - 1 for hit in hits
    ) >= 0.98 * len(hits)
    assert sum("word0" not in hit.description for hit in hits) >= 0.5 * len(hits)


def test_saved_semantic_searches_match_themes_and_respect_limits(spark, sample_dir):
    hits = semantic_search(spark, sample_dir).orderBy("request_id", "rank_no").collect()
    request_json_by_id = {
        r["request_id"]: r["request_json"]
        for r in read_rows(sample_dir, "search_requests")
    }
    assert any(hit.shared_words == 0 for hit in hits)
    request_themes = {
        row["request_id"]: row["theme"]
        for row in read_rows(sample_dir, "search_themes")
    }
    book_themes = {
        row["book_id"]: row["theme"] for row in read_rows(sample_dir, "book_themes")
    }
    theme_pairs = list(
        filter(
            all,
            (
                (request_themes[hit.request_id], book_themes.get(hit.book_id))
                for hit in hits
            ),
        )
    )
    assert sum(expected == actual for expected, actual in theme_pairs) > 0.85 * len(
        theme_pairs
    )
    for request_id in {hit.request_id for hit in hits}:
        request_hits = [hit for hit in hits if hit.request_id == request_id]
        assert [hit.rank_no for hit in request_hits] == list(
            range(1, len(request_hits) + 1)
        )
        assert [hit.score for hit in request_hits] == sorted(
            (hit.score for hit in request_hits), reverse=True
        )
        assert len(request_hits) <= json.loads(request_json_by_id[request_id])["limit"]
