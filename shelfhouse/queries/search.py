"""Queries that build and search the inverted index, and parse the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfhouse.jobs.search_index import (
    RELATIONS,
    build_index,
    build_term_relations,
    open_index,
    refresh_index,
    serve_requests,
)
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.operators.joins import join_dimension
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import search_json
from shelfhouse.plans.reports import book_ratings
from shelfhouse.plans.search import (
    SEARCHED_COLUMNS,
    THEME_QUERIES,
    SearchIndex,
    create_query_table,
)
from shelfhouse.plans.semantic_search import search_with_expansion
from shelfhouse.queries.common import INCREMENT, incoming_books, raw_books
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Warehouse

WELL_RATED_THRESHOLD = 4.0


def _create_indexed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build_index(warehouse, raw_books(spark, data_dir))
    return warehouse


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        search_json.parse_requests(read_input(spark, data_dir, "search_requests"))
    )


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings, one row per term and book, with the counts used for scoring."""
    index = open_index(_create_indexed_warehouse(spark, data_dir))
    postings = join_dimension(index.postings, index.terms, "term")
    return postings.select("term", "book_id", "term_count", "doc_length", "doc_count")


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index terms after an incremental refresh, with their previous document counts."""
    warehouse = _create_indexed_warehouse(spark, data_dir)
    previous_counts = open_index(warehouse).terms.selectExpr(
        "term", "doc_count AS previous_doc_count"
    )
    refresh_index(warehouse, incoming_books(spark, data_dir), INCREMENT)
    return (
        open_index(warehouse)
        .terms.join(previous_counts, "term", "left")
        .fillna(0, "previous_doc_count")
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matching books for each theme query."""
    queries = create_query_table(spark, THEME_QUERIES)
    hits = SearchIndex.for_queries(raw_books(spark, data_dir), queries).search(queries)
    return hits.select("query", RANK, "book_id", "score", *SEARCHED_COLUMNS)


def search_well_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for each theme query among books rated 4 or higher."""
    books = raw_books(spark, data_dir)
    queries = create_query_table(spark, THEME_QUERIES)
    well_rated = book_ratings(books).filter(col("avg_rating") >= WELL_RATED_THRESHOLD)
    hits = SearchIndex.for_queries(books, queries).search(queries, among=well_rated)
    return hits.select("query", RANK, "book_id", "title", "score", "avg_rating")


def text_search_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON response per saved search. Flag invalid requests without failing the rest."""
    requests = _read_saved_searches(spark, data_dir)
    index = SearchIndex.for_queries(raw_books(spark, data_dir), requests)
    return search_json.build_responses(index, requests)


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches against the stored index, before and after refreshing it."""
    warehouse = _create_indexed_warehouse(spark, data_dir)
    requests = read_input(spark, data_dir, "search_requests")
    initial_responses = prepend_labels(
        serve_requests(warehouse, requests), moment="first"
    )
    refresh_index(warehouse, incoming_books(spark, data_dir), INCREMENT)
    return initial_responses.unionByName(
        prepend_labels(serve_requests(warehouse, requests), moment="refreshed")
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each valid saved search with query expansion, so hits need not contain a query term."""
    warehouse = _create_indexed_warehouse(spark, data_dir)
    requests = _read_saved_searches(spark, data_dir)
    build_term_relations(warehouse)
    relations = warehouse.read(RELATIONS)
    hits = search_with_expansion(
        open_index(warehouse), relations, requests.filter("is_valid")
    )
    return hits.withColumnRenamed("query_id", "request_id")


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged JSON responses into one typed row per returned book."""
    return search_json.explode_results(read_input(spark, data_dir, "search_log"))
