"""Persist the search index and refresh it incrementally, at a cost proportional to the changes.

A refresh is append-only. It writes new and changed documents under the next ``revision``,
their postings, and signed deltas to the term totals. Readers filter out superseded revisions.
The term totals are written last, and that write commits the load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, struct

from shelfhouse.model import DOUBLE, INT, LONG, TEXT, columns
from shelfhouse.operators.joins import prefilter_by_keys
from shelfhouse.plans import search, search_json, semantic_search
from shelfhouse.sources.scans import estimate_num_partitions
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Table, Warehouse

_REVISION_SCHEMA = columns(book_id=LONG, revision=INT)
DOCUMENTS = Table(
    "silver",
    "search_documents",
    columns(_REVISION_SCHEMA, title=TEXT, authors=TEXT, description=TEXT),
)
POSTINGS = Table(
    "silver",
    "search_postings",
    columns(_REVISION_SCHEMA, term=TEXT, term_count=LONG, doc_length=LONG),
)
TERMS = Table(
    "silver", "search_terms", columns(term=TEXT, doc_count=LONG, total_count=LONG)
)
RELATIONS = Table(
    "silver", "search_relations", columns(term=TEXT, related=TEXT, relatedness=DOUBLE)
)


def _build_postings(documents: DataFrame) -> DataFrame:
    """Build postings, partitioned by book to avoid term skew and sorted by term for data skipping.

    Each task sorts only one partition's postings, regardless of the total number of documents.
    """
    repartitioned = documents.repartition(estimate_num_partitions(documents), "book_id")
    return search.postings(repartitioned).sortWithinPartitions("term")


def build_index(warehouse: Warehouse, books: DataFrame) -> None:
    """Create or overwrite the search index from ``books``."""
    warehouse.replace(DOCUMENTS, search.documents(books).withColumn("revision", lit(0)))
    warehouse.replace(POSTINGS, _build_postings(warehouse.read(DOCUMENTS)))
    warehouse.replace(TERMS, search.term_totals(warehouse.read(POSTINGS)))


def open_index(warehouse: Warehouse) -> search.SearchIndex:
    """Return the stored index as of its last completed refresh."""
    load_ids = warehouse.loads(TERMS)
    documents, postings, terms = (
        warehouse.read(t, load_ids) for t in (DOCUMENTS, POSTINGS, TERMS)
    )
    corpus_stats = documents.agg(count_if(col("revision") == 0)), terms.agg(
        F.sum("total_count")
    )
    if len(load_ids) > 1:
        updated_docs = warehouse.read(DOCUMENTS, load_ids[1:]).filter(
            col("revision") > 0
        )
        superseded = updated_docs.select(
            "book_id", (col("revision") - 1).alias("revision")
        )
        documents = documents.join(superseded, _REVISION_SCHEMA.names, "left_anti")
        postings = postings.join(superseded, _REVISION_SCHEMA.names, "left_anti")
        sum_exprs = [F.sum(name).alias(name) for name in ("doc_count", "total_count")]
        terms = terms.groupBy("term").agg(*sum_exprs).filter(col("doc_count") > 0)
    return search.SearchIndex(documents, postings, terms, *corpus_stats)


def refresh_index(
    warehouse: Warehouse, incoming_books: DataFrame, load_id: str
) -> None:
    """Merge ``incoming_books`` into the index, with the same result as a full rebuild."""
    existing_docs = prefilter_by_keys(
        open_index(warehouse).texts, incoming_books, "book_id"
    )
    warehouse.append_once(
        DOCUMENTS, load_id, _get_next_revisions(existing_docs, incoming_books)
    )
    new_docs = warehouse.read(DOCUMENTS, [load_id])
    warehouse.append_once(POSTINGS, load_id, _build_postings(new_docs))

    additions = search.term_totals(warehouse.read(POSTINGS, [load_id]))
    retractions = search.term_totals(
        search.postings(existing_docs.join(new_docs, "book_id", "left_semi"))
    )
    retractions = retractions.withColumns(
        {name: -col(name) for name in ("doc_count", "total_count")}
    )
    warehouse.append_once(TERMS, load_id, additions.unionByName(retractions))


def build_term_relations(warehouse: Warehouse) -> None:
    """Compute and store related terms from the index for semantic search.

    Term relations change slowly, so they need not be recomputed after every refresh.
    """
    relations = semantic_search.related_terms(open_index(warehouse))
    repartitioned = relations.repartition(estimate_num_partitions(relations), "term")
    warehouse.replace(RELATIONS, repartitioned.sortWithinPartitions("term"))


def serve_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Run each search request (``request_id``, ``request_json``) against the stored index."""
    parsed_requests = materialize(search_json.parse_requests(requests))
    return search_json.build_responses(open_index(warehouse), parsed_requests)


def _get_next_revisions(
    existing_docs: DataFrame, incoming_books: DataFrame
) -> DataFrame:
    """Return incoming documents that are new or sort before the book's existing document."""
    text_cols = map(col, search.SEARCHED_COLUMNS)
    nulls_last_key = array(
        *(struct(c.isNull().alias("missing"), c.alias("text")) for c in text_cols)
    )
    current_revisions = existing_docs.select(
        "book_id", "revision", nulls_last_key.alias("held")
    )
    return (
        search.documents(incoming_books)
        .join(current_revisions, "book_id", "left")
        .filter(col("held").isNull() | (nulls_last_key < col("held")))
        .withColumn("revision", coalesce(col("revision") + 1, lit(0)))
    )
