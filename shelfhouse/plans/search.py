"""Ranked full-text search over titles, authors and descriptions.

Scoring uses BM25, following Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25
and Beyond" (2009). Queries are DataFrame rows, so a batch of any size is processed in one pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    log,
    posexplode,
    size,
)

from shelfhouse.functions.text import term_counts, tokens
from shelfhouse.operators.joins import (
    join_dimension,
    join_and_repartition,
    join_aggregates,
)
from shelfhouse.operators.ranking import (
    ascending,
    descending,
    first_per_group,
    top_n_by_group_limits,
    top_n_per_group,
)
from shelfhouse.plans import records
from shelfhouse.sources.scans import estimate_num_partitions
from shelfhouse.sources.scratch import materialize

SEARCHED_COLUMNS = ("title", "authors", "description")

# Queries used by the predefined reports, one per shelf theme.
THEME_QUERIES = (
    "magic wizards fantasy adventure",
    "love romance relationships",
    "war history battles military",
)

_K1, _B = 1.2, 0.75
_SCORE_UNITS = 1_000_000
PUSHED_TERMS = 1_000


def documents(books: DataFrame) -> DataFrame:
    """Deduplicate to one document per book, keeping the first by title, authors and description."""
    texts = records.filter_with_book_id(books).select("book_id", *SEARCHED_COLUMNS)
    return first_per_group(texts, ["book_id"], ascending(*SEARCHED_COLUMNS))


def _tokenise_documents(documents: DataFrame) -> DataFrame:
    tokenised = documents.withColumn(
        "tokens", tokens(concat_ws(" ", *SEARCHED_COLUMNS))
    )
    return tokenised.drop(*SEARCHED_COLUMNS).withColumn(
        "doc_length", size("tokens").cast("long")
    )


def _explode_term_counts(tokenised: DataFrame) -> DataFrame:
    return tokenised.select("*", inline(term_counts("tokens"))).drop("tokens")


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per document and ``term``, with ``term_count`` and ``doc_length``."""
    return _explode_term_counts(_tokenise_documents(documents))


def term_totals(postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency and total occurrences in the corpus."""
    return postings.groupBy("term").agg(
        count("*").alias("doc_count"), F.sum("term_count").alias("total_count")
    )


def create_query_table(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a DataFrame of free-text queries with ``query_id`` (1-based) and ``query``."""
    exploded = posexplode(lit(list(texts)).cast("array<string>")).alias(
        "query_id", "query"
    )
    return (
        spark.sql("SELECT 1")
        .select(exploded)
        .withColumn("query_id", col("query_id") + 1)
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per ``query_id`` and distinct ``term`` in its ``query``, with ``weight`` 1."""
    term = explode(array_distinct(tokens(col("query")))).alias("term")
    return queries.select("query_id", term, lit(1.0).alias("weight"))


def _collect_filter_terms(search_terms: DataFrame) -> list[str] | None:
    """Collect the distinct terms, or return None if there are too many for an ``isin`` filter."""
    rows = search_terms.select("term").distinct().take(PUSHED_TERMS + 1)
    return [row.term for row in rows] if len(rows) <= PUSHED_TERMS else None


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: documents, postings, term statistics and corpus size.

    ``texts`` holds the documents, or their source records before deduplication. ``doc_total`` and
    ``token_total`` are single-value DataFrames.
    """

    texts: DataFrame
    postings: DataFrame
    terms: DataFrame
    doc_total: DataFrame
    token_total: DataFrame

    @classmethod
    def for_queries(cls, books: DataFrame, queries: DataFrame) -> "SearchIndex":
        """Build only the part of the index that ``queries`` need, in one pass over the texts.

        For a single batch of searches this is much cheaper than storing the whole index.
        """
        docs = _tokenise_documents(documents(books))
        if (terms := _collect_filter_terms(query_terms(queries))) is not None:
            docs = docs.withColumn(
                "tokens", F.filter("tokens", lambda token: token.isin(terms))
            )
        docs = materialize(docs)
        postings_df = _explode_term_counts(docs)
        corpus_stats = docs.agg(count("*")), docs.agg(F.sum("doc_length"))
        return cls(books, postings_df, term_totals(postings_df), *corpus_stats)

    def scores(self, search_terms: DataFrame) -> DataFrame:
        """Compute the BM25 ``score`` for each ``query_id`` and ``book_id`` that share a term.

        ``search_terms`` has the schema returned by ``query_terms``. Each term's score is rounded to
        six decimals and summed as an integer, so ranks never depend on summation order.
        """
        postings_df, terms = self.postings, self.terms
        if (filter_terms := _collect_filter_terms(search_terms)) is not None:
            postings_df, terms = (
                df.filter(col("term").isin(filter_terms)) for df in (postings_df, terms)
            )

        num_docs = self.doc_total.scalar()
        doc_freq = col("doc_count")
        idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        weighted = join_aggregates(search_terms, terms, "term").select(
            "query_id",
            "term",
            (col("weight") * idf).alias("weight"),
            (self.token_total.scalar() / num_docs).alias("mean_length"),
        )
        tf = col("term_count")
        length_ratio = col("doc_length") / col("mean_length")
        term_score = (
            col("weight") * (_K1 + 1) * tf / (tf + _K1 * (1 - _B + _B * length_ratio))
        )
        score = F.sum(floor(term_score * _SCORE_UNITS + 0.5)) / _SCORE_UNITS
        # Materialize the terms so their size is known and they are broadcast unless too large.
        weighted = materialize(weighted)
        matches = join_and_repartition(
            postings_df,
            weighted,
            "term",
            "book_id",
            estimate_num_partitions(postings_df),
        )
        return matches.groupBy("query_id", "book_id").agg(score.alias("score"))

    def best(self, scores: DataFrame, limit: int | DataFrame) -> DataFrame:
        """Return the top ``limit`` hits per query, ranked by score, with their document text.

        ``limit`` may be a DataFrame with one limit per ``query_id``. The hits are materialized
        first so Spark knows their size and broadcasts them instead of shuffling every document.
        """
        order = descending("score") + ascending("book_id")
        if isinstance(limit, int):
            hits = materialize(top_n_per_group(scores, ["query_id"], order, limit))
        else:
            limits = materialize(limit.select("query_id", "limit"))
            hits = materialize(top_n_by_group_limits(scores, limits, order))
        texts = self.texts.select("book_id", *SEARCHED_COLUMNS)
        return hits.join(
            documents(join_dimension(texts, hits, "book_id", "left_semi")), "book_id"
        )

    def search(
        self, queries: DataFrame, limit: int = 5, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the top matches for each query.

        ``among`` restricts the results and has one row per eligible ``book_id``. Its other columns
        are included in the output. Scores still use statistics from the full corpus.
        """
        scores = self.scores(query_terms(queries))
        if among is not None:
            scores = scores.join(among, "book_id")
        return join_aggregates(self.best(scores, limit), queries, "query_id")
