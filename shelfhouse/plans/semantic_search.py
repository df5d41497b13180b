"""Semantic search using query expansion based on term co-occurrence in the catalogue.

Two terms are related if they co-occur far more often than expected by chance, measured by
normalised pointwise mutual information (NPMI; Bouma, 2009). This is computed once, in time linear
in the corpus size, and stored with the index. Each query is expanded with its related terms,
following Qiu and Frei, "Concept Based Query Expansion" (SIGIR 1993). It is then scored through the
inverted index, which avoids comparing it with every book or broadcasting the vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    inline,
    lit,
    log,
    size,
    sqrt,
    struct,
)

from shelfhouse.functions.text import tokens
from shelfhouse.operators.joins import join_dimension, join_aggregates
from shelfhouse.operators.near_words import count_cooccurrences
from shelfhouse.operators.ranking import RANK
from shelfhouse.operators.word_tables import WordLookup
from shelfhouse.plans.search import SEARCHED_COLUMNS, SearchIndex, query_terms
from shelfhouse.sources.scans import estimate_num_partitions, repartition_if_small
from shelfhouse.sources.scratch import materialize

# Terms in more than this fraction of documents are uninformative and treated as stop words.
_COMMON_TERM_FRACTION = 0.1
# Maximum distance between co-occurring terms, counted over a document's distinct non-stop words.
_COOCCURRENCE_WINDOW = 16
_MIN_RELATEDNESS = 0.1
# Minimum t-score: standard deviations by which a pair's count must exceed its expected count.
_MIN_EVIDENCE = 2.0
# Weight of a perfectly related expansion term. Original query terms have weight 1.
_RELATED_WEIGHT = 1.0


def related_terms(index: SearchIndex) -> DataFrame:
    """Return each ``term`` with its ``related`` terms and ``relatedness`` (NPMI, at most 1)."""
    words = _extract_informative_words(index)
    num_partitions = estimate_num_partitions(index.texts)
    pairs, marginals = count_cooccurrences(
        words, _COOCCURRENCE_WINDOW, _MIN_EVIDENCE**2, num_partitions
    )
    observed = col("count")
    total = marginals.agg(F.sum("count")).scalar()
    pairs = join_dimension(pairs, marginals.toDF("term", "own"), "term")
    pairs = join_dimension(pairs, marginals.toDF("related", "its"), "related")

    expected = col("own") * (col("its") / total)
    npmi = F.round(log(observed / expected) / log(total / observed), 6)
    t_score = (observed - expected) / sqrt(observed)
    is_related = (t_score >= _MIN_EVIDENCE) & (npmi >= _MIN_RELATEDNESS)
    reversed_pair = struct(col("related").alias("term"), col("term").alias("related"))
    symmetric_pairs = inline(array(struct("term", "related"), reversed_pair))
    return pairs.filter(is_related).select(symmetric_pairs, npmi.alias("relatedness"))


def _extract_informative_words(index: SearchIndex) -> DataFrame:
    """Return each document's distinct ``words`` in order of appearance, excluding stop words."""
    stop_words = index.terms.filter(
        col("doc_count") > _COMMON_TERM_FRACTION * index.doc_total.scalar()
    )
    stop_words = WordLookup(
        stop_words.select(col("term").alias("word"), lit(1).alias("value"))
    )
    text = concat_ws(" ", *SEARCHED_COLUMNS)
    words = F.filter(
        array_distinct(tokens(text)), lambda word: stop_words.value_of(word).isNull()
    )
    return stop_words.attach(repartition_if_small(index.texts), text).select(
        words.alias("words")
    )


def expand_query_terms(relations: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each query's terms at full weight, plus related terms weighted by mean relatedness."""
    terms = query_terms(queries)
    with_term_count = join_aggregates(
        terms, terms.groupBy("query_id").count(), "query_id"
    )
    weight = F.round(F.sum(_RELATED_WEIGHT * col("relatedness") / col("count")), 6)
    expansions = (
        join_dimension(relations, materialize(with_term_count), "term")
        .groupBy("query_id", col("related").alias("term"))
        .agg(weight.alias("weight"))
    )
    return (
        terms.unionByName(expansions)
        .groupBy("query_id", "term")
        .agg(F.max("weight").alias("weight"))
    )


def search_with_expansion(
    index: SearchIndex, relations: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the top semantic matches for each (``query_id``, ``query``, ``limit``) row.

    ``relations`` is the output of ``related_terms``. ``shared_words`` is the number of original
    query terms that a book contains, and may be 0.
    """
    scores = index.scores(materialize(expand_query_terms(relations, queries)))
    hits = index.best(scores, queries)
    shared = array_intersect(
        tokens(col("query")), tokens(concat_ws(" ", *SEARCHED_COLUMNS))
    )
    return join_aggregates(
        hits, queries.select("query_id", "query"), "query_id"
    ).select(
        "query_id",
        "query",
        RANK,
        "book_id",
        "score",
        size(shared).alias("shared_words"),
        *SEARCHED_COLUMNS,
    )
