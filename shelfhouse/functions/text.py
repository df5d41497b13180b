"""Tokenisation, sentiment scoring and extractive summarisation."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import chain

import pyarrow
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrow_udf,
    coalesce,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

from shelfhouse.functions.columns import once

# Words that flip the polarity of an immediately following opinion word.
NEGATIONS = ("not", "no", "never")


def words(text: Column) -> Column:
    """Extract maximal runs of Unicode letters and numbers, preserving order and case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def tokens(text: Column) -> Column:
    """Split text into lowercase word tokens."""
    return words(lower(text))


def term_counts(column: str) -> Column:
    """Return a ``term`` and ``term_count`` struct for each distinct token in an array column.

    Tokens are sorted and run-length encoded within each row to avoid a shuffle.
    """
    edges_sql = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i))"
    )
    struct_sql = (
        "named_struct('term', terms[edges[n]], 'term_count', bigint(edge - edges[n]))"
    )
    runs_sql = f"transform(slice(edges, 2, size(edges)), (edge, n) -> {struct_sql})"
    counts_sql = f"transform(array({edges_sql}), edges -> {runs_sql})[0]"
    return expr(f"transform(array(sort_array({column})), terms -> {counts_sql})[0]")


def _map_tokens(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(token, negated)`` to each token. A token right after a negation is negated."""

    def transform_tokens(terms: Column) -> Column:
        return transform(
            terms, lambda token, i: func(token, get(terms, i - 1).isin(*NEGATIONS))
        )

    return once(tokens(text), transform_tokens)


def marked_negations(text: Column) -> Column:
    """Tokenise text and prefix each negated token with 'not '."""
    return _map_tokens(
        text, lambda token, negated: concat(when(negated, "not ").otherwise(""), token)
    )


def sentiment(text: Column, polarity: Callable[[Column], Column]) -> Column:
    """Score sentiment from -1 to 1 as (positive - negative matches) / (total matches + 1).

    Null text returns null. ``polarity`` maps opinion words to 1 or -1 and other tokens to null.
    This lexicon-based method follows Hu and Liu, "Mining and Summarizing Customer Reviews"
    (KDD 2004).
    """

    def score_token(token: Column, negated: Column) -> Column:
        return polarity(token) * when(negated, -1).otherwise(1)

    def aggregate_scores(scores: Column) -> Column:
        return aggregate(scores, lit(0), lambda acc, x: acc + x) / (size(scores) + 1)

    token_scores = array_compact(_map_tokens(text, score_token))
    # The explicit null condition lets Spark evaluate null checks without computing the score.
    return when(
        text.isNotNull(), coalesce(once(token_scores, aggregate_scores), lit(0.0))
    )


def summary(
    text: Column,
    stop_words: Iterable[str],
    row_stop_words: Column,
    max_sentences: int = 2,
) -> Column:
    """Return the top ``max_sentences`` sentences in their original order, or null for null text.

    Each sentence is scored by the mean frequency of its tokens in the full text, excluding stop
    words. Ties go to the earlier sentence. This follows Luhn, "The Automatic Creation of Literature
    Abstracts" (1958). ``row_stop_words`` is a nullable array of extra stop words for each row.

    Built-in expressions cannot keep a hash table per row, and sorting the tokens instead is
    several times slower, so the counting is done in Python on Arrow batches.
    """
    shared_stop_words = frozenset(stop_words)
    find_sentences = re.compile(r"[^.!?\n]+[.!?]*").findall
    find_tokens = re.compile(r"[^\W_]+").findall

    def summarise(document: str | None, extra_words: list[str] | None) -> str | None:
        if document is None:
            return None
        sentences = [
            trimmed
            for match in find_sentences(document)
            if (trimmed := match.strip(" "))
        ]
        if len(sentences) <= max_sentences:
            return " ".join(sentences)
        ignored = (
            shared_stop_words.union(extra_words) if extra_words else shared_stop_words
        )
        tokenised = [
            [t for t in find_tokens(s.lower()) if t not in ignored] for s in sentences
        ]
        get_frequency = Counter(chain.from_iterable(tokenised)).get
        scores = [
            sum(map(get_frequency, terms)) / (len(terms) or 1) for terms in tokenised
        ]
        top_idx = sorted(range(len(sentences)), key=scores.__getitem__, reverse=True)[
            :max_sentences
        ]
        return " ".join(sentences[i] for i in sorted(top_idx))

    @arrow_udf("string")
    def summarise_batch(
        texts: pyarrow.Array, extra_words: pyarrow.Array
    ) -> pyarrow.Array:
        return pyarrow.array(
            map(summarise, texts.to_pylist(), extra_words.to_pylist()), pyarrow.string()
        )

    return summarise_batch(text, row_stop_words)
