"""Look up text tokens in a word table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfhouse.functions.digests import text_digest
from shelfhouse.functions.text import tokens
from shelfhouse.operators.joins import join_aggregates

MAX_INLINE_WORDS = 10_000
OWN_WORDS = "_own_words"


class WordLookup:
    """A lookup table from ``word`` to a small integer ``value``.

    Up to ``inline_limit`` words are inlined in the query plan as literals, which avoids a shuffle.
    A larger table stays distributed, and each text is joined with only the entries that it uses.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self._entries = entries.select("word", col("value").cast("int")).dropna()
        first_rows = self._entries.take(inline_limit + 1)
        self._fits = len(first_rows) <= inline_limit
        self.inline: dict[str, int] = dict(sorted(first_rows)) if self._fits else {}

    def attach(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``OWN_WORDS``, a map of the entries found in ``text`` (null if the table is inlined)."""
        if self._fits:
            return df.withColumn(OWN_WORDS, lit(None).cast("map<string,int>"))
        df = df.withColumn("_text", text_digest(text))
        text_words = df.select("_text", explode(tokens(text)).alias("word")).distinct()
        values = self._entries.groupBy("word").agg(F.max("value").alias("value"))
        word_map = map_from_entries(collect_list(struct("word", "value")))
        per_text = (
            join_aggregates(text_words, values, "word")
            .groupBy("_text")
            .agg(word_map.alias(OWN_WORDS))
        )
        return join_aggregates(df, per_text, "_text", "left").drop("_text")

    def value_of(self, token: Column) -> Column:
        """Return the value of ``token``, or null if not found. Call ``attach`` on its text first."""
        if not self._fits:
            return try_element_at(col(OWN_WORDS), token)
        cases = [
            when(
                token.isin(
                    [
                        word
                        for word, word_value in self.inline.items()
                        if word_value == value
                    ]
                ),
                value,
            )
            for value in sorted(set(self.inline.values()))
        ]
        return coalesce(*cases, lit(None).cast("int"))
