"""Approximate aggregates from mergeable sketches, whose size does not grow with the catalogue."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from shelfhouse.functions.names import split_names
from shelfhouse.operators.joins import join_aggregates
from shelfhouse.operators.quantiles import weighted_quantiles
from shelfhouse.plans import records

# 2**15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_MERGE_GROUPS = 256


def distinct_by_language(books: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct book and author counts per language code."""
    names = posexplode_outer(split_names(col("authors"))).alias("place", "author_name")
    estimates = {"approx_books": "book_id", "approx_authors": "author_name"}
    return (
        books.select("language_code", "book_id", names)
        .groupBy("language_code")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("row_count"),
            *(
                hll_sketch_estimate(hll_sketch_agg(column, _HLL_BITS)).alias(name)
                for name, column in estimates.items()
            ),
        )
    )


def rating_quantiles(books: DataFrame) -> DataFrame:
    """Return the number of rated facts and the approximate p10, p50 and p90 rating per decade.

    Each record is weighted by its book's version count instead of being duplicated per version.
    """
    decade = records.publication_decade().alias("decade")
    rated = books.select(
        "book_id", decade, col("average_rating").alias("value")
    ).dropna()
    record_counts = rated.groupBy(rated.columns).count()
    facts = join_aggregates(
        record_counts, records.multi_version_books(books), "book_id", "left"
    )
    facts = facts.withColumn("weight", col("count") * coalesce("versions", lit(1)))
    decades = weighted_quantiles(facts, "decade", _QUANTILES)
    return decades.withColumnRenamed("total_weight", "rating_count")


def prolific_authors(books: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the authors with at least ``share`` of all author mentions, with estimated counts.

    A frequent-items sketch finds them in one pass, without shuffling names. The error is less than
    a quarter of ``share``, so there are no false negatives and no results below half of ``share``.
    Partial sketches are merged in two stages, so that no single task has to merge them all.
    """
    max_items_tracked = math.ceil(16 / share)
    sketches = (
        records.explode_authors(books)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(author_name, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy(lit("all"))  # A global aggregation would fail on empty input.
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    top_authors = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        sketches.select(
            "total", inline(top_authors).alias("author_name", "approx_rows")
        )
        .filter(col("approx_rows") >= 0.75 * share * col("total"))
        .drop("total")
    )
