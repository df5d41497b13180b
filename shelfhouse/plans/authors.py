"""Co-authorship analysis and detection of author name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from shelfhouse.functions.names import folded_name
from shelfhouse.operators import teams
from shelfhouse.operators.components import connected_components
from shelfhouse.operators.joins import join_dimension, join_aggregates
from shelfhouse.operators.keys import with_surrogate_keys
from shelfhouse.plans import records
from shelfhouse.plans.ratings import avg_rating, rating_totals, sum_columns
from shelfhouse.sources.scratch import materialize


def coauthor_pairs(books: DataFrame) -> DataFrame:
    """Return each co-author pair with its shared book count and the mean rating of those records.

    Each book's records are aggregated to distinct authors and one rating total before pairing.
    """
    members = teams.with_team_size(records.book_authors(books).toDF("team", "member"))
    totals = books.groupBy(col("book_id").alias("team")).agg(*rating_totals())
    members = materialize(
        join_aggregates(members.filter(col("team_size") > 1), totals, "team")
    )
    pairs = teams.with_partners(members, members).filter(col("member") < col("partner"))
    return (
        pairs.groupBy(col("member").alias("author_a"), col("partner").alias("author_b"))
        .agg(
            count("*").alias("shared_books"), *sum_columns("rating_sum", "rating_count")
        )
        .select("author_a", "author_b", "shared_books", avg_rating())
    )


def _encode_authors(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return author names with surrogate keys, and memberships of those keys with books as teams."""
    book_authors = records.explode_authors(
        records.filter_with_book_id(books), "book_id"
    ).toDF("team", "author_name")
    names = materialize(
        with_surrogate_keys(book_authors.select("author_name").distinct(), "member")
    )
    return (
        names,
        join_dimension(book_authors, names, "author_name")
        .select("team", "member")
        .distinct(),
    )


def coauthor_groups(books: DataFrame) -> DataFrame:
    """Return each author with their connected component's name (its minimum author name) and size.

    Linking every author of a book to one of them gives the same components as linking all pairs.
    """
    names, members = _encode_authors(books)
    representatives = members.groupBy("team").agg(F.min("member").alias("a"))
    edges = join_aggregates(members, representatives, "team").select(
        "a", col("member").alias("b")
    )
    components = connected_components(edges.filter(col("a") != col("b")))

    author_groups = names.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    group_id = coalesce("component", "member").alias("circle")
    author_groups = materialize(author_groups.select("author_name", group_id))
    groups = author_groups.groupBy("circle").agg(
        F.min("author_name").alias("group_name"), count("*").alias("group_size")
    )
    return join_aggregates(author_groups, groups, "circle").drop("circle")


def coauthor_influence(books: DataFrame) -> DataFrame:
    """Return each author's distinct co-author count and PageRank in the co-authorship graph."""
    names, members = _encode_authors(books)
    return names.join(teams.influence(members), "member").select(
        "author_name", col("partner_count").alias("coauthor_count"), "influence"
    )


def name_variants(books: DataFrame) -> DataFrame:
    """Return names that share a normalized form, each with the spelling that has the most books."""
    by_author = records.explode_authors(books, "book_id").groupBy("author_name")
    names = by_author.agg(count_distinct("book_id").alias("book_count"))
    names = materialize(names.withColumn("folded", folded_name(col("author_name"))))
    most_used = F.min(struct((-col("book_count")).alias("fewer"), "author_name"))
    preferred_names = (
        names.filter(col("folded") != "")
        .groupBy("folded")
        .agg(
            most_used["author_name"].alias("preferred_name"),
            count("*").alias("variant_count"),
        )
        .filter(col("variant_count") > 1)
    )
    variants = join_aggregates(names, preferred_names, "folded")
    return variants.select(
        "author_name", "preferred_name", "book_count", "variant_count"
    )
