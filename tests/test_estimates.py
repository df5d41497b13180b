"""Tests that sketch-based estimates stay within their error bounds."""

from collections import Counter, defaultdict

from pyspark.sql.functions import col, when

from shelfhouse.operators.quantiles import weighted_quantiles
from shelfhouse.plans.estimates import prolific_authors
from shelfhouse.queries import profiles
from shelfhouse.queries.common_sql import INITIAL_WAREHOUSE
from tests.builders import make_df, names_of, read_rows
from tests.compare import run_sql


def test_approx_distinct_counts_within_error_bound(spark, large_dir, awkward_dir):
    for data_dir in (large_dir, awkward_dir):
        by_language = defaultdict(list)
        for record in read_rows(data_dir):
            by_language[record["language_code"]].append(record)
        actual = profiles.approx_distinct_by_language(spark, data_dir).collect()
        assert len(actual) == len(by_language)
        for code, row_count, approx_books, approx_authors in actual:
            exact_books = len(
                {record["book_id"] for record in by_language[code]} - {None}
            )
            exact_authors = len(set().union(*map(names_of, by_language[code])))
            assert row_count == len(by_language[code])
            for estimate, exact in (
                (approx_books, exact_books),
                (approx_authors, exact_authors),
            ):
                assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_error_bound(spark, large_dir, awkward_dir):
    sql = f"""WITH {INITIAL_WAREHOUSE} SELECT decade, list(average_rating)
        FROM fact_book_ratings JOIN dim_publication_year USING (publication_year)
        WHERE average_rating IS NOT NULL GROUP BY decade"""
    for data_dir in (large_dir, awkward_dir):
        ratings_by_decade = dict(run_sql(data_dir, sql)[1])
        actual = profiles.approx_rating_quantiles(spark, data_dir).collect()
        assert len(actual) == len(ratings_by_decade)
        for decade, count, *estimates in actual:
            values = ratings_by_decade[decade]
            assert count == len(values) and estimates == sorted(estimates)
            for q, estimate in zip((0.1, 0.5, 0.9), estimates):
                assert estimate in values
                assert (
                    sum(value < estimate for value in values) <= (q + 0.01) * count + 1
                )
                assert (
                    sum(value <= estimate for value in values) >= (q - 0.01) * count - 1
                )


def test_weighted_quantiles_with_high_cardinality(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS half",
        "hash(id) / 1e6 AS value",
        "if(id = 7, 20000, id % 5 + 1) AS weight",
    )
    quantiles = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    all_rows = df.collect()
    for key, total, *estimates in weighted_quantiles(
        df, "half", quantiles, 100, salts=4
    ).collect():
        group_rows = [row for row in all_rows if row.half == key]
        assert total == sum(row.weight for row in group_rows)
        for q, value in zip(quantiles.values(), estimates):
            assert (
                sum(row.weight for row in group_rows if row.value < value)
                <= (q + 0.01) * total
            )
            assert (
                sum(row.weight for row in group_rows if row.value <= value)
                >= (q - 0.01) * total
            )


def assert_heavy_hitters(estimates: dict, exact: Counter):
    total = exact.total()
    assert {name for name, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert (
            exact[name] >= 0.0005 * total
            and abs(estimate - exact[name]) <= 0.0005 * total
        )


def test_prolific_authors_within_error_bound(spark, data_dir):
    exact = Counter(name for record in read_rows(data_dir) for name in names_of(record))
    assert_heavy_hitters(
        dict(profiles.approx_prolific_authors(spark, data_dir).collect()), exact
    )


def test_prolific_authors_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    author = (
        when(row_id % 1000 == 0, "just enough")
        .when(row_id % 2500 == 1, "too few")
        .when(row_id % 3 == 0, "a third")
        .otherwise(row_id.cast("string"))
    )
    books_df = spark.range(0, 400_000, 1, 5).select(author.alias("authors"))
    exact = Counter(books_df.toArrow()["authors"].to_pylist())
    estimates = dict(prolific_authors(books_df).collect())
    assert set(estimates) == {"just enough", "a third"}
    assert_heavy_hitters(estimates, exact)


def test_prolific_authors_is_empty_without_author_names(spark):
    assert prolific_authors(make_df(spark, [{"authors": ","}])).isEmpty()
