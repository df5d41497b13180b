"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from shelfhouse.jobs.search_index import (
    RELATIONS,
    build_index,
    build_term_relations,
    open_index,
    serve_requests,
)
from shelfhouse.jobs.silver import build_silver, extend_silver
from shelfhouse.model import DIM_AUTHOR, DIM_BOOK, DIM_LANGUAGE, DIM_YEAR, DIMENSIONS
from shelfhouse.operators.joins import (
    join_dimension,
    join_aggregates,
    prefilter_by_keys,
)
from shelfhouse.plans import search, silver
from shelfhouse.plans.ratings import Ratings
from shelfhouse.plans.semantic_search import search_with_expansion
from shelfhouse.queries import common, enrichment, gold, increments
from shelfhouse.sources import scans
from shelfhouse.sources.inputs import read_input
from shelfhouse.sources.scratch import materialize
from tests.compare import assert_same_rows

# Lower the thresholds so that a few thousand rows exceed the broadcast limit and count as skewed.
SCALED_DOWN_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_column_scans(column: str, plans: list[str]) -> int:
    """Count the file scans that read ``column``."""
    return len(re.findall(rf"FileScan parquet \[[^]]*\b{column}#", "".join(plans)))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture(scope="module")
def skewed_books(spark):
    """Create records where one third share a book ID and another third share an author."""
    books_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS book_id",
        "if(id % 3 = 1, 'Hot', concat('Author ', id)) AS authors",
        "double(1900 + id % 7) AS original_publication_year",
        "'eng' AS language_code",
        "hash(id) / 1e9 AS average_rating",
        *(f"'same' AS {name}" for name in ("title", "image_url", "description")),
    )
    return materialize(books_df)


def test_facts_for_hot_book_are_spread_across_partitions(
    warehouse, configure, skewed_books
):
    build_silver(warehouse, skewed_books, DIMENSIONS)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts_df = silver.facts(
        skewed_books, *map(warehouse.read, (DIM_BOOK, DIM_LANGUAGE, DIM_YEAR))
    )
    assert "SortMergeJoin" in get_final_plan(facts_df)
    assert max_partition_fraction(facts_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_spreads_hot_and_null_keys_and_preserves_rows(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 9_000, 1, 4).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS key"
    )
    dimension_df = spark.range(12_000).selectExpr(
        "nullif(id % 6000, 5) AS key", "id AS name"
    )
    joined_df = join_dimension(skewed_df, dimension_df, "key", how)
    assert "SortMergeJoin" in get_final_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(joined_df, skewed_df.join(dimension_df, "key", how))
    assert join_dimension(
        skewed_df.filter("id < 0"), dimension_df, "key", how
    ).isEmpty()


def test_key_is_salted_when_larger_than_average_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "1000"})
    skewed_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "id", "if(id % 200 = 0, 0, id) AS key"
    )
    joined_df = join_dimension(skewed_df, spark.range(100_000).toDF("key"), "key")
    assert max_partition_fraction(joined_df) < 0.005 / 2


def test_author_joins_use_aqe_skew_handling_for_hot_book(
    warehouse, configure, skewed_books
):
    build_silver(warehouse, skewed_books, DIMENSIONS)
    configure(SCALED_DOWN_CLUSTER_CONF)
    for result_df in (
        silver.links(
            skewed_books, warehouse.read(DIM_BOOK), warehouse.read(DIM_AUTHOR)
        ),
        Ratings.from_records(skewed_books).author_totals(),
    ):
        assert "skew=true" in get_final_plan(result_df)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Treat every table as large, and disable automatic broadcast joins and AQE."""
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def test_links_for_hot_book_are_salted(warehouse, skewed_books, as_if_large):
    build_silver(warehouse, skewed_books, DIMENSIONS)
    links_df = silver.links(
        skewed_books, warehouse.read(DIM_BOOK), warehouse.read(DIM_AUTHOR)
    )
    assert max_partition_fraction(links_df) < 0.25
    assert links_df.count() == links_df.distinct().count() == skewed_books.count()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_aggregates_salts_hot_and_null_keys(spark, as_if_large, how):
    skewed_df = spark.range(0, 9_000, 1, 4).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS key"
    )
    counts_df = skewed_df.filter("key % 2 = 0").groupBy("key").count()
    joined_df = join_aggregates(skewed_df, counts_df, "key", how)
    assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(joined_df, skewed_df.join(counts_df, "key", how))


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, skewed_books):
    documents_df = search.documents(skewed_books)
    for result_df in (gold.top_authors_per_language(spark, sample_dir), documents_df):
        assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(result_df))


def test_large_table_is_prefiltered_without_shuffle(spark, skewed_books, monkeypatch):
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    plan = get_final_plan(
        prefilter_by_keys(skewed_books, spark.range(5).toDF("book_id"), "book_id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning(book_id" not in plan


def test_book_id_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_final_plan(increments.new_bronze_rows(spark, sample_dir))
    assert (
        plan.count("GreaterThanOrEqual(book_id,50001)") == 2 and "Exchange" not in plan
    )


def test_gold_metrics_avoid_text_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_final_plan(gold.top_authors(spark, sample_dir))
    assert not re.search(r"keys=\[[^]]*description|Python|Cartesian|NestedLoop", plan)
    assert "TakeOrderedAndProject" in plan


def test_texts_are_tokenised_once(spark, sample_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    postings_df = search.postings(search.documents(common.raw_books(spark, sample_dir)))
    for result_df in (
        enrichment.most_positive(spark, sample_dir),
        postings_df.limit(1),
    ):
        assert get_final_plan(result_df).count("regexp_extract_all") == 1


def test_search_pushes_term_filter_down_to_postings_scan(
    spark, warehouse, skewed_books
):
    build_index(warehouse, skewed_books)
    query_terms_df = search.query_terms(search.create_query_table(spark, ["hot 17"]))
    assert re.search(
        r"PushedFilters: \[In\(term",
        get_final_plan(open_index(warehouse).scores(query_terms_df)),
    )


def test_request_limits_are_applied_before_shuffle(
    warehouse, awkward_dir, written_plans
):
    build_index(warehouse, common.raw_books(warehouse.spark, awkward_dir))
    serve_requests(
        warehouse, read_input(warehouse.spark, awkward_dir, "search_requests")
    )
    assert re.search(r"WindowGroupLimit \[query_id.*Partial", written_plans[-1])


def test_semantic_search_scans_postings_once(
    spark, warehouse, awkward_dir, written_plans
):
    build_index(warehouse, common.raw_books(spark, awkward_dir))
    build_term_relations(warehouse)
    written_plans.clear()
    queries_df = search.create_query_table(spark, ["war"]).withColumn("limit", lit(3))
    hits_df = search_with_expansion(
        open_index(warehouse), warehouse.read(RELATIONS), queries_df
    )
    assert (
        count_column_scans("term_count", [*written_plans, get_final_plan(hits_df)]) == 1
    )


@pytest.mark.parametrize(
    "query", [increments.gold_author_changes, increments.increment_drift_from_rebuild]
)
def test_comparisons_scan_descriptions_once_per_input(
    spark, sample_dir, written_plans, query
):
    last_plan = get_final_plan(query(spark, sample_dir))
    assert count_column_scans("description", [*written_plans, last_plan]) == 2


def test_incremental_load_reads_book_dimension_once_for_links_and_facts(
    spark, awkward_dir, written_plans, monkeypatch
):
    warehouse = common.create_silver_warehouse(spark, awkward_dir)
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    incoming_df = common.incoming_books(spark, awkward_dir)
    extend_silver(warehouse, incoming_df, "later", DIMENSIONS)
    tables_read, original_read = [], warehouse.read
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: tables_read.append(table) or original_read(table),
    )
    written_plans.clear()
    extend_silver(warehouse, incoming_df, "later")
    assert tables_read.count(DIM_BOOK) == 1 and len(written_plans) == 3
