"""Tests for the general-purpose operators: surrogate keys, ranking, joins and audits."""

import pytest
from pyspark.sql.functions import col, least, lit, nullif, xxhash64

from shelfhouse.operators import joins
from shelfhouse.operators.audits import (
    check_foreign_key,
    check_primary_key,
    diff_snapshots,
    profile_columns,
)
from shelfhouse.operators.joins import split_by_keys
from shelfhouse.operators.keys import with_surrogate_keys
from shelfhouse.operators.ranking import (
    ascending,
    descending,
    top_n,
    top_n_by_group_limits,
    top_n_per_group,
)
from shelfhouse.sources import scans
from shelfhouse.sources.scratch import materialize
from tests.compare import assert_same_rows


def test_new_surrogate_keys_are_unique_and_exceed_existing_keys(spark):
    existing_df = materialize(with_surrogate_keys(spark.range(0, 500, 1, 5), "key"))
    new_df = with_surrogate_keys(spark.range(0, 500, 1, 3), "key", after=existing_df)
    existing_keys, new_keys = (
        {row.key for row in df.collect()} for df in (existing_df, new_df)
    )
    assert len(existing_keys) == len(new_keys) == 500
    assert 0 < min(existing_keys) and max(existing_keys) < min(new_keys)


def test_surrogate_keys_start_at_one_when_existing_table_is_empty(spark):
    empty_df = with_surrogate_keys(spark.range(0), "key")
    assert (
        with_surrogate_keys(spark.range(0, 1, 1, 1), "key", after=empty_df).first().key
        == 1
    )


def test_surrogate_keys_are_independent_of_row_order_within_partitions(spark):
    df = spark.range(300).repartition(3, "id")
    reordered_df = df.sortWithinPartitions(xxhash64("id")).checkpoint()
    assert_same_rows(
        with_surrogate_keys(reordered_df, "key"), with_surrogate_keys(df, "key")
    )


def test_top_n_sorts_nulls_last_in_both_directions(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (3,)], "value int")
    assert top_n(df, ascending("value"), 2).collect() == [(1, 1), (2, 2)]
    assert top_n(df, descending("value"), 9).collect() == [
        (1, 3),
        (2, 2),
        (3, 1),
        (4, None),
    ]


@pytest.mark.parametrize("count", [3, 1200, "per group"])
def test_top_n_per_group_matches_full_sort(spark, count):
    group_col = least(col("id") % 5, lit(2)).alias("group")
    df = spark.range(0, 4000, 1, 6).select(group_col, xxhash64("id").alias("value"))
    if count == "per group":
        limits_df = spark.range(3).selectExpr("id AS group", "id * 700 + 1 AS limit")
        actual_df = top_n_by_group_limits(df, limits_df, ascending("value"))
    else:
        actual_df = top_n_per_group(df, ["group"], ascending("value"), count)
    expected, sorted_rows = [], sorted(df.collect())
    for group_id in range(3):
        limit = group_id * 700 + 1 if count == "per group" else count
        top_rows = [row for row in sorted_rows if row.group == group_id][:limit]
        expected += [(*row, rank) for rank, row in enumerate(top_rows, 1)]
    assert_same_rows(actual_df, expected)


def test_split_by_keys_preserves_rows_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    df = spark.range(50_000).select(nullif("id", lit(1)).alias("key"))
    keys_df = spark.range(0, 60_000, 10).select(col("id").cast("int").alias("key"))
    splits = split_by_keys(df, keys_df, "key")
    candidates, unmatched = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert len(candidates) + len(unmatched) == len({*candidates, *unmatched}) == 50_000
    assert set(range(0, 50_000, 10)) <= set(candidates)
    assert len(candidates) < 5_100


def test_split_is_skipped_when_keys_would_saturate_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 16)
    df = spark.range(5_000).toDF("key")
    candidates_df, unmatched_df = split_by_keys(
        df, spark.range(1_000).toDF("key"), "key"
    )
    assert candidates_df is df and unmatched_df.isEmpty()
    assert split_by_keys(df, spark.range(100).toDF("key"), "key")[0].count() < 500


def test_key_checks_count_nulls_duplicates_and_orphans(spark):
    child_df = spark.createDataFrame(
        [(1,), (1,), (2,), (3,), (3,), (None,), (None,)], "key long"
    )
    parent_df = spark.createDataFrame([(1,), (1,), (4,), (None,)], "key long")
    assert check_primary_key(child_df, "key").first() == (7, 2, 2)
    assert check_foreign_key(child_df, parent_df, "key").first() == (7, 2, 3)
    assert check_primary_key(child_df.limit(0), "key").first() == (0, 0, 0)
    assert check_foreign_key(child_df.limit(0), parent_df, "key").first() == (0, 0, 0)


def test_profile_compares_strings_exactly_and_numbers_by_value(spark):
    rows = [
        ("x" * 40, 0.0),
        ("x" * 40, -0.0),
        ("x" * 39 + "y", 1.5),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "text string, number double")
    assert_same_rows(
        profile_columns(df), [("text", 5, 1, 3, 40), ("number", 5, 2, 2, None)]
    )
    empty_profile = [("text", 0, 0, 0, None), ("number", 0, 0, 0, None)]
    assert_same_rows(profile_columns(df.limit(0)), empty_profile)


def test_snapshot_diff_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, 5), (3, None), (5, 1)], "key int, value int"
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None), (5, 1)], "key int, value int"
    )
    diff_df = diff_snapshots({"old": old_df, "new": new_df}, "key", ["value"])
    assert sorted(row.key for row in diff_df.collect()) == [2, 3, 4]
