"""Tests for SCD Type 2 book history: late-arriving changes, replays and point-in-time reads."""

import random
from datetime import datetime, timedelta

import pytest

from shelfhouse.jobs.history import (
    BOOK_HISTORY,
    read_book_versions,
    build_history,
    merge_changes,
)
from shelfhouse.queries.increments import book_change_history
from shelfhouse.queries.increments_sql import BOOK_CHANGE_HISTORY
from tests.builders import book, make_df, write_inputs
from tests.compare import assert_matches_sql, assert_same_rows


def day(day_of_month):
    return datetime(2024, 9, day_of_month)


def test_late_arriving_change_turns_noop_update_into_new_version(spark, warehouse):
    def apply_change(delivery_no, title, changed_at):
        record = book(1, title=title, delivery_no=delivery_no, changed_at=changed_at)
        merge_changes(warehouse, make_df(spark, [record], "incoming_books"))

    def read_versions():
        return read_book_versions(warehouse).select(
            "version_no", "valid_from", "valid_to", "title"
        )

    build_history(warehouse, make_df(spark, [book(1, title="Old"), book(None)]))
    apply_change(1, "Old", day(20))
    assert_same_rows(read_versions(), [(1, None, None, "Old")])
    apply_change(2, "New", day(10))
    apply_change(1, "Old", day(20))
    expected = [
        (1, None, day(10), "Old"),
        (2, day(10), day(20), "New"),
        (3, day(20), None, "Old"),
    ]
    assert_same_rows(read_versions(), expected)
    for as_of_day, version in ((9, 1), (10, 2), (20, 3)):
        assert_same_rows(
            read_book_versions(warehouse, day(as_of_day)).select("version_no"),
            [(version,)],
        )


def test_history_matches_sql_for_changes_within_and_across_hours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfhouse.sources.scans.SMALL_SCAN_BYTES", 0)
    rng = random.Random(2)
    changes = [
        book(
            rng.choice([1, 1, 1, 2, 3]),
            rating=rng.choice([4.0, 4.0, 4.0, 4.0, None, 0.0, -0.0]),
            row_index=i,
            delivery_no=rng.choice([1, 2]),
            changed_at=(
                day(1) + timedelta(minutes=5 * rng.randrange(600)) if i % 90 else None
            ),
        )
        for i in range(400)
    ]
    input_dir = write_inputs(
        tmp_path, raw_books=[book(1), book(4)], incoming_books=changes
    )
    assert_matches_sql(
        book_change_history(spark, input_dir), input_dir, BOOK_CHANGE_HISTORY
    )


@pytest.mark.parametrize("small_scan_bytes", [0, 1 << 30])
def test_merge_writes_only_affected_books(
    spark, warehouse, monkeypatch, small_scan_bytes
):
    monkeypatch.setattr("shelfhouse.sources.scans.SMALL_SCAN_BYTES", small_scan_bytes)

    def merge_and_count(title, ts):
        before = set(warehouse.read(BOOK_HISTORY).inputFiles())
        batch = [
            book(book_id, title=title, delivery_no=1, changed_at=ts)
            for book_id in (0, None)
        ]
        merge_changes(warehouse, make_df(spark, batch, "incoming_books"))
        return spark.read.parquet(
            *set(warehouse.read(BOOK_HISTORY).inputFiles()) - before
        ).count()

    def read_versions():
        return read_book_versions(warehouse).select(
            "book_id", "version_no", "valid_to", "title"
        )

    build_history(
        warehouse, make_df(spark, [book(book_id, title="Old") for book_id in range(7)])
    )
    assert [merge_and_count("Old", day(20)), merge_and_count("Late", day(10))] == [2, 3]
    expected = [(0, 1, day(10), "Old"), (0, 2, day(20), "Late"), (0, 3, None, "Old")]
    expected += [(book_id, 1, None, "Old") for book_id in range(1, 7)]
    assert_same_rows(read_versions(), expected)

    # This replay doubles the table size, triggering a compaction that drops superseded rows.
    assert (
        merge_and_count("Old", day(20))
        == warehouse.read(BOOK_HISTORY).count()
        == len(expected)
    )
    assert_same_rows(read_versions(), expected)
