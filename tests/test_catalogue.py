"""Test upserts into the catalogue, which holds one row per book."""

import pytest

from shelfhouse.jobs.catalogue import build_catalogue, latest_books, merge_deliveries
from shelfhouse.queries.common import incoming_books, raw_books
from shelfhouse.queries.increments_sql import UPSERT_LATEST_BOOKS
from shelfhouse.sources import scans
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "small_scan_bytes", [scans.SMALL_SCAN_BYTES, 0], ids=["small", "large"]
)
def test_merges_are_idempotent_and_order_independent(
    spark, warehouse, data_dir, monkeypatch, small_scan_bytes
):
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", small_scan_bytes)
    build_catalogue(warehouse, raw_books(spark, data_dir))
    for predicate in ("delivery_no > 1", "delivery_no <= 1", "delivery_no > 4"):
        merge_deliveries(warehouse, incoming_books(spark, data_dir).filter(predicate))
    assert_matches_sql(latest_books(warehouse), data_dir, UPSERT_LATEST_BOOKS)
