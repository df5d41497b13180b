"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import importlib.util

import pytest

from shelfhouse.queries import all_queries
from shelfhouse.sources import scans
from tests.compare import assert_matches_sql

QUERIES = all_queries()


def statement(name: str) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if absent."""
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), name.upper(), None)


@pytest.mark.parametrize("name", list(filter(statement, QUERIES)))
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "author_name_variants",
        "gold_author_changes",
        "gold_refresh",
        "search_index_refresh",
        "text_search",
    ],
)
def test_query_matches_sql_when_all_tables_are_treated_as_large(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scans, "TINY_SCAN_BYTES", 0)
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", 0)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, statement(name))
