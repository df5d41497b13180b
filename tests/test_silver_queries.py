"""Tests for Silver surrogate keys and table previews, which the reference SQL cannot verify."""

import json
from collections import Counter

import pytest

from shelfhouse.model import RAW_BOOKS, SILVER
from shelfhouse.queries import gold, profiles, silver
from tests.compare import run_sql

_VERSION_COLUMNS = ("book_id", "title", "image_url", "description")
_NATURAL_KEYS_BY_SURROGATE = {
    "author_key": ("author_name",),
    "language_key": ("language_code",),
    "year_key": ("publication_year",),
    "book_key": _VERSION_COLUMNS,
}


@pytest.mark.parametrize(
    "query",
    [silver.incremental_bridge, silver.incremental_facts, gold.gold_author_performance],
    ids=lambda query: query.__name__,
)
def test_surrogate_and_natural_keys_map_one_to_one(spark, sample_dir, configure, query):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = query(spark, sample_dir)
    rows = result_df.collect()
    for key_column, natural_columns in _NATURAL_KEYS_BY_SURROGATE.items():
        if {key_column, *natural_columns} <= set(result_df.columns):
            key_pairs = {
                (row[key_column], tuple(row[name] for name in natural_columns))
                for row in rows
            }
            surrogate_keys, natural_keys = map(set, zip(*key_pairs))
            assert len(key_pairs) == len(surrogate_keys) == len(natural_keys)
            assert all(
                (surrogate is None) == (natural == (None,))
                for surrogate, natural in key_pairs
            )
    if "fact_key" in result_df.columns:
        assert len({row.fact_key for row in rows} - {None}) == len(rows)


def test_previews_include_all_columns_and_latest_years(spark, sample_dir):
    rows = profiles.table_previews(spark, sample_dir).collect()
    columns_by_table = {
        table.name: table.schema.names for table in (RAW_BOOKS, *SILVER)
    }
    assert Counter(row.table_name for row in rows) == dict.fromkeys(
        columns_by_table, 10
    ) | {"dim_book": 5}
    assert len({(row.table_name, row.rank_no) for row in rows}) == len(rows)
    assert all(
        list(json.loads(row.row_json)) == columns_by_table[row.table_name]
        for row in rows
    )

    sql = "SELECT DISTINCT round(original_publication_year) FROM raw_books ORDER BY 1 DESC LIMIT 10"
    latest_years = [
        (rank, year) for rank, (year,) in enumerate(run_sql(sample_dir, sql)[1], 1)
    ]
    assert (
        sorted((r.rank_no, r.publication_year) for r in rows if r.publication_year)
        == latest_years
    )
