"""Compare Spark results with expected rows, ignoring their order."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from shelfhouse.sources.inputs import INPUT_SCHEMAS


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples. Doubles are compared exactly, with no tolerance."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; wanted {missing[:3]}"
    assert not missing, f"{len(missing)} missing rows, such as {missing[:3]}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str):
    """Compare all columns except implementation-defined ones: surrogate keys and JSON strings."""
    columns, expected = run_sql(data_dir, sql)
    unchecked = set(actual.columns) - set(columns)
    assert all(
        name.endswith("_key") or name == "search_results" for name in unchecked
    ), unchecked
    assert_same_rows(actual.select(columns), expected)
