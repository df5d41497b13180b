"""Rebuild the Gold tables from the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from shelfhouse.model import (
    AUTHOR_PERFORMANCE,
    BRIDGE,
    DECADE_SUMMARY,
    DIM_AUTHOR,
    DIM_LANGUAGE,
    DIM_YEAR,
    FACTS,
    LANGUAGE_SUMMARY,
    PUBLICATION_TRENDS,
)
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.operators.joins import union_all
from shelfhouse.parallel import run_concurrently
from shelfhouse.plans import gold
from shelfhouse.plans.ratings import Ratings
from shelfhouse.sources.warehouse import Table, Warehouse

# Maps each Gold table built from Silver to (aggregation function, dimension table, join key).
_SILVER_AGGREGATIONS = {
    AUTHOR_PERFORMANCE: (gold.author_performance, DIM_AUTHOR, "author_key"),
    LANGUAGE_SUMMARY: (gold.language_summary, DIM_LANGUAGE, "language_code"),
    PUBLICATION_TRENDS: (gold.publication_trends, DIM_YEAR, "publication_year"),
}


def read_ratings(warehouse: Warehouse) -> Ratings:
    """Read ratings from the Silver star schema."""
    return Ratings.from_star(
        *map(warehouse.read, (FACTS, BRIDGE, DIM_LANGUAGE, DIM_YEAR))
    )


def refresh_gold(warehouse: Warehouse) -> None:
    """Overwrite the four Gold tables. Decades are rolled up from the stored yearly aggregates."""
    ratings = read_ratings(warehouse)

    def refresh_table(table: Table) -> None:
        aggregate, dimension, join_key = _SILVER_AGGREGATIONS[table]
        warehouse.replace(
            table, aggregate(ratings).join(warehouse.read(dimension), join_key)
        )
        if table == PUBLICATION_TRENDS:
            warehouse.replace(
                DECADE_SUMMARY, gold.decade_summary(warehouse.read(table))
            )

    run_concurrently(warehouse.spark, refresh_table, _SILVER_AGGREGATIONS)


def get_gold_overview(warehouse: Warehouse) -> DataFrame:
    """Union the four Gold tables, returning a ``label`` and the shared metrics for each row."""
    labels = {
        AUTHOR_PERFORMANCE: col("author_name"),
        LANGUAGE_SUMMARY: col("language_code"),
        PUBLICATION_TRENDS: col("publication_year").cast("string"),
        DECADE_SUMMARY: concat_ws("/", "decade", "century"),
    }
    output_cols = [
        "table_name",
        "label",
        "total_books",
        "avg_rating",
        "min_rating",
        "max_rating",
    ]

    def read_metrics(table: Table) -> DataFrame:
        df = warehouse.read(table).withColumn("label", labels[table])
        return prepend_labels(df, table_name=table.name).select(output_cols)

    return union_all(map(read_metrics, labels))


def check_expected_values(warehouse: Warehouse, expected_df: DataFrame) -> DataFrame:
    """Look up each ``expected_value`` in the stored Gold table for its ``kind``.

    The kinds are author, year and decade. Each value yields one row per matching Gold row, or a
    single row with ``found`` set to false, which helps detect a skipped refresh.
    """
    tables_by_kind = {
        "author": (AUTHOR_PERFORMANCE, "author_name", lit(None)),
        "year": (PUBLICATION_TRENDS, "publication_year", col("century")),
        "decade": (DECADE_SUMMARY, "decade", col("century")),
    }
    actual_df = union_all(
        warehouse.read(table).select(
            lit(kind).alias("kind"),
            col(value_col).cast("string").alias("expected_value"),
            century.alias("century"),
            lit(True).alias("found"),
            "total_books",
            "avg_rating",
        )
        for kind, (table, value_col, century) in tables_by_kind.items()
    )
    return expected_df.join(actual_df, ["kind", "expected_value"], "left").fillna(
        False, "found"
    )
