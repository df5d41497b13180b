"""Row counts, previews and key constraint checks for warehouse tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from shelfhouse.model import (
    CORE_TABLES,
    DIM_BOOK,
    DIM_YEAR,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RAW_BOOKS,
    SILVER,
)
from shelfhouse.operators.audits import (
    check_foreign_key,
    check_primary_key,
    prepend_labels,
)
from shelfhouse.operators.joins import union_all
from shelfhouse.operators.ranking import ascending, descending, with_rank, top_n
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Table, Warehouse


def row_counts(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Eagerly count rows via the catalog, returning ``layer``, ``table_name`` and ``row_count``."""
    counts_df = union_all(
        prepend_labels(
            warehouse.spark.table(warehouse.sql_name(table)).agg(
                F.count("*").alias("row_count")
            ),
            layer=table.layer,
            table_name=table.name,
        )
        for table in tables
    )
    return materialize(counts_df.coalesce(1))


def previews(warehouse: Warehouse, count: int = 10, book_count: int = 5) -> DataFrame:
    """Return sample rows from Bronze and each Silver table as JSON.

    The year dimension shows the latest years; other tables show arbitrary rows.
    """

    def preview_table(table: Table) -> DataFrame:
        year = col("publication_year") if table == DIM_YEAR else lit(None).cast("long")
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
        df = warehouse.read(table).select(year.alias("publication_year"), row_json)
        if table == DIM_YEAR:
            return top_n(df, descending("publication_year"), count)
        return with_rank(
            df.limit(book_count if table == DIM_BOOK else count), ascending("row_json")
        )

    tables = (RAW_BOOKS, *SILVER)
    return union_all(
        prepend_labels(preview_table(table), table_name=table.name) for table in tables
    )


def read_silver_snapshot(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Read the current snapshot of the six Silver tables."""
    return {table: warehouse.read(table) for table in SILVER}


def audit_primary_keys(snapshot: Mapping[Table, DataFrame]) -> DataFrame:
    """Count null and duplicate values for each declared primary key."""
    return union_all(
        prepend_labels(
            check_primary_key(snapshot[table], key),
            table_name=table.name,
            key_column=key,
        )
        for table, key in PRIMARY_KEYS.items()
    )


def audit_foreign_keys(snapshot: Mapping[Table, DataFrame]) -> DataFrame:
    """Count null keys and orphan rows for each declared foreign key."""
    return union_all(
        prepend_labels(
            check_foreign_key(snapshot[table], snapshot[parent], PRIMARY_KEYS[parent]),
            table_name=table.name,
            key_column=PRIMARY_KEYS[parent],
        )
        for table, parents in FOREIGN_KEYS.items()
        for parent in parents
    )
