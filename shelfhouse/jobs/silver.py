"""Build the Silver star schema from Bronze records and apply incremental loads to it.

Dimensions are written first so that the bridge and fact tables reference the persisted surrogate
keys. Incremental loads are insert-only: existing Silver rows and keys never change.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfhouse.model import (
    BRIDGE,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_LANGUAGE,
    DIM_YEAR,
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SILVER,
)
from shelfhouse.operators.joins import (
    join_dimension,
    join_salted,
    join_aggregates,
    prefilter_by_keys,
    get_salt_counts,
)
from shelfhouse.operators.keys import with_surrogate_keys
from shelfhouse.parallel import run_concurrently
from shelfhouse.plans import records, silver
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Table, Warehouse


def _get_load_order(tables: Collection[Table]) -> list[list[Table]]:
    """Group ``tables`` and their referenced dimensions into steps: dimensions, then dependents."""
    required = {
        *tables,
        *(parent for table in tables for parent in FOREIGN_KEYS.get(table, ())),
    }
    return [
        [table for table in step if table in required]
        for step in (DIMENSIONS, FOREIGN_KEYS)
    ]


def _add_surrogate_keys(
    table: Table, df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    return (
        with_surrogate_keys(df, PRIMARY_KEYS[table], existing_df)
        if table in PRIMARY_KEYS
        else df
    )


def build_silver(
    warehouse: Warehouse, books: DataFrame, tables: Collection[Table] = SILVER
) -> None:
    """Create or overwrite ``tables`` and the dimensions they reference from ``books``."""
    read = warehouse.read
    builders = {
        DIM_LANGUAGE: lambda: silver.languages(books),
        DIM_YEAR: lambda: silver.build_year_dimension(books),
        DIM_BOOK: lambda: silver.versions(books),
        DIM_AUTHOR: lambda: silver.authors(books),
        BRIDGE: lambda: silver.links(books, read(DIM_BOOK), read(DIM_AUTHOR)),
        FACTS: lambda: silver.facts(
            books, read(DIM_BOOK), read(DIM_LANGUAGE), read(DIM_YEAR)
        ),
    }

    def write_table(table: Table) -> None:
        warehouse.replace(table, _add_surrogate_keys(table, builders[table]()))

    for step in _get_load_order(tables):
        run_concurrently(warehouse.spark, write_table, step)


def extend_silver(
    warehouse: Warehouse,
    increment: DataFrame,
    load_id: str,
    tables: Collection[Table] = SILVER,
    *,
    first_id: int = records.FIRST_INCREMENT_ID,
    labels: silver.Labels = silver.SHORT_LABELS,
    arrival: Column | None = None,
) -> None:
    """Insert new rows from ``increment`` into ``tables`` and the dimensions they reference.

    Only records with an id of at least ``first_id`` are loaded. New books get versions and facts.
    Existing books keep theirs even if the source changed, but can gain authors. Tables that
    already contain ``load_id`` are skipped, so rerunning resumes an interrupted load.

    ``arrival`` orders multiple increments passed in one call. The result is the same as applying
    them sequentially, but takes a single pass over Silver.
    """
    read = warehouse.read
    eligible = records.filter_from_id(increment, first_id)
    first_arrivals = (
        eligible if arrival is None else _filter_first_arrivals(eligible, arrival)
    )

    def get_new_members(dimension: Table, df: DataFrame) -> DataFrame:
        return silver.unknown(df, prefilter_by_keys(read(dimension), df, df.columns[0]))

    def lookup_book_keys() -> DataFrame:
        return prefilter_by_keys(read(DIM_BOOK), eligible, "book_id").select(
            "book_key", "book_id"
        )

    def get_new_versions() -> DataFrame:
        existing_ids = lookup_book_keys().select("book_id").distinct()
        return join_aggregates(
            silver.versions(first_arrivals), existing_ids, "book_id", "left_anti"
        )

    def get_new_links() -> DataFrame:
        authors = prefilter_by_keys(
            read(DIM_AUTHOR), records.explode_authors(eligible), "author_name"
        )
        existing_links = prefilter_by_keys(read(BRIDGE), book_keys, "book_key")
        links = silver.links(eligible, book_keys, authors)
        return links.join(existing_links, BRIDGE.schema.names, "left_anti")

    def get_new_facts() -> DataFrame:
        keys_with_facts = (
            prefilter_by_keys(read(FACTS), book_keys, "book_key")
            .select("book_key")
            .distinct()
        )
        keys_without_facts = book_keys.join(keys_with_facts, "book_key", "left_anti")
        return silver.facts(
            first_arrivals, keys_without_facts, read(DIM_LANGUAGE), read(DIM_YEAR)
        )

    builders = {
        DIM_LANGUAGE: lambda: get_new_members(
            DIM_LANGUAGE, silver.languages(eligible, labels)
        ),
        DIM_YEAR: lambda: get_new_members(
            DIM_YEAR, silver.build_year_dimension(eligible, labels)
        ),
        DIM_AUTHOR: lambda: get_new_members(DIM_AUTHOR, silver.authors(eligible)),
        DIM_BOOK: get_new_versions,
        BRIDGE: get_new_links,
        FACTS: get_new_facts,
    }

    def append_new_rows(table: Table) -> None:
        warehouse.append_once(
            table,
            load_id,
            lambda: _add_surrogate_keys(table, builders[table](), read(table)),
        )

    dimensions, dependents = _get_load_order(tables)
    run_concurrently(warehouse.spark, append_new_rows, dimensions)
    has_pending_dependents = any(
        load_id not in warehouse.loads(table) for table in dependents
    )
    book_keys = materialize(lookup_book_keys()) if has_pending_dependents else None
    run_concurrently(warehouse.spark, append_new_rows, dependents)


def _filter_first_arrivals(books: DataFrame, arrival: Column) -> DataFrame:
    """Keep each book's records from its earliest increment, plus any with a null ``arrival``."""
    min_arrivals = books.groupBy("book_id").agg(F.min(arrival).alias("_first"))
    is_late = coalesce(arrival > col("_first"), lit(False))
    return join_aggregates(books, min_arrivals, "book_id").filter(~is_late)


def denormalise_bridge(warehouse: Warehouse, bridge: DataFrame) -> DataFrame:
    """Join bridge rows to the author and book dimensions."""
    with_authors = join_dimension(bridge, warehouse.read(DIM_AUTHOR), "author_key")
    return join_salted(
        with_authors,
        warehouse.read(DIM_BOOK),
        "book_key",
        get_salt_counts(bridge, "book_key"),
    )


def denormalise_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Join facts to their dimensions to add the book id, title, language and year."""
    titles = warehouse.read(DIM_BOOK).select("book_key", "book_id", "title")
    with_titles = join_dimension(facts, titles, "book_key")
    return silver.with_language_and_year(
        with_titles, *map(warehouse.read, (DIM_LANGUAGE, DIM_YEAR))
    )


def flatten_star_schema(warehouse: Warehouse) -> DataFrame:
    """Denormalise the star schema to one row per fact and author, keeping facts with no author."""
    facts = warehouse.read(FACTS)
    book_authors = join_dimension(
        warehouse.read(BRIDGE), warehouse.read(DIM_AUTHOR), "author_key"
    )
    denormalised = denormalise_facts(warehouse, facts)
    return join_salted(
        denormalised,
        book_authors,
        "book_key",
        get_salt_counts(facts, "book_key"),
        "left",
    )
