"""Queries that apply incremental deliveries on top of the initial load and report the results."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.jobs.catalogue import build_catalogue, latest_books, merge_deliveries
from shelfhouse.jobs.gold import check_expected_values, get_gold_overview, refresh_gold
from shelfhouse.jobs.history import (
    BOOK_HISTORY,
    read_book_versions,
    build_history,
    merge_changes,
)
from shelfhouse.jobs.loads import promote_load
from shelfhouse.jobs.silver import extend_silver
from shelfhouse.model import (
    AUTHOR_PERFORMANCE,
    DECADE_SUMMARY,
    PUBLICATION_TRENDS,
    RAW_BOOKS,
)
from shelfhouse.operators.audits import prepend_labels
from shelfhouse.parallel import run_concurrently
from shelfhouse.plans import gold, load_checks, records, silver
from shelfhouse.plans.ratings import Ratings
from shelfhouse.queries import common
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Warehouse


def _create_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create the initial warehouse, then apply all deliveries as one incremental load."""
    warehouse = common.create_full_warehouse(spark, data_dir)
    warehouse.append_once(
        RAW_BOOKS, common.INCREMENT, common.incoming_books(spark, data_dir)
    )
    promote_load(warehouse, common.INCREMENT)
    return warehouse


def _materialize_digest_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize initial and incoming digest records so text columns are scanned only once."""
    load_dfs = common.raw_books(spark, data_dir), common.incoming_books(spark, data_dir)
    return run_concurrently(
        spark, lambda df: materialize(records.to_digest_records(df)), load_dfs
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incremental load to a populated warehouse and return the Gold overview."""
    return get_gold_overview(_create_refreshed_warehouse(spark, data_dir))


def new_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze records at or above the ID threshold after the incremental load."""
    return records.filter_from_id(common.read_all_books(spark, data_dir))


def new_authors_in_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed Gold rows for the authors the incremental load should have added."""
    incoming_authors_df = silver.authors(
        records.filter_from_id(common.incoming_books(spark, data_dir))
    )
    new_authors_df = silver.unknown(
        incoming_authors_df, silver.authors(common.raw_books(spark, data_dir))
    )
    return load_checks.expected_authors(
        _create_refreshed_warehouse(spark, data_dir).read(AUTHOR_PERFORMANCE),
        new_authors_df,
    )


def new_years_in_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed Gold rows for the years expected from the incremental load."""
    return load_checks.expected_years(
        _create_refreshed_warehouse(spark, data_dir).read(PUBLICATION_TRENDS)
    )


def new_decade_in_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed Gold rows for the decade expected from the incremental load."""
    return load_checks.expected_decade(
        _create_refreshed_warehouse(spark, data_dir).read(DECADE_SUMMARY)
    )


def gold_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the incoming authors, years and decades in Gold before and after the refresh."""
    warehouse = common.create_full_warehouse(spark, data_dir)
    incoming_df = common.incoming_books(spark, data_dir)
    expected_df = materialize(load_checks.distinct_expected_values(incoming_df))
    warehouse.append_once(RAW_BOOKS, common.INCREMENT, incoming_df)
    extend_silver(
        warehouse, warehouse.read(RAW_BOOKS, [common.INCREMENT]), common.INCREMENT
    )
    stale_df = materialize(
        prepend_labels(check_expected_values(warehouse, expected_df), moment="stale")
    )
    refresh_gold(warehouse)
    return stale_df.unionByName(
        prepend_labels(
            check_expected_values(warehouse, expected_df), moment="refreshed"
        )
    )


def gold_author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after Gold metrics for authors changed by the incremental load."""
    initial_df, incoming_df = _materialize_digest_records(spark, data_dir)
    before_df = gold.author_performance(Ratings.from_records(initial_df))
    after_df = gold.author_performance(
        Ratings.from_records(initial_df, records.filter_from_id(incoming_df))
    )
    return load_checks.author_changes(before_df, after_df)


def increment_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows by outcome: loaded as facts, or the reason they were skipped."""
    initial_df = common.raw_books(spark, data_dir)
    incoming_df = common.incoming_books(spark, data_dir)
    return load_checks.row_outcomes(initial_df, incoming_df)


def increment_drift_from_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years where the insert-only warehouse differs from a full rebuild from Bronze."""
    initial_df, incoming_df = _materialize_digest_records(spark, data_dir)
    eligible_df = records.filter_from_id(incoming_df)
    initial_years_df = silver.build_year_dimension(initial_df)
    years_df = initial_years_df.unionByName(
        silver.unknown(
            silver.build_year_dimension(eligible_df, silver.SHORT_LABELS),
            initial_years_df,
        )
    )
    incremental_trends_df = gold.publication_trends(
        Ratings.from_records(initial_df, eligible_df)
    )
    incremental_trends_df = years_df.join(incremental_trends_df, "publication_year")
    rebuilt_trends_df = gold.publication_trends(
        Ratings.from_records(initial_df.union(incoming_df))
    )
    return load_checks.trend_drift(
        incremental_trends_df, silver.with_year_labels(rebuilt_trends_df)
    )


def upsert_latest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the catalogue and return the latest record for each book."""
    warehouse = Warehouse.temporary(spark)
    build_catalogue(warehouse, common.raw_books(spark, data_dir))
    merge_deliveries(warehouse, common.incoming_books(spark, data_dir))
    return latest_books(warehouse)


def book_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries in order and return all book versions with validity periods (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    build_history(warehouse, common.raw_books(spark, data_dir))
    for delivery_df in common.read_deliveries(spark, data_dir).values():
        merge_changes(warehouse, delivery_df)
        warehouse.reclaim(BOOK_HISTORY)
    return read_book_versions(warehouse)
