"""Maintain the version history of each book (SCD Type 2) for point-in-time queries.

The table also retains no-op changes, because one can become a version when a late-arriving change
is inserted immediately before it.

A merge writes only the affected books. It appends their full updated histories under the next
``revision``, and readers select each book's latest revision. The table is compacted once merges
have doubled its size, which keeps write volume proportional to the amount of changed data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from shelfhouse.jobs.catalogue import VALUE_COLUMNS, precedence
from shelfhouse.model import BOOK_RECORD_SCHEMA, INT, TIME, columns
from shelfhouse.operators.joins import (
    join_dimension,
    join_aggregates,
    prefilter_by_keys,
    split_by_keys,
)
from shelfhouse.operators.ranking import first_per_group
from shelfhouse.plans import records
from shelfhouse.plans.history import with_versions
from shelfhouse.sources.scratch import materialize, release
from shelfhouse.sources.warehouse import FIRST_LOAD_ID, Table, Warehouse

_CHANGE_SCHEMA = columns(BOOK_RECORD_SCHEMA, delivery_no=INT, changed_at=TIME)
BOOK_HISTORY = Table(
    "silver",
    "book_history",
    columns(_CHANGE_SCHEMA, version_no=INT, valid_to=TIME, revision=INT),
)


def _deduplicate_changes(df: DataFrame) -> DataFrame:
    return first_per_group(
        records.filter_with_book_id(df), ["book_id", "changed_at"], precedence()
    )


def build_history(warehouse: Warehouse, books_df: DataFrame) -> None:
    """Create or overwrite the history from the initial load, whose records have no timestamp.

    Each book starts with one open-ended version, so no validity intervals need to be computed.
    """
    deduped_df = _deduplicate_changes(
        books_df.select(BOOK_RECORD_SCHEMA.names).to(_CHANGE_SCHEMA)
    )
    versions_df = deduped_df.withColumn("version_no", lit(1))
    warehouse.replace(BOOK_HISTORY, versions_df.to(BOOK_HISTORY.schema))


def merge_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Merge changes into the history by event time. Merges are idempotent and order-independent.

    Unaffected books are only rewritten during compaction.
    """
    warehouse.add_columns(BOOK_HISTORY, columns(revision=INT))
    incoming_df = changes_df.to(_CHANGE_SCHEMA)
    keys_df = incoming_df.select("book_id").distinct()
    keys_df = materialize(
        keys_df.join(_get_latest_revisions(warehouse), "book_id", "left")
    )
    existing_df = prefilter_by_keys(warehouse.read(BOOK_HISTORY), keys_df, "book_id")
    affected_df = join_dimension(existing_df, keys_df, "book_id").filter(
        _is_latest_revision()
    )
    deduped_df = materialize(
        _deduplicate_changes(affected_df.to(_CHANGE_SCHEMA).union(incoming_df))
    )

    revision = len(warehouse.loads(BOOK_HISTORY))
    revised_df = with_versions(deduped_df).withColumn("revision", lit(revision))
    warehouse.append_once(BOOK_HISTORY, f"revision_{revision}", revised_df)
    release(keys_df)
    release(deduped_df)
    if (
        _read_merged_rows(warehouse).count()
        > warehouse.read(BOOK_HISTORY, [FIRST_LOAD_ID]).count()
    ):
        warehouse.replace(
            BOOK_HISTORY, _read_active_rows(warehouse).to(BOOK_HISTORY.schema)
        )


def _read_merged_rows(warehouse: Warehouse) -> DataFrame:
    """Read the rows appended by merges. All other rows have a null ``revision``."""
    if load_ids := warehouse.loads(BOOK_HISTORY)[1:]:
        return warehouse.read(BOOK_HISTORY, load_ids)
    return warehouse.spark.range(0).to(BOOK_HISTORY.schema)


def _get_latest_revisions(warehouse: Warehouse) -> DataFrame:
    return (
        _read_merged_rows(warehouse)
        .groupBy("book_id")
        .agg(F.max("revision").alias("latest"))
    )


def _is_latest_revision() -> Column:
    return col("revision").eqNullSafe(col("latest"))


def _read_active_rows(warehouse: Warehouse) -> DataFrame:
    """Read the history without superseded rows. Only potentially revised books are shuffled."""
    history_df = warehouse.read(BOOK_HISTORY)
    if len(warehouse.loads(BOOK_HISTORY)) > 1:
        latest_df = _get_latest_revisions(warehouse)
        revised_df, unaffected_df = split_by_keys(history_df, latest_df, "book_id")
        revised_df = join_aggregates(revised_df, latest_df, "book_id", "left").filter(
            _is_latest_revision()
        )
        history_df = unaffected_df.unionByName(revised_df.drop("latest"))
    return history_df.drop("revision")


def read_book_versions(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Return all versions with their validity intervals, or only those valid at ``as_of`` (UTC)."""
    df = _read_active_rows(warehouse).filter(isnotnull("version_no"))
    if as_of is not None:
        as_of_ts = lit(as_of.isoformat()).cast(TIME)
        has_started = isnull("changed_at") | (col("changed_at") <= as_of_ts)
        df = df.filter(
            has_started & (isnull("valid_to") | (as_of_ts < col("valid_to")))
        )
    validity_cols = col("changed_at").alias("valid_from"), "valid_to"
    is_current = isnull("valid_to").alias("is_current")
    return df.select(
        "book_id", "version_no", *validity_cols, is_current, *VALUE_COLUMNS
    )
