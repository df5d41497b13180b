"""Monitoring streams for incoming deliveries and the search log. Late rows are never dropped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shelfhouse.model import DATE, DOUBLE, INT, LONG, TEXT, columns
from shelfhouse.operators.joins import prefilter_by_keys
from shelfhouse.plans import records, silver
from shelfhouse.plans.ratings import avg_rating, rating_totals, sum_columns
from shelfhouse.plans.search_json import parse_responses
from shelfhouse.sources.warehouse import Table, Warehouse
from shelfhouse.streaming.feeds import start_batch_loader

NEW_AUTHORS = Table(
    "silver", "new_authors", columns(author_name=TEXT, first_delivery_no=INT)
)

_DATE_LANGUAGE_KEY = columns(change_date=DATE, language_code=TEXT)
BATCH_CHANGES = Table(
    "silver",
    "batch_changes",
    columns(_DATE_LANGUAGE_KEY, row_count=LONG, rating_count=LONG, rating_sum=DOUBLE),
)
DAILY_CHANGES = Table(
    "gold",
    "daily_changes",
    columns(_DATE_LANGUAGE_KEY, row_count=LONG, avg_rating=DOUBLE),
)

_DATE_REQUEST_KEY = columns(answer_date=DATE, request_id=LONG)
SEARCH_RESPONSES = Table(
    "silver",
    "search_responses",
    columns(_DATE_REQUEST_KEY, response_id=LONG, status=TEXT, books=INT),
)
SEARCH_OUTCOMES = Table(
    "gold",
    "search_outcomes",
    columns(
        _DATE_REQUEST_KEY,
        responses=LONG,
        empty_responses=LONG,
        failed_responses=LONG,
        books_returned=LONG,
    ),
)


def start_new_author_detection(
    warehouse: Warehouse,
    deliveries: DataFrame,
    known_authors: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each ``author_name`` not in ``known_authors`` once, with its first delivery number.

    Deduplicates against the target table, so there is no state store to grow with the names.
    """
    warehouse.create(NEW_AUTHORS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        names = batch_df.groupBy("author_name").agg(
            F.min("delivery_no").alias("first_delivery_no")
        )
        for existing_df in (known_authors, warehouse.read(NEW_AUTHORS)):
            names = silver.unknown(
                names, prefilter_by_keys(existing_df, batch_df, "author_name")
            )
        warehouse.append_once(NEW_AUTHORS, load_id, names)

    stream = records.explode_authors(records.filter_from_id(deliveries), "delivery_no")
    return start_batch_loader(stream, warehouse, NEW_AUTHORS.name, process_batch, every)


def start_daily_changes(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the changed record count and average rating per date and language.

    There is no watermark, so a record updates its date however late it arrives. Each micro-batch
    appends partial aggregates per date and language, then re-aggregates the affected dates.
    Without a state store, the partition count is not locked in when the stream first starts.
    """
    warehouse.create(BATCH_CHANGES)
    warehouse.create(DAILY_CHANGES)
    keys = _DATE_LANGUAGE_KEY.names

    def merge_partials(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(keys).agg(
            *sum_columns("row_count", "rating_count", "rating_sum")
        )
        return totals_df.select(*keys, "row_count", avg_rating())

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        partials_df = batch_df.groupBy(keys).agg(
            count("*").alias("row_count"), *rating_totals()
        )
        warehouse.append_once(BATCH_CHANGES, load_id, partials_df)
        date_filter = _build_date_filter(
            warehouse.read(BATCH_CHANGES, [load_id]), "change_date"
        )
        _refresh_aggregates(
            warehouse, DAILY_CHANGES, date_filter, BATCH_CHANGES, merge_partials
        )

    stream = deliveries.withColumn("change_date", col("changed_at").cast("date"))
    stream = stream.dropna(subset="change_date")
    return start_batch_loader(
        stream, warehouse, BATCH_CHANGES.name, process_batch, every
    )


def start_search_outcomes(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain response counts (total, empty, failed) and books returned per date and saved search.

    Responses are deduplicated however far apart the duplicates arrive. Tracking every id in a
    state store would cause unbounded state growth, so responses are stored in a table instead.
    Duplicates share a date, so each micro-batch reads and re-aggregates only the affected dates.
    """
    warehouse.create(SEARCH_RESPONSES)
    warehouse.create(SEARCH_OUTCOMES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        date_filter = _build_date_filter(batch_df, "answer_date")
        book_count = coalesce(array_size("results"), lit(0))
        responses = parse_responses(batch_df).withColumn("books", book_count)
        existing_df = warehouse.read(SEARCH_RESPONSES).filter(date_filter)
        new_df = (
            responses.select(existing_df.columns)
            .distinct()
            .join(existing_df, "response_id", "left_anti")
        )
        warehouse.append_once(SEARCH_RESPONSES, load_id, new_df)
        _refresh_aggregates(
            warehouse,
            SEARCH_OUTCOMES,
            date_filter,
            SEARCH_RESPONSES,
            _aggregate_outcomes,
        )

    stream = log.withColumn("answer_date", col("answered_at").cast("date"))
    return start_batch_loader(
        stream, warehouse, SEARCH_OUTCOMES.name, process_batch, every
    )


def _build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate for the dates in ``df``. Their low cardinality makes collecting safe."""
    return col(date_col).isin(
        [row[date_col] for row in df.select(date_col).distinct().collect()]
    )


def _refresh_aggregates(
    warehouse: Warehouse,
    target: Table,
    predicate: Column,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the ``target`` rows matching ``predicate`` from the matching ``source`` rows."""
    refreshed_df = aggregate(warehouse.read(source).filter(predicate))
    warehouse.replace(
        target, warehouse.read(target).filter(~predicate).unionByName(refreshed_df)
    )


def _aggregate_outcomes(responses: DataFrame) -> DataFrame:
    status = col("status")
    return responses.groupBy(_DATE_REQUEST_KEY.names).agg(
        count("*").alias("responses"),
        count_if(status == "empty").alias("empty_responses"),
        count_if(status.isin("malformed", "error")).alias("failed_responses"),
        F.sum("books").alias("books_returned"),
    )
