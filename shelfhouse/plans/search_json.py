"""Parse JSON search requests, build JSON responses and parse the response log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    forall,
    lit,
    map_filter,
    map_from_arrays,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    when,
)

from shelfhouse.functions.json_values import (
    as_array,
    as_integer,
    as_text,
    member,
    parse_json_strict,
)
from shelfhouse.operators.joins import join_aggregates
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans.search import SEARCHED_COLUMNS, SearchIndex, query_terms


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into ``query_id``, ``query``, ``columns``, ``limit`` and ``is_valid``.

    A valid request is a JSON object with a string query, an integer limit of at least 1, and one
    or more columns, all in ``SEARCHED_COLUMNS``. Other keys are ignored. Invalid requests are
    flagged and never raise an error.
    """
    body = col("body")
    parsed = requests.withColumn("body", parse_json_strict(col("request_json"))).select(
        col("request_id").alias("query_id"),
        as_text(member(body, "query")).alias("query"),
        transform(as_array(member(body, "columns")), as_text).alias("columns"),
        as_integer(member(body, "limit")).alias("limit"),
    )
    is_valid = (
        col("query").isNotNull()
        & (col("limit") >= 1)
        & (size("columns") >= 1)
        & forall("columns", lambda name: name.isin(*SEARCHED_COLUMNS))
    )
    return parsed.withColumn("is_valid", coalesce(is_valid, lit(False)))


def build_responses(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Build one response per parsed request, with hit ids and the requested columns as JSON."""
    valid = requests.filter("is_valid")
    scores = index.scores(query_terms(valid))
    hits = join_aggregates(
        index.best(scores, valid), valid.select("query_id", "columns"), "query_id"
    )

    all_fields = map_from_arrays(lit(list(SEARCHED_COLUMNS)), array(*SEARCHED_COLUMNS))
    requested_fields = map_filter(
        all_fields, lambda name, _: array_contains("columns", name)
    )
    sorted_hits = array_sort(
        collect_list(struct(RANK, "book_id", requested_fields.alias("shown"))),
        lambda left, right: left[RANK] - right[RANK],
    )
    hits_by_query = hits.groupBy("query_id").agg(sorted_hits.alias("hits"))

    results = coalesce("hits", array())
    response = {
        "hit_count": size(results).cast("long"),
        "book_ids": array_join(results["book_id"].cast("array<string>"), ","),
        "search_results": to_json(struct(results["shown"].alias("results"))),
    }
    return requests.join(hits_by_query, "query_id", "left").select(
        col("query_id").alias("request_id"),
        "is_valid",
        *(when(col("is_valid"), value).alias(name) for name, value in response.items()),
    )


def parse_responses(log: DataFrame) -> DataFrame:
    """Replace ``response_json`` with ``status`` and ``results``, an array of JSON values.

    The status is 'hit', 'empty', 'malformed' (invalid or incomplete JSON) or 'error' (valid JSON
    without a results array).
    """
    parsed = log.withColumn("body", parse_json_strict(col("response_json")))
    with_results = parsed.withColumn(
        "results", as_array(member(col("body"), "results"))
    )
    status = (
        when(col("body").isNull(), "malformed")
        .when(col("results").isNull(), "error")
        .when(size("results") == 0, "empty")
        .otherwise("hit")
    )
    return with_results.withColumn("status", status).drop("body", "response_json")


def explode_results(log: DataFrame) -> DataFrame:
    """Explode each response into one row per book, or a single rank-0 row if it has no books.

    Responses are deduplicated first because the log contains duplicates.
    """
    responses = log.select("response_id", "request_id", "response_json").distinct()
    exploded = parse_responses(responses).select(
        "response_id",
        "request_id",
        "status",
        posexplode_outer("results").alias("place", "book"),
    )
    return exploded.select(
        "response_id",
        coalesce(col("place") + 1, lit(0)).alias(RANK),
        "request_id",
        "status",
        *(as_text(member(col("book"), name)).alias(name) for name in SEARCHED_COLUMNS),
    )
