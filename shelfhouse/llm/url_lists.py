"""Evaluate crawl captures against the blocklists and allowlists in effect at their fetch time.

A list is a changelog of timestamped entries, with these columns:

- ``pattern``: a domain, which also matches its subdomains, and an optional path prefix, which
  matches on segment boundaries: ``example.com`` or ``example.com/forum``.
- ``category``: the list that the entry belongs to. History is tracked per pattern and category.
- ``action``: ``block``, ``allow`` or ``remove``.
- ``effective_at`` and ``expires_at``, which may be null.

An entry is valid until it is superseded or expires. The as-of join assigns each validity interval
to one or two time bins, whose size is the smallest power of 16 that covers the interval's length.
Intervals in one history do not overlap, so a bin holds at most 17 of them, and a capture joins only
to its own bins regardless of history length. Only built-in functions are used, and each join is
broadcast if small enough, or otherwise salted for hot hosts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    trim,
    try_url_decode,
    unix_micros,
    when,
)

from shelfhouse.functions.columns import named
from shelfhouse.llm.frames import sanitise_text, join_results
from shelfhouse.operators.joins import join_dimension
from shelfhouse.sources.scratch import materialize

# Actions in ascending order of tie-break priority.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_MAX_TIME_MICROS = 1 << 58


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return intervals of ``pattern``, ``category``, ``action``, ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and null for an open-ended interval. For entries with the same
    timestamp, ``block`` overrides ``allow``, which overrides ``remove``; remaining ties go to the
    later expiry. An entry without an effective date has no lower bound. Entries without a host or
    a known action are ignored.
    """
    labels, segments = _split_url(sanitise_text("pattern"))
    priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    valid_entries = entries.filter((size(labels) > 0) & (priority > 0)).select(
        _build_pattern(labels, segments).alias("pattern"),
        "category",
        _to_micros(col("effective_at"), -_MAX_TIME_MICROS).alias("start"),
        struct(
            priority.alias("strength"),
            _to_micros(col("expires_at"), _MAX_TIME_MICROS).alias("expiry"),
        ).alias("entry"),
    )
    changes = valid_entries.groupBy("pattern", "category", "start").agg(
        F.max("entry").alias("entry")
    )
    intervals = _with_next_start(changes).select(
        "pattern",
        "category",
        element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
            "action"
        ),
        "start",
        least("next_start", "entry.expiry").alias("end"),
    )
    return intervals.filter(
        (col("action") != "remove") & (col("start") < col("end"))
    ).select(
        "pattern",
        "category",
        "action",
        timestamp_micros(nullif("start", lit(-_MAX_TIME_MICROS))).alias("valid_from"),
        timestamp_micros(nullif("end", lit(_MAX_TIME_MICROS))).alias("valid_to"),
    )


def evaluate_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add or replace ``blocked`` and the columns that describe the matching list entry.

    ``listed_pattern``, ``listed_category`` and ``listed_since`` are null if no active entry
    matches. Matches are ranked by longest domain, longest path, ``block`` first, then category.
    Scheme, user info, port, query, fragment and host case are ignored. A capture without a host or
    a timestamp is not blocked. All input rows are preserved, including duplicates.
    """
    intervals = materialize(build_validity_intervals(entries))
    key = struct(
        sanitise_text(url_column).alias("url"),
        _to_micros(named(time_column)).alias("time"),
    )
    candidates = _expand_candidate_patterns(
        captures.select(key.alias("key")), intervals
    )
    matches = _as_of_join(candidates, intervals)

    is_block = col("action") == "block"
    precedence = struct(
        -_n_labels(), -_n_segments(), ~is_block, isnull("category"), "category"
    )
    verdict = struct(
        is_block.alias("blocked"),
        col("pattern").alias("listed_pattern"),
        col("category").alias("listed_category"),
        col("valid_from").alias("listed_since"),
    )
    verdicts = matches.groupBy("key").agg(min_by(verdict, precedence).alias("verdict"))
    evaluated = join_results(
        captures, key, materialize(verdicts.select("key", "verdict.*"))
    )
    return evaluated.withColumn("blocked", coalesce("blocked", lit(False)))


def _to_micros(time: Column, default: int | None = None) -> Column:
    return coalesce(unix_micros(time.try_cast("timestamp")), lit(default))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments. An IP address is a single label."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = trim(regexp_extract(url, _URL_PATTERN, 2))
    domain_labels = array_remove(array_remove(split(host, r"\."), ""), "*")
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(domain_labels)
    return labels, array_remove(split(decoded_path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _n_labels() -> Column:
    return size(split(substring_index("pattern", "/", 1), r"\."))


def _n_segments() -> Column:
    return size(split("pattern", "/")) - 1


def _with_next_start(changes: DataFrame) -> DataFrame:
    """Add ``next_start``, the start of the next change for the same pattern and category.

    Changes are windowed by hour first. Only the first and last change of each hour enter the
    full-history window, so a frequently changing pattern is not sorted in a single task.
    """
    history_window = Window.partitionBy("pattern", "category").orderBy("start")
    hour = floor(col("start") / 3_600_000_000)
    hour_window = Window.partitionBy("pattern", "category", hour).orderBy("start")
    ordered = changes.withColumns(
        {
            "previous": lag("start").over(hour_window),
            "next_start": lead("start").over(hour_window),
        }
    )
    is_last = isnull("next_start")
    boundaries = ordered.filter(isnull("previous") | is_last)
    boundaries = boundaries.withColumn(
        "later", lead("start").over(history_window)
    ).filter(is_last)
    boundaries = boundaries.withColumn("next_start", col("later")).drop("later")
    return ordered.filter(~is_last).unionByName(boundaries).drop("previous")


def _expand_candidate_patterns(keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into one row per candidate ``pattern``, up to the lists' max depth."""
    depths = intervals.agg(F.max(_n_labels()), F.max(_n_segments())).first()
    max_labels, max_segments = (lit(depth or 0) for depth in depths)
    url_parts = dict(zip(("labels", "segments"), _split_url(col("key.url"))))
    n_labels = least(size("labels"), max_labels)
    n_segments = least(size("segments"), max_segments)
    label, segment = col("label"), col("segment")
    pattern = _build_pattern(
        F.slice("labels", -label, label), F.slice("segments", 1, segment)
    )
    return (
        keys.filter(isnotnull("key.time"))
        .withColumns(url_parts)
        .withColumn("label", explode(when(n_labels > 0, sequence(lit(1), n_labels))))
        .withColumn("segment", explode(sequence(lit(0), n_segments)))
        .select("key", pattern.alias("pattern"))
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the intervals of its pattern that contain its timestamp."""

    def build_bin_key(time: Column) -> Column:
        bin_index = call_function("shiftright", time, col("scale"))
        return struct("pattern", "scale", bin_index.alias("number"))

    time = col("key.time")
    start = _to_micros(col("valid_from"), -_MAX_TIME_MICROS)
    end = _to_micros(col("valid_to"), _MAX_TIME_MICROS)
    with_scale = intervals.withColumn("scale", 4 * length(F.hex(end - start)))
    scales = materialize(with_scale.select("pattern", "scale").distinct())
    bin_keys = array_distinct(array(build_bin_key(start), build_bin_key(end - 1)))
    binned_intervals = materialize(with_scale.withColumn("cell", explode(bin_keys)))

    binned_candidates = join_dimension(candidates, scales, "pattern").select(
        "key", build_bin_key(time).alias("cell")
    )
    return join_dimension(
        materialize(binned_candidates), binned_intervals, "cell"
    ).filter((start <= time) & (time < end))
