"""Version history (SCD Type 2) of each book's record, built from the full change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from shelfhouse.functions.digests import text_digest
from shelfhouse.model import BOOK_RECORD_SCHEMA, DOUBLE


def with_versions(changes: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to changes that are unique by ``book_id`` and ``changed_at``.

    Null timestamps sort first. A row with the same values as the previous one is not a new version
    and gets nulls. Rows are sorted within hourly buckets, and only the hourly summaries are sorted
    per book, so a frequently updated book is not sorted by a single task.
    """
    changed_at = col("changed_at")
    bucket_keys = ["book_id", "hour"]
    # Adding zero normalizes -0.0 to 0.0.
    values = [
        (
            (col(field.name) + 0.0).cast("string")
            if field.dataType == DOUBLE
            else col(field.name)
        )
        for field in BOOK_RECORD_SCHEMA.fields[2:]
    ]
    hour = struct(
        changed_at.cast("date").alias("day"), F.hour(changed_at).alias("hour")
    )
    df = changes.withColumns({"state": text_digest(*values), "hour": hour})
    hour_window = Window.partitionBy(bucket_keys).orderBy(changed_at)
    df = df.withColumn("differs", col("state") != lag("state").over(hour_window))

    df = df.join(_compute_hourly_context(df), bucket_keys)
    is_new_version = coalesce("differs", "opens_with_change")
    next_in_hour = F.min(when(is_new_version, changed_at)).over(
        _following_rows_window(bucket_keys, "changed_at")
    )
    version_no = (
        col("earlier_versions") + count_if(is_new_version).over(hour_window)
    ).cast("int")
    version_exprs = {
        "version_no": version_no,
        "valid_to": coalesce(next_in_hour, "next_change"),
    }
    version_columns = (
        when(is_new_version, value).alias(name) for name, value in version_exprs.items()
    )
    return df.select(*changes.columns, *version_columns)


def _following_rows_window(partition_by: list[str], order_by: str):
    """Return a window over all following rows, reversed so that Spark aggregates it in one pass."""
    reverse_window = Window.partitionBy(partition_by).orderBy(desc_nulls_last(order_by))
    return reverse_window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_hourly_context(df: DataFrame) -> DataFrame:
    """Compute the first-row change flag, prior version count and next change per book and hour."""
    sort_key = struct("changed_at")
    hourly_summaries = df.groupBy("book_id", "hour").agg(
        min_by("state", sort_key).alias("first_state"),
        max_by("state", sort_key).alias("last_state"),
        F.min("changed_at").alias("first_time"),
        F.min(when(col("differs"), col("changed_at"))).alias("first_inner_change"),
        count_if(col("differs")).alias("inner_changes"),
    )
    book_window = Window.partitionBy("book_id").orderBy("hour")
    opens_with_change = col("opens_with_change")
    state_changed = ~col("first_state").eqNullSafe(lag("last_state").over(book_window))
    version_count = col("inner_changes") + opens_with_change.cast("int")
    first_change = when(opens_with_change, col("first_time")).otherwise(
        col("first_inner_change")
    )
    return hourly_summaries.withColumn("opens_with_change", state_changed).select(
        "book_id",
        "hour",
        opens_with_change,
        (F.sum(version_count).over(book_window) - version_count).alias(
            "earlier_versions"
        ),
        F.min(first_change)
        .over(_following_rows_window(["book_id"], "hour"))
        .alias("next_change"),
    )
