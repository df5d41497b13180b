"""Detect benchmark items in documents, even when their numbers, names and units were changed.

1. Items and documents are converted to templates, and every window of a document's template is
   hash-joined with the item windows.
2. Each item slot has a constraint (a "tie") on an earlier slot: it must equal the last slot with
   the same value or, for a new name, differ from the last name. Documents are checked against these
   constraints across windows. "Tom gives Ann 3, so Tom has" matches "Bo gives Li 8, so Bo has", but
   not "Bo gives Li 8, so Ed has".
3. Overlapping or nearly adjacent matching windows are merged into passages. A document is
   contaminated if a passage meets the length and slot consistency thresholds, and either has enough
   fixed words or is a verbatim copy. This avoids false positives on unrelated rows of numbers.

Only built-in functions are used. Items with the same window and constraints share one index row, so
a common phrase does not cause join fan-out. Only matches are shuffled, and they are partitioned by
document, so a widely quoted passage does not create a hot key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    sha1,
    size,
    struct,
    when,
)

from shelfhouse.functions.columns import get_unused_column_name
from shelfhouse.llm.frames import document_key, sanitise_text, join_results
from shelfhouse.llm.templates import (
    NAME,
    PRONOUN,
    fixed_word_mask,
    with_template,
    with_window_hashes,
)
from shelfhouse.operators.joins import join_dimension, prefilter_by_keys
from shelfhouse.sources.scratch import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Contamination thresholds and the broadcast size limit for the index."""

    window: int = 8
    """Window size in tokens. Shorter items are too short to be reliable and never match."""
    min_tokens: int = 13
    """Minimum matched tokens per passage, capped at the item's length."""
    max_gap: int = 3
    """Maximum consecutive unmatched tokens within a passage, to tolerate small edits."""
    min_consistency: float = 0.75
    """Minimum fraction of a passage's slots that must satisfy their constraints."""
    max_broadcast_windows: int = 1_000_000
    """Above this index size, use a Bloom filter and salted shuffle join. Results are identical."""
    min_fixed_words: int = 3
    """Minimum matched non-slot words per passage, unless it is a verbatim copy."""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``contaminated`` and details of the best-matching passage in each full text.

    The details are ``matched_tokens`` (0 if there is no passage), ``slot_consistency`` and the
    ``item_id`` of the passage's rarest window, with ties broken by lowest id. ``benchmark`` must
    have ``item_id`` and ``text`` columns. Null and empty texts on either side never match, and
    items are deduplicated. All documents are preserved, including those with duplicate or null ids.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), sanitise_text(text_column).alias("text"))
    annotated = join_results(
        docs, key, materialize(_find_best_passages(texts, benchmark, config))
    )
    return annotated.withColumns(
        {
            "contaminated": coalesce("contaminated", lit(False)),
            "matched_tokens": coalesce("matched_tokens", lit(0)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    key = document_key(id_column, text_column)
    flag_column = get_unused_column_name("leaks", docs)
    texts = docs.select(key.alias("key"), sanitise_text(text_column).alias("text"))
    contaminated = _find_best_passages(texts, benchmark, config).filter("contaminated")
    flagged = join_results(
        docs, key, materialize(contaminated.select("key", lit(True).alias(flag_column)))
    )
    return flagged.filter(isnull(flag_column)).drop(flag_column)


def _build_window_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build an index with one row per distinct ``window`` hash and ``ties`` array.

    ``ties`` encodes one constraint per token: the distance back to a slot that must be equal, the
    negated distance to one that must differ, or 0 if unconstrained. Items are also indexed in lower
    case, where no names are detected, to catch case-folded copies.
    """
    window_size = config.window
    case_variants = explode(
        array(sanitise_text("text"), lower(sanitise_text("text")))
    ).alias("text")
    items = benchmark.select("item_id", case_variants).groupBy("text")
    items = items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", sha1("text")
    )
    tokens = with_template(items).select(
        "item",
        "item_id",
        size("words").alias("item_tokens"),
        posexplode(arrays_zip("words", "template")).alias("place", "token"),
    )
    word = col("token.words")
    kind = col("token.template")
    pos = col("place")
    same_word_dist = pos - lag(pos).over(
        Window.partitionBy("item", kind, word).orderBy(pos)
    )
    same_kind_dist = pos - lag(pos).over(Window.partitionBy("item", kind).orderBy(pos))
    constraint = coalesce(
        when((kind >= 0) & (kind != PRONOUN), same_word_dist),
        when(kind == NAME, -same_kind_dist),
        lit(0),
    )
    constrained = tokens.repartition("item").withColumn("tie", constraint)

    lookahead = Window.partitionBy("item").orderBy(pos).rowsBetween(0, window_size - 1)
    columns = {"words": word, "template": kind, "ties": col("tie")}
    windows = constrained.withColumns(
        {name: collect_list(c).over(lookahead) for name, c in columns.items()}
    )
    full_windows = windows.filter(size("ties") == window_size)
    hashed = with_window_hashes(
        full_windows, lit(0), window_size, config.min_fixed_words
    )
    return hashed.groupBy("window", "ties").agg(
        F.min("item_id").alias("item_id"),
        count_distinct("item_id").alias("n_items"),
        F.min("item_tokens").alias("item_tokens"),
    )


def _find_matching_windows(
    texts: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the text windows found in the index, each with its ``start`` and ``words``."""
    start = col("start")
    last_start = size("template") - config.window
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    windows = with_template(texts).withColumn("start", starts)
    windows = with_window_hashes(
        windows, start, config.window, config.min_fixed_words
    ).select(
        "key",
        "start",
        "window",
        "is_literal",
        "slots",
        fixed_word_mask(start, config.window).alias("fixed"),
        F.slice("words", start + 1, config.window).alias("words"),
    )
    if index.count() <= config.max_broadcast_windows:
        matches = windows.join(broadcast(index), "window")
    else:
        matches = join_dimension(
            materialize(prefilter_by_keys(windows, index, "window")), index, "window"
        )
    return matches.drop("window").distinct()


def _with_constraint_violations(matches: DataFrame) -> DataFrame:
    """Select the item with the fewest constraint violations for each matched window.

    ``broken`` holds the violation count. A constraint is checked only if the slot it references is
    also in a matched window, so a partial copy is not penalised for the text it omits.
    """
    tokens = matches.select(
        "key", "start", "ties", posexplode("words").alias("step", "word")
    )
    pos = col("start") + col("step")
    constraint = get("ties", "step")
    ref_tokens = tokens.select(
        "key", pos.alias("far"), col("word").alias("far_word")
    ).distinct()
    constrained = tokens.filter(constraint != 0).withColumn(
        "far", pos - F.abs(constraint)
    )
    is_violated = (col("word") == col("far_word")) != (constraint > 0)
    violations = (
        constrained.join(ref_tokens, ["key", "far"])
        .filter(is_violated)
        .groupBy("key", "start", "ties")
    )

    # Count each violation once, even if a window matches both by template and literally.
    counts = violations.agg(size(collect_set("step")).alias("count"))
    candidates = matches.join(counts, ["key", "start", "ties"], "left")
    sort_key = struct(coalesce("count", lit(0)).alias("broken"), "n_items", "item_id")
    best = candidates.groupBy("key", "start", "slots", "fixed").agg(
        F.min(sort_key).alias("fit"),
        F.min("item_tokens").alias("item_tokens"),
        F.max("is_literal").alias("is_literal"),
    )
    return best.select(
        "key", "start", "slots", "fixed", "item_tokens", "is_literal", "fit.*"
    )


def _find_best_passages(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each matched text's longest contaminated passage, or its longest one if all are clean."""
    index = materialize(_build_window_index(benchmark, config))
    windows = _with_constraint_violations(
        materialize(_find_matching_windows(texts, index, config))
    )

    by_document = Window.partitionBy("key").orderBy("start")
    preceding_rows = by_document.rowsBetween(Window.unboundedPreceding, -1)
    start = col("start")
    is_literal = col("is_literal")
    with_steps = windows.withColumns(
        {
            "step": start - lag(start).over(by_document),
            "literal_step": start - F.max(when(is_literal, start)).over(preceding_rows),
        }
    )
    is_new_passage = col("step") > config.window + config.max_gap
    with_passage_ids = with_steps.withColumn(
        "passage", count_if(is_new_passage).over(by_document)
    )
    new_tokens = least("step", lit(config.window))
    new_literal = when(is_literal, least("literal_step", lit(config.window))).otherwise(
        0
    )
    new_fixed = size(array_remove(F.slice("fixed", -new_tokens, new_tokens), False))
    passages = with_passage_ids.groupBy("key", "passage").agg(
        F.sum(new_tokens).alias("matched_tokens"),
        F.sum(new_literal).alias("literal_tokens"),
        F.sum(new_fixed).alias("fixed_words"),
        (1 - F.sum("broken") / greatest(F.sum("slots"), lit(1))).alias(
            "slot_consistency"
        ),
        F.min(struct("n_items", "item_id"))["item_id"].alias("item_id"),
        least(F.min("item_tokens"), lit(config.min_tokens)).alias("needed"),
    )
    has_min_tokens = col("matched_tokens") >= col("needed")
    is_consistent = col("slot_consistency") >= config.min_consistency
    has_min_fixed_words = col("fixed_words") >= config.min_fixed_words
    is_verbatim = col("literal_tokens") >= col("needed")
    is_contaminated = (
        has_min_tokens & is_consistent & (has_min_fixed_words | is_verbatim)
    )
    result = struct(
        is_contaminated.alias("contaminated"),
        "item_id",
        "matched_tokens",
        "slot_consistency",
    )
    sort_key = struct(is_contaminated, "matched_tokens", -col("passage"))
    best_passages = passages.groupBy("key").agg(
        max_by(result, sort_key).alias("passage")
    )
    return best_passages.select("key", "passage.*")
