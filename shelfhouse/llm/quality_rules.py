"""Filter out low-quality documents using two fixed rules and boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents. Monotonic constraints encode prior
knowledge, such as that more repetition never improves a text, so the model cannot learn the
opposite from noisy labels. Scoring takes a single pass over the texts, without a shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfhouse.functions.columns import get_unused_column_name
from shelfhouse.llm.boosted_trees import BoostingParams, Forest, fit_forest
from shelfhouse.llm.frames import (
    sample_labelled_documents,
    sanitise_text,
    with_computed_columns,
)
from shelfhouse.llm.text_statistics import STATISTICS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
MAX_TRAINING_ROWS = 20_000

# Each feature is (numerator, denominator, monotonic constraint). The constraint is
# 1 if quality is non-decreasing in the feature, -1 if non-increasing, and 0 if unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "word_chars", -1),
    ("n_digits", "word_chars", 0),
    ("n_exclamations", "n_words", -1),
    ("n_punctuation", "n_words", 0),
    ("n_upper_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("n_stutters", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("top_word_count", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_ended_lines", "n_lines", 1),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per text from its statistics."""
    return np.column_stack(
        [
            counts[num] / (np.maximum(counts[denom], 1) if denom else 1)
            for num, denom, _ in FEATURES
        ]
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Forest:
    """Fit trees to ``labels.quality`` (1 is good) on at most ``max_rows`` labelled documents.

    Statistics are collected to the driver, never the texts. Null labels are ignored. With no
    labels, every text gets probability 0.5, so only the fixed rules reject documents.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, id_column, text_column)
    sample_stats = with_computed_columns(
        sample, col("text"), text_statistics, _STATISTICS_SCHEMA
    ).drop("text")
    table = sample_stats.toArrow().sort_by("id")
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(features, table["label"].to_numpy(), constraints, boosting_params)


def _predict_quality(
    texts: pa.Array, forest: Forest, min_probability: float
) -> dict[str, np.ndarray]:
    counts = text_statistics(texts)
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    fails_rules = (counts["n_words"] < MIN_WORDS) | is_repetitive
    probability = forest.probabilities(build_feature_matrix(counts))
    is_accepted = ~fails_rules & (probability >= min_probability)
    return counts | {
        "base_failed": fails_rules,
        "probability": probability,
        "kept": is_accepted,
    }


def assess_quality(
    docs: DataFrame,
    forest: Forest,
    min_probability: float = MIN_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``STATISTICS`` and quality prediction columns, computed on the full text.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty texts)
    or more than ``MAX_REPEAT_PERCENT`` repeated words. For the rest, ``kept`` is true if the model
    ``probability`` is at least ``min_probability``. All rows are returned, including duplicates.
    """
    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, probability double, kept boolean"
    )
    return with_computed_columns(
        docs,
        sanitise_text(text_column),
        lambda texts: _predict_quality(texts, forest, min_probability),
        schema,
    )


def drop_low_quality_documents(
    docs: DataFrame,
    forest: Forest,
    min_probability: float = MIN_PROBABILITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, with their columns unchanged."""
    flag_column = get_unused_column_name("kept", docs)

    def compute_quality_flag(texts: pa.Array) -> dict:
        return {flag_column: _predict_quality(texts, forest, min_probability)["kept"]}

    flagged = with_computed_columns(
        docs, sanitise_text(text_column), compute_quality_flag, f"{flag_column} boolean"
    )
    return flagged.filter(col(flag_column)).drop(flag_column)
