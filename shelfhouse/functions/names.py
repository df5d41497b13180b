"""Split and normalise personal names."""

import pyarrow
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    lower,
    regexp_replace,
    split,
    transform,
    trim,
)


def split_names(names: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    trimmed = transform(split(names, ","), lambda name: trim(name))
    return array_distinct(array_remove(trimmed, ""))


def folded_name(name: Column) -> Column:
    """Normalise a name for matching: lowercase it and strip accents, punctuation and whitespace."""

    # Spark has no built-in Unicode normalisation.
    @arrow_udf("string")
    def normalise_nfd(texts: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.compute.utf8_normalize(texts, form="NFD")

    return regexp_replace(lower(normalise_nfd(name)), r"[^\p{L}\p{N}]+", "")
