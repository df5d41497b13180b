"""Strictly typed access to JSON that may be malformed or contain values of the wrong type.

Spark's variant type rejects duplicate keys unless the session allows them, and ``from_json`` does
not distinguish "5" from 5. Every JSON string is therefore prefixed with a marker before parsing.
A parsed value is either the marker followed by a decoded string, or JSON text for any other type.
For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

from shelfhouse.functions.columns import once

_MARKER = "_"
_END_SENTINEL = "end of document"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column) -> Column:
    """Parse ``text``, returning null unless the entire input is a single valid JSON value.

    Spark stops reading after the first value, so the text is wrapped in an array with a sentinel
    as the second element. Trailing content is detected because the sentinel is then not found.
    """
    marked_json = regexp_replace(text, _STRING_PATTERN, f'"{_MARKER}$1')
    wrapped_json = concat(lit("["), marked_json, lit(f',"{_END_SENTINEL}"]'))

    def unwrap_value(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1) == _END_SENTINEL)
        return when(is_valid, coalesce(get(elements, 0), lit("null")))

    return once(
        from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), unwrap_value
    )


def member(value: Column, key: str) -> Column:
    """Return the field ``key``, or null if it is null or missing or ``value`` is not an object."""
    fields = from_json(value, f"`{_MARKER}{key}` string")
    return when(value.startswith("{"), fields[_MARKER + key])


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return once(value, lambda x: when(x.startswith("["), from_json(x, "array<string>")))


def as_text(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other type."""
    return once(
        value, lambda x: when(x.startswith(_MARKER), substr(x, lit(len(_MARKER) + 1)))
    )


def as_integer(value: Column) -> Column:
    """Return a JSON integer clamped to 64 bits, or null for any other value, such as 5.0 or "5"."""
    bound = when(value.startswith("-"), -(2**63)).otherwise(2**63 - 1)
    return when(value.rlike(r"\A-?[0-9]+\z"), coalesce(value.try_cast("long"), bound))
