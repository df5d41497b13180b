"""Helpers for referencing columns safely and avoiding repeated evaluation of expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform


def named(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def get_unused_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_comparable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark can hash and sort, excluding maps and variants."""
    return [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
