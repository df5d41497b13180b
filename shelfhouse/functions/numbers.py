"""Aggregation and rounding helpers that limit floating-point error in decimal data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, rint, stddev_pop, try_divide, when

FIXED_POINT_SCALE = 10_000
_FLOAT_ERROR_DECIMALS = 10


def round_half_away_from_zero(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places with ties away from zero, e.g. 4.015 to 4.02.

    Floating-point error can leave a value just short of a tie, so that error is rounded off first.
    """
    return F.round(F.round(value, _FLOAT_ERROR_DECIMALS), decimals)


def to_fixed_point(value: Column) -> Column:
    """Scale ``value`` by 10,000, giving an integral result if it has at most four decimals.

    Doubles add integers below 2**53 exactly, so sums of these values do not depend on
    partitioning. Unlike a decimal type, doubles neither overflow nor truncate extra precision.
    """
    scaled = value * FIXED_POINT_SCALE
    rounded = rint(scaled)
    return when(rounded / FIXED_POINT_SCALE == value, rounded).otherwise(scaled)


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the mean of the non-null values using an exact fixed-point sum."""
    return avg(to_fixed_point(value)) / FIXED_POINT_SCALE


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
