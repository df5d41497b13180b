"""Round publication years and derive their decade and century labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, rint, when

# (exclusive end year, label) pairs. Later years fall in the 21st century.
ALL_CENTURIES = (
    (0, "BC"),
    (1000, "1st Millennium"),
    *((century * 100, f"{century}th") for century in range(11, 21)),
)
MODERN_CENTURIES = ALL_CENTURIES[-1:]
_CURRENT_CENTURY = "21st"


def whole_year(year: Column) -> Column:
    """Round a year half away from zero and cast it to long, returning null on overflow."""
    rounded = when(year == rint(year), year).otherwise(F.round(year))
    return when(year < 2.0**63, rounded.try_cast("long"))


def decade_label(year: Column) -> Column:
    """Return the decade label of an integer year, e.g. '1990s' for 1999 and '-730s' for -725."""
    decade_start = year.cast("decimal(20)") - pmod(year, lit(10))
    return concat(decade_start.cast("string"), lit("s"))


def century_label(
    year: Column, centuries: Sequence[tuple[int, str]] = ALL_CENTURIES
) -> Column:
    """Return the first label in ``centuries`` whose end year exceeds the integer ``year``."""
    label = when(year.isNull(), None)
    for end_year, name in centuries:
        label = label.when(year < end_year, name)
    return label.otherwise(_CURRENT_CENTURY)
