"""Money and rounding expressions with the producers' floating-point rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at or above 2^52 are already whole numbers.
WHOLE = float(2 ** 52)
# Exact accumulator for money: the double amount as a wide decimal.
EXACT = "decimal(38,10)"


def is_number(c: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return c.isNotNull() & ~F.isnan(c)


def exact_value(c: Column) -> Column:
    """The amount as an exact decimal; null for null or NaN (which are skipped)."""
    return F.when(is_number(c), c.cast(EXACT))


def exact_sum(c: Column) -> Column:
    """Sum of amounts without floating-point drift, returned as a double.

    Null and NaN amounts are skipped; the sum of nothing is null.
    """
    return F.sum(exact_value(c)).cast("double")


def above(c: Column, limit: float) -> Column:
    """Strictly greater than ``limit``; NaN is never above (Spark orders NaN last)."""
    return (c > F.lit(float(limit))) & ~F.isnan(c)


def ceil_whole(c: Column) -> Column:
    """Round up to a whole number as a double, like ``Math.ceil``.

    Null and NaN stay; -0.0 and values in (-1, 0) give 0.0.
    """
    return (F.when(c.isNull() | F.isnan(c), c)
            .when(F.abs(c) >= F.lit(WHOLE), c)
            .otherwise(F.ceil(c).cast("double")))


def round_cents(c: Column) -> Column:
    """``floor(x * 100 + 0.5) / 100`` with every step in IEEE double.

    This is the producer's rounding: 1.005 gives 1.0 (1.005 * 100 is just
    below 100.5), where decimal rounding would give 1.01.
    """
    scaled = c * F.lit(100.0) + F.lit(0.5)
    floored = F.when(F.abs(scaled) >= F.lit(WHOLE), scaled).otherwise(F.floor(scaled).cast("double"))
    return F.when(c.isNull() | F.isnan(c), c).otherwise(floored / F.lit(100.0))
