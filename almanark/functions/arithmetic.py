"""Column arithmetic. Divisions return null instead of failing or overflowing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) < math.inf, number)


def safe_divide(dividend: Column, divisor: Column | float) -> Column:
    """Return the quotient, or null if the divisor is zero or the division overflows."""
    return finite_or_null(try_divide(dividend, lit(divisor)))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if ``previous`` is null or zero or the result overflows."""
    return finite_or_null(try_divide(current - previous, previous) * 100)


def clip(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the number to ``[low, high]``, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def weighted_sum(
    terms: Sequence[Column], weights: Sequence[float], start: float = 0.0
) -> Column:
    """Return ``start`` plus the weighted sum of the terms."""
    return sum(
        (term * weight for term, weight in zip(terms, weights, strict=True)), lit(start)
    )


def varies(values: Column | str) -> Column:
    """Return an aggregate expression that is true if the values are not all equal.

    Variance is unreliable here: merging partitions adds floating-point error, so it can be nonzero for a constant.
    """
    return F.min(values) < F.max(values)
