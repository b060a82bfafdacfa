"""Exact arithmetic for reported metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Spark's ``div`` truncates toward zero instead."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer or decimal by a count, rounding half up to four decimal places. Return 0.0 if the count is 0.

    Rounding uses integer arithmetic, so the result never depends on floating-point error or row order.
    """
    count = as_column(count)
    scaled_numerator = F.call_function("div", F.abs(numerator), F.expr("0.00005BD"))
    scaled_magnitude = F.call_function("div", scaled_numerator + count, count * 2)
    scaled_ratio = F.when(as_column(numerator) < 0, -scaled_magnitude).otherwise(
        scaled_magnitude
    )
    return F.when(count > 0, scaled_ratio / 10_000).otherwise(0.0)
