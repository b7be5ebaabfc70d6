"""Exact arithmetic for published metrics.

Metrics are rounded from integer numerators and denominators. Rounding a floating-point quotient would
make ties nondeterministic, because the result depends on the order in which partial sums are merged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, rint, try_divide

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, avoiding floating-point precision loss."""
    return call_function("div", as_column(dividend), lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide a non-negative integer by a positive integer, rounding half up to one decimal place."""
    return integer_divide(20 * numerator + denominator, 2 * denominator) / 10


def rounded_ratio_half_even(numerator: Column, denominator: Column) -> Column:
    """Like `rounded_ratio`, but round half to even: 10.25 becomes 10.2."""
    adjusted_numerator = 20 * numerator + denominator
    is_tie_below_odd = adjusted_numerator % (4 * denominator) == 2 * denominator
    return (
        integer_divide(adjusted_numerator, 2 * denominator)
        - is_tie_below_odd.cast("long")
    ) / 10


def to_tenths(value: ColumnOrName) -> Column:
    """Convert a value rounded to one decimal place to an integer number of tenths."""
    return rint(as_column(value) * 10).cast("long")


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if the denominator is zero."""
    return try_divide(100 * as_column(numerator), denominator)
