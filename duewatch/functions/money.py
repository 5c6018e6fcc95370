"""Exact monetary sums and rounding for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate the amounts matching `condition` into an exact sum, or 0 if there are none."""
    filtered_amount = (
        _column(amount) if condition is None else F.when(condition, _column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two numbers as doubles, returning null if `denominator` is 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def round2(value: Column | str) -> Column:
    """Round the exact binary value of a double to two places, ties to even, never to -0.0.

    Spark's `round` and `bround` use the shortest decimal representation instead, which rounds
    0.305 up or 1.205 down and can move a customer across a threshold.
    """
    formatted = F.call_function(
        "format_number", _column(value).cast("double"), F.lit("0.00")
    )
    return formatted.cast("double") + 0.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
