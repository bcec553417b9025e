"""Sums and ratios that behave the same with ANSI mode enabled or disabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT_TYPE = "decimal(18,2)"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return a sum aggregate that yields 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, count: Column | str, scale: int) -> Column:
    """Return ``numerator / count`` as a decimal, rounded half away from zero.

    Uses decimal division because floating-point error can round ties such as 201 / 200 incorrectly.
    """
    quotient = try_divide(
        _column(numerator).cast("decimal(24,4)"), _column(count).cast("decimal(20,0)")
    )
    return F.round(quotient, scale).cast(f"decimal(18,{scale})")
