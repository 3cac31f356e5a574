"""Ratios with exact half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions import ColumnOrName, as_column


def divide_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide non-negative integers and round half-up to an integer. Division by zero returns null.

    Rounding is based on the remainder, because floating-point error can push the quotient across
    the .5 boundary.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    remainder = F.try_mod(numerator, denominator)
    rounds_up = (remainder * 2 >= denominator).cast("int")
    return F.rint(F.try_divide(numerator - remainder, denominator)) + rounds_up


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the ratio of two counts, rounded to ``places`` decimal places."""
    return divide_half_up(as_column(numerator) * 10**places, denominator) / 10**places


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to two decimal places."""
    return divide_half_up(as_column(count) * 10_000, total) / 100
