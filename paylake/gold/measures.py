"""Additive measures shared by all reports.

A report first aggregates payments by its grouping keys, optionally joins the result to a dimension
and rolls it up, and only then derives rates and amounts. Pre-aggregating before a join reduces a
skewed customer or merchant key to one row. Spark prunes the measures that a report does not use.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions import ColumnOrName
from paylake.functions.money import to_cents
from paylake.functions.ratios import ratio
from paylake.functions.times import SECONDS_PER_DAY


@cache
def is_approved() -> Column:
    """Return whether a clean payment was approved. Any other status, including fraud, is failed."""
    return F.col("transaction_status") == domain.APPROVED


def filter_dated_payments(payments: DataFrame) -> DataFrame:
    """Return the payments with a non-null transaction date."""
    return payments.where(F.isnotnull("transaction_date"))


def build_measure_columns(cents: Column) -> dict[str, Column]:
    """Build the row-level expression for each measure, using ``cents`` as the payment amount."""
    approved, fraud = is_approved(), F.col("is_fraud")
    return {
        "payments": F.lit(1),
        "approved": approved.cast("int"),
        "failed": (~approved).cast("int"),
        "frauds": fraud.cast("int"),
        "cents": cents,
        "approved_cents": F.when(approved, cents).otherwise(0),
        "failed_cents": F.when(~approved, cents).otherwise(0),
        "fraud_cents": F.when(fraud, cents).otherwise(0),
    }


@cache
def _build_measure_sums() -> dict[str, Column]:
    measures = build_measure_columns(to_cents("amount_aud"))
    return {name: F.sum(expr).alias(name) for name, expr in measures.items()}


@cache
def totals() -> tuple[Column, ...]:
    """Return the sum expressions that roll up pre-aggregated measures."""
    return tuple(F.sum(name).alias(name) for name in _build_measure_sums())


def aggregate_measures(payments: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate all measures of clean payments by ``keys``.

    Without keys, the result has exactly one row, whose measures are null if there are no payments.
    The input may be pre-aggregated at a finer grain, which lets several reports share one scan.
    """
    if "payments" in payments.columns and "amount_aud" not in payments.columns:
        input_keys = [
            name for name in payments.columns if name not in _build_measure_sums()
        ]
        return (
            payments if input_keys == list(map(str, keys)) else roll_up(payments, *keys)
        )
    return payments.groupBy(*keys).agg(*_build_measure_sums().values())


def roll_up(agg_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up the measures present in ``agg_df`` to the coarser grain given by ``keys``."""
    sums = [
        total
        for name, total in zip(_build_measure_sums(), totals())
        if name in agg_df.columns
    ]
    return agg_df.groupBy(*keys).agg(*sums)


def per_second(daily_count: ColumnOrName) -> Column:
    """Convert a daily count to an average rate per second, rounded to four decimal places."""
    return ratio(daily_count, F.lit(SECONDS_PER_DAY), places=4)
