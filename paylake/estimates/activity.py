"""Approximate distinct paying customers over any lookback, using one sketch per country and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.domain import LOOKBACK_CHOICES
from paylake.gold.measures import filter_dated_payments, is_approved
from paylake.gold.star import DATE_KEY
from paylake.operators.joins import lookup_join
from paylake.reports.dashboard import explode_lookbacks

# A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
_LOG2_REGISTERS = 14


def build_daily_activity(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate approved payments by merchant country and date into a count and customer sketch."""
    merchant_countries = merchants.select("merchant_id", "merchant_country")
    return (
        lookup_join(
            filter_dated_payments(fact).where(is_approved()),
            merchant_countries,
            "merchant_id",
            "inner",
        )
        .groupBy("merchant_country", DATE_KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("customer_id", _LOG2_REGISTERS).alias("customers"),
        )
    )


def active_customers(
    daily_activity: DataFrame, as_of: date, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Merge the :func:`build_daily_activity` sketches into an estimate per country and lookback."""
    return (
        explode_lookbacks(daily_activity, as_of, lookbacks)
        .groupBy("merchant_country", "lookback_days")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )
