"""Approximate quantiles of payment amounts and processing latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paylake.functions.times import month_start, seconds_between
from paylake.operators.joins import one_to_one_join

# The relative rank error within each group is at most 1 / _ACCURACY.
_ACCURACY = 1000


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 AUD amount by currency and status."""
    grouped = payments.groupBy("currency", "transaction_status")
    return _aggregate_percentiles(grouped, "amount_aud", (50, 90, 99), unit="aud")


def log_latency(payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Estimate latency percentiles from a payment to its latest event, by component and month.

    Negative latencies caused by a component's clock skew are kept.
    """
    grouped = (
        one_to_one_join(payments, logs, "transaction_id")
        .withColumn("latency", seconds_between("transaction_date", "event_time"))
        .dropna(subset=["transaction_date", "event_time"])
        .groupBy(
            "system_component", month_start("transaction_date").alias("month_start")
        )
    )
    return _aggregate_percentiles(grouped, "latency", (50, 95, 99), unit="seconds")


def _aggregate_percentiles(
    grouped: GroupedData, column: str, percentiles: Sequence[int], unit: str
) -> DataFrame:
    estimates = F.percentile_approx(column, [p / 100 for p in percentiles], _ACCURACY)
    return grouped.agg(
        F.count("*").alias("transaction_count"),
        *[
            estimates[index].alias(f"p{p}_{unit}")
            for index, p in enumerate(percentiles)
        ],
    )
