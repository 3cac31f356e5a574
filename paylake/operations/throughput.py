"""Throughput metrics for the payment platform."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.times import floor_time
from paylake.gold.measures import filter_dated_payments, per_second
from paylake.gold.star import DATE_KEY


def compute_peak_throughput(payments: DataFrame) -> DataFrame:
    """Compute each date's average and peak transactions per second, and its busiest minute."""
    second = floor_time("transaction_date", timedelta(seconds=1)).alias("second")
    per_minute_df = (
        filter_dated_payments(payments)
        .groupBy(second)
        .count()
        .groupBy(floor_time("second", timedelta(minutes=1)).alias("minute"))
        .agg(F.sum("count").alias("payments"), F.max("count").alias("peak_tps"))
    )
    first_peak_minute = F.min_by("minute", F.struct(-F.col("payments"), "minute"))
    return per_minute_df.groupBy(F.col("minute").cast("date").alias(DATE_KEY)).agg(
        F.sum("payments").alias("transaction_count"),
        per_second(F.sum("payments")).alias("avg_tps"),
        F.max("peak_tps").alias("peak_tps"),
        first_peak_minute.alias("peak_minute"),
        F.max("payments").alias("peak_minute_count"),
    )
