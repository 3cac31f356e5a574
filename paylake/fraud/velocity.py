"""Velocity checks that detect bursts of payment attempts, a sign of card testing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import (
    to_band_units,
    from_band_units,
    from_cents,
    magnitude_band,
)
from paylake.functions.times import floor_time
from paylake.gold.measures import filter_dated_payments, is_approved
from paylake.operators.joins import semi_join
from paylake.operators.ordered import add_running_totals
from paylake.sources import scratch

# Each payment emits three sweep-line events: window entry, evaluation and window exit. Events with
# the same timestamp are processed in this order, which makes both window bounds inclusive.
_ENTERS, _IS_JUDGED, _LEAVES = -1, 0, 1
_TIME_BUCKET_KEYS = ["customer_id", "cell"]


def payment_velocity(
    payments: DataFrame,
    window_size: timedelta = timedelta(minutes=10),
    min_attempts: int = 5,
) -> DataFrame:
    """Return payments whose customer made at least ``min_attempts`` in the trailing window.

    The window includes the payment itself. Each payment is added to its customer's running totals
    at its timestamp and subtracted ``window_size`` later. This is linear in the number of payments,
    whereas a sliding window frame recomputes the aggregate for every row.
    """
    attempts = filter_dated_payments(payments).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        (~is_approved()).cast("int").alias("failed"),
        "amount_aud",
    )
    with scratch.workspace(payments.sparkSession) as materialize:
        attempts = scratch.spill(
            _filter_burst_candidates(materialize(attempts), window_size, min_attempts)
        )
    attempts = attempts.withColumn("band", magnitude_band("amount_aud"))
    # Safe to collect: there are at most a few dozen bands, and usually only one.
    bands = sorted(
        {0, *(row.band for row in attempts.select("band").distinct().collect())}
    )

    event_type = F.col("moment")
    payment_time = F.col("transaction_date")
    events = attempts.withColumn(
        "moment", F.explode(F.lit([_ENTERS, _IS_JUDGED, _LEAVES]))
    )
    events = events.withColumns(
        {
            "transaction_date": F.when(
                event_type == _LEAVES, payment_time + window_size
            ).otherwise(payment_time),
            "transaction_id": F.when(event_type == _IS_JUDGED, F.col("transaction_id")),
        }
    )
    sign = -event_type
    units = to_band_units("amount_aud", "band")
    totals = add_running_totals(
        events,
        ["customer_id"],
        ["transaction_date", "moment"],
        attempts=sign,
        failed_attempts=sign * F.col("failed"),
        **{
            f"units_{n}": F.when(F.col("band") == n, sign * units).otherwise(0)
            for n in bands
        },
    )
    cents = sum(from_band_units(f"units_{band}", F.lit(band)) for band in bands)
    return totals.where(
        (event_type == _IS_JUDGED) & (F.col("attempts") >= min_attempts)
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "attempts",
        "failed_attempts",
        from_cents(cents).alias("attempted_aud"),
    )


def _filter_burst_candidates(
    attempts: DataFrame, window_size: timedelta, min_attempts: int
) -> DataFrame:
    """Prefilter to the attempts that could be part of a burst (usually few), without sorting.

    Timestamps are bucketed by ``window_size``, so a burst spans at most two adjacent buckets.
    """
    attempts = attempts.withColumn("cell", floor_time("transaction_date", window_size))
    bucket = F.col("cell")
    candidate_buckets = (
        attempts.withColumn("cell", F.explode(F.array(bucket, bucket + window_size)))
        .groupBy(*_TIME_BUCKET_KEYS)
        .count()
        .where(F.col("count") >= min_attempts)
        .withColumn("cell", F.explode(F.array(bucket - window_size, bucket)))
    )
    return semi_join(attempts, candidate_buckets, _TIME_BUCKET_KEYS).drop("cell")
