"""Detect retries and double charges, where one purchase has several transaction IDs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.times import seconds_between
from paylake.gold.measures import filter_dated_payments, is_approved
from paylake.operators.ordered import OrderedGroups

_PURCHASE_KEYS = ["customer_id", "merchant_id", "currency", "amount_usd"]
_ORDER_COLUMNS = ["transaction_date", "transaction_id"]


def match_failures_to_retries(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Match each non-fraud failure to the next approval of the same purchase within ``max_gap``.

    One approval can recover several failures. ``recovered_by`` is null for unmatched failures.
    """
    attempts_df = (
        filter_dated_payments(payments)
        .where("NOT is_fraud")
        .select(
            *_PURCHASE_KEYS,
            *_ORDER_COLUMNS,
            (~is_approved()).alias("failed"),
            "failure_category",
            "amount_aud",
        )
    )
    # Approvals sort before failures with the same timestamp, so the next one is strictly later.
    order_columns = ["transaction_date", "failed", "transaction_id"]
    approval = F.when(~F.col("failed"), F.struct(*_ORDER_COLUMNS))
    wait_seconds = seconds_between("transaction_date", "approval.transaction_date")
    is_recovered = wait_seconds <= max_gap.total_seconds()
    return (
        OrderedGroups.of(attempts_df, _PURCHASE_KEYS, order_columns)
        .with_next("approval", approval)
        .rows.where("failed")
        .select(
            "transaction_id",
            "failure_category",
            "amount_aud",
            F.when(is_recovered, F.col("approval.transaction_id")).alias(
                "recovered_by"
            ),
            F.when(is_recovered, wait_seconds).alias("wait_seconds"),
        )
    )


def find_double_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return approvals that follow another approval of the same purchase within ``max_gap``."""
    charges_df = (
        filter_dated_payments(payments)
        .where(is_approved())
        .select(*_PURCHASE_KEYS, *_ORDER_COLUMNS, "amount_aud")
    )
    return (
        OrderedGroups.of(charges_df, _PURCHASE_KEYS, _ORDER_COLUMNS)
        .with_previous("previous", F.struct(*_ORDER_COLUMNS))
        .rows.select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            "customer_id",
            "merchant_id",
            "amount_aud",
            seconds_between("previous.transaction_date", "transaction_date").alias(
                "gap_seconds"
            ),
        )
        .where(F.col("gap_seconds") <= max_gap.total_seconds())
    )
