"""How merchants perform over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.money import from_cents
from paylake.functions.ratios import percent
from paylake.functions.times import month_start
from paylake.gold.measures import filter_dated_payments, is_approved, aggregate_measures
from paylake.gold.star import DATE_KEY


def top_merchants_by_lost_revenue(
    fact: DataFrame, merchants: DataFrame, limit: int = 10
) -> DataFrame:
    """The merchants that lose most in each country and month, with their share of its losses."""
    failures = filter_dated_payments(fact).where(~is_approved())
    losses = aggregate_measures(
        failures, "merchant_id", month_start(DATE_KEY).alias("month_start")
    ).join(
        merchants.select("merchant_id", "merchant_name", "merchant_country"),
        "merchant_id",
    )
    market = ["month_start", "merchant_country"]
    # A sum over the ranking window would bring all merchants of a country to one task. Kept apart,
    # both the totals and the top ranks are reduced before they are shuffled.
    market_losses = losses.groupBy(*market).agg(F.sum("cents").alias("market_cents"))
    rank = F.row_number().over(
        Window.partitionBy(*market).orderBy(F.desc("cents"), "merchant_id")
    )
    return (
        losses.withColumn("loss_rank", rank)
        .where(F.col("loss_rank") <= limit)
        .join(market_losses, market)
        .select(
            *market,
            "loss_rank",
            "merchant_id",
            "merchant_name",
            F.col("payments").alias("failed_count"),
            from_cents("cents").alias("lost_revenue_aud"),
            percent("cents", "market_cents").alias("share_pct"),
        )
    )


def merchant_rolling_failures(fact: DataFrame, days: int = 30) -> DataFrame:
    """Each merchant's failure and fraud rates over each active date and the ``days`` before it.

    The window runs on daily totals, so the calendar bounds even the largest merchant's rows.
    """
    lookback = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date(DATE_KEY))
        .rangeBetween(-days, 0)
    )
    payments, failed, frauds = (
        F.sum(measure).over(lookback) for measure in ("payments", "failed", "frauds")
    )
    return aggregate_measures(
        filter_dated_payments(fact), "merchant_id", DATE_KEY
    ).select(
        "merchant_id",
        DATE_KEY,
        F.col("payments").alias("day_count"),
        payments.alias("lookback_count"),
        percent(failed, payments).alias("failure_rate_pct"),
        percent(frauds, payments).alias("fraud_rate_pct"),
    )
