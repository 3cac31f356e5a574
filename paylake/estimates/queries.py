"""Named queries for approximate aggregations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paylake.domain import DEFAULT_AS_OF
from paylake.estimates import activity, quantiles
from paylake.estimates.heavy_keys import find_heavy_hitters
from paylake.layers import Layers
from paylake.operators.frames import union_all
from paylake.sources.tables import DAILY_ACTIVITY
from paylake.sources.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write daily customer sketches and estimate active customers per country and lookback."""
    layers = Layers(spark, data_dir)
    daily_activity = activity.build_daily_activity(layers.fact, layers.dim_merchant)
    return activity.active_customers(
        Warehouse(spark, target).replace(DAILY_ACTIVITY, daily_activity), as_of
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles by currency and status."""
    return quantiles.amount_quantiles(Layers(spark, data_dir).payments)


def approx_log_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency by component and month."""
    layers = Layers(spark, data_dir)
    return quantiles.log_latency(layers.payments, layers.logs)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchant, customer and logged transaction ids with at least 0.5% of the raw rows."""
    layers = Layers(spark, data_dir)
    return union_all(
        [
            find_heavy_hitters(layers.raw_payments, "merchant_id"),
            find_heavy_hitters(layers.raw_payments, "customer_id"),
            find_heavy_hitters(layers.raw_logs, "transaction_id"),
        ]
    )
