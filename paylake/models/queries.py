"""Named queries that run the models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from paylake.layers import Layers
from paylake.models import anomalies, forecast, fraud, segments
from paylake.models.signals import with_signals
from paylake.sources.warehouse import Warehouse


def fraud_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Train the fraud model on payments before the lookback window and score all later ones."""
    split_date = as_of - timedelta(days)
    return fraud.train_and_score(
        Warehouse(spark, target),
        _load_payments_with_signals(spark, data_dir),
        split_date,
    )


def customer_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster customers into five segments by payment count, total amount and failure rate."""
    return segments.segment_customers(Layers(spark, data_dir).payments, seed=seed)


def volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily counts per currency for the period ending at ``as_of``."""
    start_date = as_of - timedelta(days - 1)
    return forecast.forecast_volume(Layers(spark, data_dir).payments, start_date, days)


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every approved payment to find undetected fraud."""
    return anomalies.transaction_anomalies(_load_payments_with_signals(spark, data_dir))


def _load_payments_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return with_signals(layers.payments, layers.customers, layers.merchants)
