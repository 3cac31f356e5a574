"""Named fraud queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from paylake.fraud import network, velocity
from paylake.gold.star import recent
from paylake.layers import Layers
from paylake.silver.history import get_customer_versions


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible card testing: a customer's fifth or later payment within ten minutes."""
    return velocity.payment_velocity(Layers(spark, data_dir).payments)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers and merchants linked by fraudulent payments."""
    return network.fraud_rings(Layers(spark, data_dir).payments)


def fraud_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the fraud graph's 2-core, which indicate organized fraud."""
    return network.fraud_core(Layers(spark, data_dir).payments)


def fraud_exposure(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Score each customer and merchant by direct and indirect exposure to fraud."""
    return network.fraud_exposure(Layers(spark, data_dir).payments, steps)
