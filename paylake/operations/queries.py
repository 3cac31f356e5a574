"""Named queries for platform operations."""

from pyspark.sql import DataFrame, SparkSession

from paylake.layers import Layers
from paylake.operations import outages, repeats, throughput


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failed payments succeeded on retry within 30 minutes and so lost no revenue."""
    return repeats.match_failures_to_retries(Layers(spark, data_dir).payments)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: purchases approved twice within a minute under different IDs."""
    return repeats.find_double_charges(Layers(spark, data_dir).payments)


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak throughput per second and per minute, for capacity planning."""
    return throughput.compute_peak_throughput(Layers(spark, data_dir).payments)


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure spikes and attribute each to a component, bank, country or payment type."""
    layers = Layers(spark, data_dir)
    traffic_df = outages.enrich_payments(
        layers.payments, layers.customers, layers.merchants, layers.logs
    )
    return outages.find_failure_root_causes(traffic_df)
