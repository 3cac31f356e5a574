"""Named data-quality queries."""

from pyspark.sql import DataFrame, SparkSession

from paylake.layers import Layers
from paylake.quality import audit, counts
from paylake.silver.customers import CUSTOMERS
from paylake.silver.merchants import MERCHANTS
from paylake.silver.transactions import TRANSACTIONS


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log rows and distinct raw payment IDs as an initial sanity check of a load."""
    return counts.compute_log_coverage(Layers(spark, data_dir))


def silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and rejected rows per entity, without writing any tables."""
    return counts.silver_counts(Layers(spark, data_dir))


def gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and type of each star schema table, without writing any tables."""
    return counts.gold_counts(Layers(spark, data_dir))


def fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table control totals: payment counts by outcome and the total amount."""
    return counts.compute_fact_control_totals(Layers(spark, data_dir).fact)


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw versions of duplicate payments, latest first, to show what deduplication drops."""
    return audit.rank_duplicate_versions(
        Layers(spark, data_dir).raw_payments, TRANSACTIONS.versions
    )


def duplicate_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw versions of duplicate customers, latest first, to explain the duplicate count."""
    return audit.rank_duplicate_versions(
        Layers(spark, data_dir).raw_customers, CUSTOMERS.versions
    )


def sample_transactions(
    spark: SparkSession, data_dir: str, one_in: int = audit.SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of clean payments for auditing."""
    return audit.sample_by_key(
        Layers(spark, data_dir).payments, TRANSACTIONS.key, one_in, seed
    )
