"""Named queries for the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from paylake.layers import Layers
from paylake.silver import customers, history, transactions
from paylake.sources.inputs import read_input
from paylake.sources.tables import CUSTOMER_HISTORY
from paylake.sources.warehouse import Warehouse


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, valid, standardized record for each customer."""
    return Layers(spark, data_dir).customers


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers rejected because their latest version fails validation."""
    return Layers(spark, data_dir).customer_rejects


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, valid, standardized record for each merchant."""
    return Layers(spark, data_dir).merchants


def merchant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants rejected because their latest version fails validation."""
    return Layers(spark, data_dir).merchant_rejects


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's current, valid record with its AUD amount and failure category."""
    return Layers(spark, data_dir).payments


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments rejected because their latest version fails validation."""
    return Layers(spark, data_dir).payment_rejects


def dropped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments in neither the clean nor reject table due to a null currency or status."""
    return transactions.find_dropped_transactions(Layers(spark, data_dir).raw_payments)


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized latest log event for each clean payment."""
    return Layers(spark, data_dir).logs


def type_customer_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer intake rows into typed values and add the reject reason, if any."""
    return customers.validate_intake(read_input(spark, data_dir, "customer_intake"))


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer country, status, risk score and two-factor auth."""
    history_df = history.build_customer_history(Layers(spark, data_dir).raw_customers)
    return Warehouse(spark, target).replace(CUSTOMER_HISTORY, history_df)
