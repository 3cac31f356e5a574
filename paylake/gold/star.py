"""Star schema tables. Dimensions use natural keys and hold only current state (SCD Type 1)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.times import in_lookback, month_start

DATE_KEY = "transaction_date_key"
MONTH_PARTITION = "transaction_month"

# Written as SQL because it also defines the persistent view. The log summary is joined first, as
# it shares the fact table's key. See paylake.operators.joins for why the other joins are null-safe.
ANALYTICS_QUERY = """
SELECT /*+ MERGE(log) */
  fact.transaction_id, transaction_date, transaction_date_key,
  customer.customer_id, customer_country, customer_age, risk_score AS customer_risk_score,
  uses_twofactor_auth, account_status AS customer_account_status,
  primary_payment_method AS customer_primary_payment_method,
  merchant.merchant_id, merchant_name, merchant_country, merchant_category_code,
  merchant_risk_level, processing_tier, merchant_account_status,
  payment_type, transaction_status, failure_category, is_fraud,
  amount_usd, amount_aud, fx_rate, bank_name,
  log.* EXCEPT (transaction_id, first_event_time, last_event_time),
  int(transaction_status = 'APPROVED') AS is_approved,
  1 - is_approved AS is_failed,
  if(customer_country = merchant_country, 'Domestic', 'International') AS transaction_type
FROM {fact} AS fact
LEFT JOIN {log_summary} AS log ON log.transaction_id = fact.transaction_id
LEFT JOIN {customers} AS customer ON customer.customer_id <=> fact.customer_id
LEFT JOIN {merchants} AS merchant ON merchant.merchant_id <=> fact.merchant_id
"""


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from clean customers, dropping the bank and load timestamp."""
    return customers.select(
        "customer_id",
        "customer_age",
        "customer_country",
        "primary_payment_method",
        "account_status",
        "risk_score",
        "uses_twofactor_auth",
        "account_created_date",
    )


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Build the merchant dimension from clean merchants, dropping the load timestamp."""
    return merchants.drop("load_timestamp")


def dim_log_agg(logs: DataFrame) -> DataFrame:
    """Build one log summary row per standardized event, with error and fraud flags.

    Silver holds one event per payment, so no aggregation or shuffle is needed.
    """
    has_error = F.col("error_code") != domain.NONE
    return logs.select(
        "transaction_id",
        F.lit(1).cast("bigint").alias("total_log_events"),
        F.col("event_time").alias("first_event_time"),
        F.col("event_time").alias("last_event_time"),
        has_error.cast("int").alias("has_error"),
        (F.col("event_type") == "FRAUD_DETECTION")
        .cast("int")
        .alias("has_fraud_detection"),
        F.when(has_error, F.col("error_code")).alias("last_error_code"),
        F.nullif("error_message", F.lit(domain.NO_ERROR_MESSAGE)).alias(
            "last_error_message"
        ),
        F.col("system_component").alias("last_system_component"),
    )


def fact_transactions(payments: DataFrame) -> DataFrame:
    """Build fact rows with a date key, retaining failed, undated and orphaned clean payments."""
    return payments.select(
        "transaction_id",
        "merchant_id",
        "customer_id",
        "transaction_date",
        F.col("transaction_date").cast("date").alias(DATE_KEY),
        "payment_type",
        "transaction_status",
        "failure_category",
        "is_fraud",
        "amount_usd",
        "amount_aud",
        "fx_rate",
        "bank_name",
        F.col("load_timestamp").alias("src_load_timestamp"),
    )


def build_partitioned_fact(payments: DataFrame) -> DataFrame:
    """Build fact rows from clean payments, adding the month partition column used for storage."""
    return fact_transactions(payments).withColumn(
        MONTH_PARTITION, month_start(DATE_KEY)
    )


def recent(fact: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return fact rows dated from ``days`` before ``as_of`` through ``as_of``.

    Both bounds are inclusive, so a 30-day lookback covers 31 dates. On the stored fact table,
    partition pruning limits the scan to the matching months.
    """
    if days < 0:
        raise ValueError(f"a lookback cannot be negative: {days}")
    if MONTH_PARTITION in fact.columns:
        first_month = (as_of - timedelta(days)).replace(day=1)
        fact = fact.where(F.col(MONTH_PARTITION).between(first_month, as_of))
    return fact.where(in_lookback(DATE_KEY, as_of, days))


def transactions_analytics(
    fact: DataFrame, customers: DataFrame, merchants: DataFrame, log_summary: DataFrame
) -> DataFrame:
    """Return one denormalized row per payment for reporting tools.

    Customer and merchant IDs come from the dimensions, so unmatched IDs appear as null.
    """
    return fact.sparkSession.sql(
        ANALYTICS_QUERY,
        fact=fact,
        customers=customers,
        merchants=merchants,
        log_summary=log_summary,
    )
