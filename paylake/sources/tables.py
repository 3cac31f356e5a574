"""Names of the warehouse's tables."""

from typing import NamedTuple


class Table(NamedTuple):
    """A table or view in one layer of the warehouse."""

    layer: str
    name: str


BRONZE_MERCHANT = Table("bronze", "bronze_merchant")
BRONZE_CUSTOMER = Table("bronze", "bronze_customer")
BRONZE_TRANSACTION = Table("bronze", "bronze_transaction")
BRONZE_LOG = Table("bronze", "bronze_log")
BRONZE = (BRONZE_MERCHANT, BRONZE_CUSTOMER, BRONZE_TRANSACTION, BRONZE_LOG)

SILVER_CUSTOMER = Table("silver", "dim_customer")
SILVER_CUSTOMER_REJECTS = Table("silver", "dim_customer_rejects")
SILVER_MERCHANT = Table("silver", "dim_merchant")
SILVER_MERCHANT_REJECTS = Table("silver", "dim_merchant_rejects")
SILVER_TRANSACTION = Table("silver", "fact_transaction")
SILVER_TRANSACTION_REJECTS = Table("silver", "fact_transaction_rejects")
SILVER_LOG = Table("silver", "dim_transaction_log")
SILVER = (
    SILVER_CUSTOMER,
    SILVER_CUSTOMER_REJECTS,
    SILVER_MERCHANT,
    SILVER_MERCHANT_REJECTS,
    SILVER_TRANSACTION,
    SILVER_TRANSACTION_REJECTS,
    SILVER_LOG,
)

GOLD_CUSTOMER = Table("gold", "dim_customer")
GOLD_MERCHANT = Table("gold", "dim_merchant")
GOLD_LOG_AGG = Table("gold", "dim_transaction_log_agg")
GOLD_FACT = Table("gold", "fact_transactions")
GOLD = (GOLD_CUSTOMER, GOLD_MERCHANT, GOLD_LOG_AGG, GOLD_FACT)

QUALITY_SUMMARY_VIEW = Table("silver", "data_quality_summary")
ANALYTICS_VIEW = Table("gold", "vw_transactions_analytics")

# Tables maintained by jobs outside the regular refresh.
FEED_QUARANTINE = Table("bronze", "transaction_feed_quarantine")
REPLAYED_REJECTS = Table("silver", "replayed_rejects")
CUSTOMER_HISTORY = Table("silver", "dim_customer_history")
DAILY_ACTIVITY = Table("gold", "daily_customer_activity")
DAILY_TOTALS = Table("incremental", "daily_totals")

# For each bronze table: its latest row per ID, its archive, and its staging table for archiving.
LATEST_VERSION_TABLES = {
    table: Table("incremental", f"newest_{table.name}") for table in BRONZE
}
ARCHIVES = {table: Table("archive", table.name) for table in BRONZE}
SPLITS = {table: Table("archive", f"split_{table.name}") for table in BRONZE}

# Upstream dependencies of each derived table.
SOURCES = {
    SILVER_CUSTOMER: [BRONZE_CUSTOMER],
    SILVER_CUSTOMER_REJECTS: [BRONZE_CUSTOMER],
    SILVER_MERCHANT: [BRONZE_MERCHANT],
    SILVER_MERCHANT_REJECTS: [BRONZE_MERCHANT],
    SILVER_TRANSACTION: [BRONZE_TRANSACTION],
    SILVER_TRANSACTION_REJECTS: [BRONZE_TRANSACTION],
    SILVER_LOG: [BRONZE_LOG, SILVER_TRANSACTION],
    GOLD_CUSTOMER: [SILVER_CUSTOMER],
    GOLD_MERCHANT: [SILVER_MERCHANT],
    GOLD_LOG_AGG: [SILVER_LOG],
    GOLD_FACT: [SILVER_TRANSACTION],
    **{
        latest_table: [bronze_table]
        for bronze_table, latest_table in LATEST_VERSION_TABLES.items()
    },
}
