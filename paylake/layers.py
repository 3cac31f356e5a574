"""DataFrame access to the bronze, silver and gold tables of a data directory."""

import logging
from collections.abc import Callable, Mapping
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from paylake.gold import star
from paylake.gold.measures import aggregate_measures
from paylake.silver.customers import clean_customers, customer_rejects
from paylake.silver.logs import clean_logs
from paylake.silver.merchants import clean_merchants, merchant_rejects
from paylake.silver.transactions import clean_transactions, transaction_rejects
from paylake.sources import tables
from paylake.sources.inputs import read_input
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def _table_backed_property(table: Table) -> Callable[[Callable], cached_property]:
    """Create a cached property that reads ``table`` if it exists and otherwise calls the method."""

    def decorator(derive: Callable[["Layers"], DataFrame]) -> cached_property:
        @wraps(derive)
        def read_or_derive(layers: "Layers") -> DataFrame:
            if not layers.warehouse.has(table):
                return derive(layers)
            if not layers.warehouse.is_current(table):
                _log.warning(
                    "%s.%s is older than its sources; rebuild the warehouse", *table
                )
            return (
                layers.copies[table]
                if table in layers.copies
                else layers.warehouse.read(table)
            )

        return cached_property(read_or_derive)

    return decorator


class Layers:
    """Access to every warehouse table, whether stored or derived on demand.

    ``source`` is either a directory of raw inputs or a stored warehouse. Stored tables are read
    as is. The others are derived lazily, so a query cleans only the data it uses.
    ``copies`` maps stored silver and gold tables to DataFrames to read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Warehouse,
        copies: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.copies = copies or {}
        self.warehouse = (
            source if isinstance(source, Warehouse) else Warehouse(spark, source)
        )

    def raw(self, name: str) -> DataFrame:
        """Read a bronze table, falling back to the input of the same name if it is not stored."""
        table = Table("bronze", name)
        if self.warehouse.has(table):
            return self.warehouse.read(table)
        return read_input(self.spark, self.warehouse.root, name)

    @cached_property
    def raw_merchants(self) -> DataFrame:
        """Raw merchant records, including all versions."""
        return self.raw("bronze_merchant")

    @cached_property
    def raw_customers(self) -> DataFrame:
        """Raw customer records, including all versions."""
        return self.raw("bronze_customer")

    @cached_property
    def raw_payments(self) -> DataFrame:
        """Raw payment records, including all versions."""
        return self.raw("bronze_transaction")

    @cached_property
    def raw_logs(self) -> DataFrame:
        """All raw log records."""
        return self.raw("bronze_log")

    @_table_backed_property(tables.SILVER_MERCHANT)
    def merchants(self) -> DataFrame:
        """Clean merchants."""
        return clean_merchants(self.raw_merchants)

    @_table_backed_property(tables.SILVER_MERCHANT_REJECTS)
    def merchant_rejects(self) -> DataFrame:
        """Rejected merchants, with rejection reasons."""
        return merchant_rejects(self.raw_merchants)

    @_table_backed_property(tables.SILVER_CUSTOMER)
    def customers(self) -> DataFrame:
        """Clean customers."""
        return clean_customers(self.raw_customers)

    @_table_backed_property(tables.SILVER_CUSTOMER_REJECTS)
    def customer_rejects(self) -> DataFrame:
        """Rejected customers, with rejection reasons."""
        return customer_rejects(self.raw_customers)

    @_table_backed_property(tables.SILVER_TRANSACTION)
    def payments(self) -> DataFrame:
        """Clean payments."""
        return clean_transactions(self.raw_payments)

    @_table_backed_property(tables.SILVER_TRANSACTION_REJECTS)
    def payment_rejects(self) -> DataFrame:
        """Rejected payments, with rejection reasons."""
        return transaction_rejects(self.raw_payments)

    @_table_backed_property(tables.SILVER_LOG)
    def logs(self) -> DataFrame:
        """The latest event for each clean payment."""
        return clean_logs(self.raw_logs, self.payments)

    @_table_backed_property(tables.GOLD_MERCHANT)
    def dim_merchant(self) -> DataFrame:
        """The merchant dimension."""
        return star.dim_merchant(self.merchants)

    @_table_backed_property(tables.GOLD_CUSTOMER)
    def dim_customer(self) -> DataFrame:
        """The customer dimension."""
        return star.dim_customer(self.customers)

    @_table_backed_property(tables.GOLD_LOG_AGG)
    def dim_log_agg(self) -> DataFrame:
        """The log summary for each payment."""
        return star.dim_log_agg(self.logs)

    @_table_backed_property(tables.GOLD_FACT)
    def fact(self) -> DataFrame:
        """The fact table. Includes the month partition column when read from storage."""
        return star.fact_transactions(self.payments)

    @cached_property
    def outcome_tallies(self) -> DataFrame:
        """Fact measures aggregated by status, failure category and payment type.

        These columns have low cardinality after cleaning, so the result is coalesced to one
        partition, where roll-ups and sorts need no shuffle.
        """
        outcome_columns = ("transaction_status", "failure_category", "payment_type")
        return aggregate_measures(self.fact, *outcome_columns).coalesce(1)

    @cached_property
    def customer_tallies(self) -> DataFrame:
        """Per-customer fact measures used by checks and recurring reports."""
        return aggregate_measures(self.fact, "customer_id").drop(
            "approved", "failed_cents"
        )

    @cached_property
    def merchant_tallies(self) -> DataFrame:
        """Per-merchant fact measures used by checks and recurring reports."""
        return aggregate_measures(self.fact, "merchant_id").drop(
            "approved_cents", "fraud_cents"
        )
