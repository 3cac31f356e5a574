"""Streaming jobs for raw payments. Versions are ordered by load time, never by arrival order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.fraud.customers import band_columns
from paylake.fraud.overview import fraud_transactions
from paylake.functions.times import floor_time, in_lookback
from paylake.incremental.ledger import StreamLedger
from paylake.incremental.silver import CleanedTables
from paylake.incremental.totals import PaymentTotals
from paylake.operators.joins import lookup_join, semi_join
from paylake.reports.dashboard import kpi_columns
from paylake.silver.customers import is_high_risk
from paylake.silver.transactions import TRANSACTIONS
from paylake.sources.keyed_table import KeyedTable
from paylake.streaming.job import StatefulJob, deduplicate_stream


class CleanTransactions(StatefulJob):
    """Maintains the tables of clean and rejected payments.

    The streaming state holds each payment's latest version, so batches never read a stored table.
    """

    inputs = ("bronze_transaction",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = CleanedTables(spark, folder, TRANSACTIONS)

    def changes(self, payments: DataFrame) -> DataFrame:
        return TRANSACTIONS.versions.newest_with_count(payments)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.apply(batch_id, batch, seen_before=F.col("versions") > 1)

    def result(self) -> DataFrame:
        return self.tables.clean.read()


class HourlyKpis(StatefulJob):
    """Maintains KPIs for each clock hour, retracting superseded payment versions."""

    inputs = ("bronze_transaction",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hour_start = floor_time("transaction_date", timedelta(hours=1))
        self.hours = PaymentTotals(
            spark, folder, "hour_start", hour_start, StreamLedger
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        return self.hours.ledger.newest(payments)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch, batch_id)

    def result(self) -> DataFrame:
        transaction_count = F.col("payments").alias("transaction_count")
        return self.hours.read().select("hour_start", transaction_count, *kpi_columns())


class FraudBands(StatefulJob):
    """Maintains the risk band of every customer with fraud in a fixed lookback window."""

    inputs = ("bronze_transaction",)

    def __init__(self, spark: SparkSession, folder: str, as_of: date, days: int):
        super().__init__(spark, folder)
        in_window = in_lookback(F.col("transaction_date").cast("date"), as_of, days)
        customer_key = F.when(in_window, F.col("customer_id"))
        self.totals = PaymentTotals(
            spark, folder, "customer_id", customer_key, StreamLedger
        )
        schema = self.totals.read(before=0).select(*band_columns()).schema
        self.bands = KeyedTable(spark, f"{folder}/bands", ["customer_id"], schema)

    def changes(self, payments: DataFrame) -> DataFrame:
        return self.totals.ledger.newest(payments)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch, batch_id)
        updated_bands = self.totals.changes(batch_id).select(*band_columns())
        self.bands.commit(batch_id, updated_bands, deleted=F.col("fraud_txns") == 0)

    def result(self) -> DataFrame:
        return self.bands.read()


class FraudAlerts(StatefulJob):
    """Emits one alert, never retracted, when any valid version of a payment reports fraud."""

    inputs = ("bronze_transaction",)
    _key = ["transaction_id", "customer_id", "merchant_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        merchants: DataFrame,
    ):
        super().__init__(spark, folder)
        self._parties = {"customer_id": customers, "merchant_id": merchants}
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            self._key,
            "transaction_id string, customer_id bigint, merchant_id string, "
            "customer_country string, risk_score int, merchant_country string, "
            "merchant_risk_level string, high_risk_customer boolean",
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        return deduplicate_stream(
            fraud_transactions(TRANSACTIONS.accepted(payments)).select(*self._key)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts = batch
        for key, dim_df in self._parties.items():
            # Semi-join first to avoid shuffling a large dimension table for a small batch.
            alerts = lookup_join(
                alerts, semi_join(dim_df, batch.select(key).distinct(), key), key
            )
        self.alerts.commit(
            batch_id, alerts.withColumn("high_risk_customer", is_high_risk())
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
