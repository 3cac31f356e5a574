"""Synthetic raw tables of any size, for running the warehouse without real data.

Values are derived from a hash of the row ID and seed, so output does not depend on partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.draws import KeyedRandom
from paylake.functions.text import format_id
from paylake.functions.times import timestamp_literal
from paylake.session import map_concurrently
from paylake.sources.closing_events import generate_closing_events
from paylake.sources.inputs import input_path, with_load_time

# Values to sample from. The trading names and banks are fictional.
_COUNTRIES = ("US", "CA", "UK", "DE", "FR", "JP", "AU", "BR", "IN", "SG")
_TRADING_NAMES = (
    "Harbour Grocer",
    "Lantern Books",
    "Northway Fuel",
    "Pebble Cafe",
    "Tern Travel",
)
_BANKS = (
    "Alder Bank",
    "Birch Mutual",
    "Cedar Trust",
    "Dogwood Savings",
    "Elm Credit Union",
)
# Values that some source systems send instead of a payment method.
_PAYMENT_TYPES = ("PURCHASE", "REFUND", "PREAUTH", "RECURRING")

# Status distributions, in percent, for baseline and high-error traffic.
BASELINE_STATUS_WEIGHTS = dict(
    zip(domain.STATUSES, (85, 13.95, 1.0185, 0.0312, 0.0003))
)
HIGH_ERROR_STATUS_WEIGHTS = dict(zip(domain.STATUSES, (85, 8, 4, 2, 1)))

_FIRST_CUSTOMER_ID = 1_000_000
_RESENT_ONE_IN = 101
_RESEND_DELAY = timedelta(seconds=3)


@dataclass(frozen=True)
class DemoData:
    """Generates valid merchants, customers, payments and logs for the ``days`` up to ``load_time``.

    Merchant IDs in payments are shifted by ``merchant_offset`` to produce orphaned foreign keys.
    """

    spark: SparkSession
    load_time: datetime = domain.DEFAULT_LOAD_TIME
    merchant_count: int = 1_000
    customer_count: int = 10_000
    payment_count: int = 50_000
    days: int = 30
    seed: int = 0
    merchant_offset: int = 1
    payment_types: Sequence[str] = _PAYMENT_TYPES
    status_weights: Mapping[str, float] = field(
        default_factory=BASELINE_STATUS_WEIGHTS.copy
    )

    def merchants(self) -> DataFrame:
        """Generate one raw row per merchant."""
        rng = KeyedRandom("id", self.seed)
        df = self.spark.range(self.merchant_count).withColumns(
            {
                "merchant_id": format_id("MER", "id", 6),
                "merchant_name": rng.choice("trading name", _TRADING_NAMES),
                "merchant_country": rng.choice("merchant country", _COUNTRIES),
                "merchant_category_code": rng.integer(
                    "category", 5411, domain.MAX_CATEGORY_CODE
                ),
                "processing_tier": rng.choice("tier", domain.PROCESSING_TIERS),
                "merchant_account_status": rng.choice(
                    "standing", domain.MERCHANT_STATUSES
                ),
                "merchant_risk_level": rng.choice(
                    "risk level", domain.MERCHANT_RISK_LEVELS
                ),
                "merchant_bank_name": rng.choice("acquirer", _BANKS),
                "registration_date": self._days_ago(
                    rng.integer("registered", 30, 1095)
                ),
            }
        )
        return with_load_time(df.drop("id"), self.load_time)

    def customers(self) -> DataFrame:
        """Generate one raw row per customer."""
        rng = KeyedRandom("id", self.seed)
        df = self.spark.range(self.customer_count).withColumns(
            {
                "customer_id": F.col("id") + _FIRST_CUSTOMER_ID,
                "customer_age": rng.integer("age", domain.MIN_AGE, 80),
                "customer_country": rng.choice("customer country", _COUNTRIES),
                "primary_payment_method": rng.choice("method", domain.PAYMENT_METHODS),
                "account_status": rng.choice("account", domain.CUSTOMER_STATUSES),
                "risk_score": rng.integer("score", 300, domain.MAX_RISK_SCORE),
                "uses_twofactor_auth": rng.fraction("login") < 0.5,
                "account_created_date": self._days_ago(rng.integer("joined", 60, 730)),
                "customer_bank_name": rng.choice("own bank", _BANKS),
            }
        )
        return with_load_time(df.drop("id"), self.load_time)

    def payments(self) -> DataFrame:
        """Generate one raw row per payment, plus a slightly later duplicate for about 1%."""
        rng = KeyedRandom("id", self.seed)
        merchant_index = (
            rng.integer("payee", 0, self.merchant_count - 1) + self.merchant_offset
        )
        customer_index = rng.integer("payer", 0, self.customer_count - 1)
        age = F.make_dt_interval(
            mins=rng.integer("minutes", 0, self.days * 24 * 60).cast("int")
        )
        df = self.spark.range(self.payment_count).withColumns(
            {
                "transaction_id": format_id("TXN", "id", 8),
                "merchant_id": format_id("MER", merchant_index, 6),
                "customer_id": customer_index + _FIRST_CUSTOMER_ID,
                "transaction_date": timestamp_literal(self.load_time) - age,
                "amount_usd": rng.integer("cents", 100, 500_099) / 100,
                "currency": rng.choice("currency", domain.CURRENCIES),
                "payment_type": rng.choice("type", self.payment_types),
                "transaction_status": rng.weighted_choice(
                    "status", self.status_weights
                ),
                "bank_name": rng.choice("issuer", _BANKS),
            }
        )
        return with_resends(with_load_time(df.drop("id"), self.load_time), self.seed)

    def write(self, data_dir: str) -> None:
        """Write the four raw input tables to ``data_dir``. They must not already exist."""
        payments = self.payments()
        inputs = {
            "bronze_merchant": self.merchants(),
            "bronze_customer": self.customers(),
            "bronze_transaction": payments,
            "bronze_log": generate_closing_events(payments, self.load_time, self.seed),
        }
        map_concurrently(
            self.spark,
            inputs,
            lambda name: inputs[name].write.parquet(input_path(data_dir, name)),
        )

    def _days_ago(self, days: Column) -> Column:
        return F.date_sub(F.lit(self.load_time.date()), days.cast("int"))


def with_resends(raw_payments: DataFrame, seed: int = 0) -> DataFrame:
    """Duplicate about 1 in 101 payments, with transaction and load times three seconds later."""
    resent_df = raw_payments.where(
        KeyedRandom("transaction_id", seed).one_in("resend", _RESENT_ONE_IN)
    )
    delayed_timestamps = {
        name: F.col(name) + _RESEND_DELAY
        for name in ("transaction_date", "load_timestamp")
    }
    return raw_payments.union(resent_df.withColumns(delayed_timestamps))
