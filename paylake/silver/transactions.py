"""Payment deduplication, validation and standardization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.money import convert_currency
from paylake.functions.text import (
    conform_code,
    normalize_code,
    normalize_currency,
    normalize_token,
    map_code,
)
from paylake.operators.cleaning import Cleaner
from paylake.operators.versions import VersionOrder
from paylake.sources import schemas


def _reject_rules() -> dict[str, Column]:
    amount = F.col("amount_usd")
    return {
        "TXN_ID_NULL": F.isnull("transaction_id"),
        "MERCHANT_ID_NULL": F.isnull("merchant_id"),
        "CUSTOMER_ID_NULL": F.isnull("customer_id"),
        "AMOUNT_NULL": amount.isNull(),
        # Spark sorts NaN above infinity, so one comparison catches both.
        "AMOUNT_INVALID": (amount <= 0) | (amount >= float("inf")),
        # These two rules return null on null input, so the payment is neither accepted nor rejected.
        "CURRENCY_INVALID": ~normalize_currency("currency").isin(*domain.CURRENCIES),
        "STATUS_INVALID": ~normalize_code("transaction_status").isin(*domain.STATUSES),
    }


def _steps() -> list[dict[str, Column]]:
    status = F.col("transaction_status")
    normalized_columns = {
        "currency": normalize_currency("currency"),
        "payment_type": normalize_token("payment_type"),
        "transaction_status": normalize_code(status),
        "bank_name": normalize_code("bank_name"),
    }
    derived_columns = {
        "payment_type": conform_code(
            F.col("payment_type"), domain.PAYMENT_METHODS, domain.OTHER
        ),
        "is_fraud": status == domain.FRAUD_DETECTED,
        "failure_category": map_code(status, domain.FAILURE_CATEGORIES),
        "rate": map_code("currency", domain.BOOKING_RATES),
    }
    fx_columns = {
        "amount_aud": convert_currency("amount_usd", "rate"),
        "fx_rate": F.col("rate").cast("double"),
    }
    return [normalized_columns, derived_columns, fx_columns]


TRANSACTIONS = Cleaner(
    versions=VersionOrder(
        schemas.TRANSACTION, "transaction_id", undated_is_newest=True
    ),
    rules=_reject_rules,
    steps=_steps,
    clean_columns=(
        "transaction_id",
        "merchant_id",
        "customer_id",
        "transaction_date",
        "amount_usd",
        "currency",
        "amount_aud",
        "fx_rate",
        "payment_type",
        "transaction_status",
        "is_fraud",
        "failure_category",
        "bank_name",
        "load_timestamp",
    ),
    reject_columns=schemas.TRANSACTION.names,
)


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Standardize, classify and convert to AUD the latest version of each payment, if valid.

    The transaction date and customer and merchant referential integrity are not checked here.
    """
    return TRANSACTIONS.accepted(TRANSACTIONS.versions.newest(raw_df))


def transaction_rejects(raw_df: DataFrame) -> DataFrame:
    """Return payments whose latest version is invalid, with raw values and first failed rule."""
    return TRANSACTIONS.rejected(TRANSACTIONS.versions.newest(raw_df))


def find_dropped_transactions(raw_df: DataFrame) -> DataFrame:
    """Return payments neither accepted nor rejected: valid except for a null currency or status."""
    return TRANSACTIONS.dropped(TRANSACTIONS.versions.newest(raw_df))
