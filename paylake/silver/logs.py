"""Deduplication and standardization of payment processing logs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.text import conform_code, fill_blank, normalize_code
from paylake.operators.joins import one_to_one_join
from paylake.operators.versions import VersionOrder
from paylake.sources import schemas

LATEST_EVENT_ORDER = VersionOrder(
    schemas.LOG,
    "transaction_id",
    undated_is_newest=True,
    clocks=("event_time", "load_timestamp"),
)

# Deduplication key: raw rows that match on these columns are repeated loads of the same event.
EVENT_KEYS = [name for name in schemas.LOG.names if name != schemas.LOAD_TIMESTAMP]


@cache
def _standardized_text_columns() -> dict[str, Column]:
    return {
        "event_type": conform_code(
            normalize_code("event_type"), domain.EVENT_TYPES, domain.OTHER
        ),
        "error_code": fill_blank(normalize_code("error_code")),
        "error_message": fill_blank(F.trim("error_message")),
        "system_component": normalize_code("system_component"),
    }


def standardize_logs(raw_df: DataFrame) -> DataFrame:
    """Standardize the log text columns. A missing error code or message becomes ``NONE``."""
    return raw_df.withColumns(_standardized_text_columns())


def deduplicate_events(raw_df: DataFrame) -> DataFrame:
    """Deduplicate log events across loads, then standardize them."""
    return standardize_logs(raw_df.select(*EVENT_KEYS).distinct())


def filter_to_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter ``df``, which must be unique by transaction ID, to rows that match ``payments``.

    The inner join is intentional. Spark may push a semi join below the step that reduces the
    logs to one row per payment, which would send all events for a hot key to one task.
    """
    joined_df = one_to_one_join(df, payments.select("transaction_id"), "transaction_id")
    return joined_df.select(*df.columns)


def clean_logs(raw_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the standardized latest event per clean payment, ignoring rows with a null log ID."""
    return clean_latest_logs(
        LATEST_EVENT_ORDER.newest(raw_df.where(F.isnotnull("log_id"))), payments
    )


def clean_latest_logs(latest_logs: DataFrame, payments: DataFrame) -> DataFrame:
    """Like :func:`clean_logs`, for raw logs already reduced to the latest event per payment."""
    return standardize_logs(filter_to_payments(latest_logs, payments))
