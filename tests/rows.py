"""Builders of valid raw rows. All names, banks and ids are made up for the tests."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylake.silver.transactions import clean_transactions
from paylake.sources.schemas import INPUT_SCHEMAS

NOON = datetime(2025, 6, 15, 12)


def at(**offset):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def customer(customer_id=1, **changes):
    return {
        "customer_id": customer_id,
        "customer_age": 40,
        "customer_country": "AU",
        "primary_payment_method": "PAYPAL",
        "account_status": "ACTIVE",
        "risk_score": 500,
        "uses_twofactor_auth": True,
        "account_created_date": date(2024, 1, 10),
        "customer_bank_name": "Alder Bank",
        "load_timestamp": NOON,
    } | changes


def merchant(merchant_id="M1", **changes):
    return {
        "merchant_id": merchant_id,
        "merchant_name": "Pebble Cafe",
        "merchant_country": "AU",
        "merchant_category_code": 5500,
        "processing_tier": "BASIC",
        "merchant_account_status": "ACTIVE",
        "merchant_risk_level": "LOW",
        "merchant_bank_name": "Birch Mutual",
        "registration_date": date(2023, 5, 1),
        "load_timestamp": NOON,
    } | changes


def payment(transaction_id="T1", **changes):
    return {
        "transaction_id": transaction_id,
        "merchant_id": "M1",
        "customer_id": 1,
        "transaction_date": NOON,
        "amount_usd": 10.0,
        "currency": "AUD",
        "payment_type": "PAYPAL",
        "transaction_status": "APPROVED",
        "bank_name": "Alder Bank",
        "load_timestamp": NOON,
    } | changes


def fraud(transaction_id="T1", **changes):
    return payment(transaction_id, transaction_status="FRAUD_DETECTED", **changes)


def log(log_id="L1", **changes):
    return {
        "log_id": log_id,
        "transaction_id": "T1",
        "event_time": NOON,
        "event_type": "COMPLETION",
        "error_code": None,
        "error_message": None,
        "system_component": "GATEWAY",
        "load_timestamp": NOON,
    } | changes


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the input schema for ``table_name``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def clean_payments(spark, rows):
    return clean_transactions(create_input_df(spark, "bronze_transaction", rows))


def write_inputs(folder: Path, **rows_by_table) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
