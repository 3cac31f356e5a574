"""Schemas of the input tables. All columns are nullable, and IDs may be duplicated."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_TIMESTAMP = "load_timestamp"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MERCHANT = _build_schema(
    merchant_id=StringType(),
    merchant_name=StringType(),
    merchant_country=StringType(),
    merchant_category_code=LongType(),
    processing_tier=StringType(),
    merchant_account_status=StringType(),
    merchant_risk_level=StringType(),
    merchant_bank_name=StringType(),
    registration_date=DateType(),
    load_timestamp=TimestampNTZType(),
)

CUSTOMER = _build_schema(
    customer_id=LongType(),
    customer_age=LongType(),
    customer_country=StringType(),
    primary_payment_method=StringType(),
    account_status=StringType(),
    risk_score=LongType(),
    uses_twofactor_auth=BooleanType(),
    account_created_date=DateType(),
    customer_bank_name=StringType(),
    load_timestamp=TimestampNTZType(),
)

# Despite its name, amount_usd is the amount in the payment's own currency.
TRANSACTION = _build_schema(
    transaction_id=StringType(),
    merchant_id=StringType(),
    customer_id=LongType(),
    transaction_date=TimestampNTZType(),
    amount_usd=DoubleType(),
    currency=StringType(),
    payment_type=StringType(),
    transaction_status=StringType(),
    bank_name=StringType(),
    load_timestamp=TimestampNTZType(),
)

LOG = _build_schema(
    log_id=StringType(),
    transaction_id=StringType(),
    event_time=TimestampNTZType(),
    event_type=StringType(),
    error_code=StringType(),
    error_message=StringType(),
    system_component=StringType(),
    load_timestamp=TimestampNTZType(),
)

MANUAL_TRANSACTION = StructType(
    [field for field in TRANSACTION if field.name != LOAD_TIMESTAMP]
)

CUSTOMER_INTAKE = _build_schema(
    customer_id=LongType(),
    customer_age=StringType(),
    customer_country=StringType(),
    account_status=StringType(),
    risk_score=StringType(),
    primary_payment_method=StringType(),
    uses_twofactor_auth=StringType(),
    account_created_date=StringType(),
    load_timestamp=TimestampNTZType(),
    customer_bank_name=StringType(),
)

TRANSACTION_FEED = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    raw_line=StringType(),
)

FX_QUOTE = _build_schema(
    currency=StringType(),
    quote_date=DateType(),
    rate_to_aud=DecimalType(12, 6),
    load_timestamp=TimestampNTZType(),
)

INPUT_SCHEMAS = {
    "bronze_merchant": MERCHANT,
    "bronze_customer": CUSTOMER,
    "bronze_transaction": TRANSACTION,
    "bronze_log": LOG,
    "manual_transaction": MANUAL_TRANSACTION,
    "customer_intake": CUSTOMER_INTAKE,
    "transaction_feed": TRANSACTION_FEED,
    "fx_quote": FX_QUOTE,
}
