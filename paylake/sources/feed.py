"""Line-level parsing of the payment CSV feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import parsing
from paylake.sources import schemas

HEADER = "HEADER"
BAD_SHAPE = "BAD_SHAPE"
BAD_VALUE = "BAD_VALUE"
LOADED = "LOADED"

_FIELDS = schemas.MANUAL_TRANSACTION.names
_FIELD_PARSERS = {
    "customer_id": parsing.try_integer,
    "transaction_date": parsing.try_timestamp,
    "amount_usd": parsing.try_amount,
}


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add each line's parse ``outcome`` and, for LOADED lines, the raw ``payment`` struct.

    Only the line format is validated. Business rules are applied later, in the silver layer.
    """
    raw_fields = {
        name: parsing.unquote_csv_field(F.col("fields")[position])
        for position, name in enumerate(_FIELDS)
    }
    parsed_fields = [
        (
            _FIELD_PARSERS[name](F.col(name)).alias(name)
            if name in _FIELD_PARSERS
            else name
        )
        for name in _FIELDS
    ]
    parse_failures = [
        F.isnotnull(name) & F.isnull(f"payment.{name}") for name in _FIELD_PARSERS
    ]
    outcome = (
        F.when(F.col("raw_line") == ",".join(_FIELDS), HEADER)
        .when(F.isnull("fields"), BAD_SHAPE)
        .when(F.greatest(*parse_failures), BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        lines.withColumn(
            "fields", parsing.split_csv_line(F.col("raw_line"), len(_FIELDS))
        )
        .withColumns(raw_fields)
        .withColumn(
            "payment",
            F.struct(*parsed_fields, F.col("received_at").alias("load_timestamp")),
        )
        .withColumn("outcome", outcome)
        .withColumn("payment", F.when(F.col("outcome") == LOADED, F.col("payment")))
        .select(*lines.columns, "outcome", "payment")
    )
