"""Payment features that are available before the payment's outcome is known."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.text import blank_to_null
from paylake.operators.joins import lookup_join

_NIGHT_END_HOUR = 6


def with_signals(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add customer and merchant attributes, ``log_amount`` and four 0/1 signals to clean payments.

    A signal is 0 when any of its inputs is missing.
    """
    enriched_df = lookup_join(payments, customers.drop("load_timestamp"), "customer_id")
    enriched_df = lookup_join(
        enriched_df, merchants.drop("load_timestamp"), "merchant_id"
    )
    flags = {
        "at_night": F.hour("transaction_date") < _NIGHT_END_HOUR,
        "cross_border": F.col("customer_country") != F.col("merchant_country"),
        "other_bank": blank_to_null("bank_name") != blank_to_null("customer_bank_name"),
        "other_method": F.col("payment_type") != F.col("primary_payment_method"),
    }
    signals = {name: indicator(flag) for name, flag in flags.items()}
    return enriched_df.withColumns({"log_amount": F.log1p("amount_aud"), **signals})


def indicator(condition: Column) -> Column:
    """Return 1.0 where ``condition`` is true and 0.0 where it is false or null."""
    return condition.eqNullSafe(True).cast("double")
