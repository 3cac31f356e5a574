"""FX revaluation of payments from fixed booking rates to market rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.money import convert_currency, from_cents, to_cents
from paylake.functions.text import normalize_code
from paylake.functions.times import month_start
from paylake.gold.measures import filter_dated_payments
from paylake.operators.joins import lookup_join
from paylake.operators.versions import first_per_key


def get_latest_valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded positive rate for each supported currency and date."""
    quotes = raw_df.withColumn("currency", normalize_code("currency")).where(
        F.col("currency").isin(*domain.CURRENCIES)
        & F.isnotnull("quote_date")
        & (F.col("rate_to_aud") > 0)
    )
    latest_first = [F.desc_nulls_last("load_timestamp"), F.asc("rate_to_aud")]
    return first_per_key(quotes, ["currency", "quote_date"], latest_first)


def with_market_rate(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``market_rate``: the latest quote on or before the payment date, regardless of age.

    Quotes are forward-filled to daily rates, turning the as-of join into an equi-join against at
    most one row per currency and day. The last quote applies to all later dates.
    """
    next_date = F.lead("quote_date").over(
        Window.partitionBy("currency").orderBy("quote_date")
    )
    daily_rates = quotes.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "quote_date")
    ).select(
        "currency",
        F.explode(F.sequence("quote_date", "until")).alias("rate_date"),
        F.col("rate_to_aud").alias("market_rate"),
    )
    # Safe to broadcast: one row per supported currency.
    last_quote_dates = F.broadcast(
        quotes.groupBy("currency").agg(F.max("quote_date").alias("last"))
    )
    rate_date = F.least(F.col("transaction_date").cast("date"), "last")
    keyed_payments = lookup_join(payments, last_quote_dates, "currency").withColumn(
        "rate_date", rate_date
    )
    return lookup_join(keyed_payments, daily_rates, ["currency", "rate_date"]).drop(
        "last", "rate_date"
    )


def compute_fx_revaluation(payments: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Sum booked and revalued AUD by currency and month. Unquoted payments use the booked value."""
    revalued_amount = F.coalesce(
        convert_currency("amount_usd", "market_rate"), "amount_aud"
    )
    booked_cents = F.sum(to_cents("amount_aud"))
    revalued_cents = F.sum(to_cents(revalued_amount))
    return (
        with_market_rate(
            filter_dated_payments(payments), get_latest_valid_quotes(raw_quotes)
        )
        .groupBy("currency", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count("market_rate").alias("quoted_count"),
            from_cents(booked_cents).alias("booked_aud"),
            from_cents(revalued_cents).alias("revalued_aud"),
            from_cents(revalued_cents - booked_cents).alias("difference_aud"),
        )
    )
