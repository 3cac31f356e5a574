"""Named queries for reports and dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paylake.domain import DEFAULT_AS_OF, DEFAULT_LOOKBACK
from paylake.gold.star import recent
from paylake.layers import Layers
from paylake.reports import cohorts, dashboard, merchants, revaluation
from paylake.sources.inputs import read_input


def top_merchants_by_lost_revenue(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top merchants by revenue lost to failed payments, per country and month."""
    layers = Layers(spark, data_dir)
    return merchants.top_merchants_by_lost_revenue(
        layers.fact, layers.dim_merchant, limit
    )


def merchant_rolling_failures(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return rolling failure and fraud rates per merchant and day."""
    return merchants.merchant_rolling_failures(Layers(spark, data_dir).fact, days)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that makes a payment in each later month."""
    layers = Layers(spark, data_dir)
    return cohorts.cohort_retention(layers.fact, layers.dim_customer)


def fx_revaluation(
    spark: SparkSession, data_dir: str, quotes_dir: str | None = None
) -> DataFrame:
    """Compare revenue at the fixed booking rates with its value at daily market rates.

    Quotes are read from ``quotes_dir``, which defaults to ``data_dir``.
    """
    quotes = read_input(spark, quotes_dir or data_dir, "fx_quote")
    return revaluation.compute_fx_revaluation(Layers(spark, data_dir).payments, quotes)


def headline_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return success rate, approved revenue, failure and fraud KPIs for any lookback period."""
    return dashboard.headline_kpis(recent(Layers(spark, data_dir).fact, as_of, days))


def kpis_by_lookback(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the headline KPIs for each of the dashboard's lookback periods."""
    return dashboard.compute_kpis_by_lookback(Layers(spark, data_dir).fact, as_of)


def kpi_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return the headline KPIs by day, week and month over a lookback period."""
    return dashboard.kpi_trend(recent(Layers(spark, data_dir).fact, as_of, days))


def outcome_split(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return the count and value of approved and failed payments over a lookback period."""
    return dashboard.summarize_by_outcome(
        recent(Layers(spark, data_dir).fact, as_of, days)
    )


def revenue_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return the revenue gained and lost over a lookback period."""
    return dashboard.compute_revenue_impact(
        recent(Layers(spark, data_dir).fact, as_of, days)
    )


def country_failure_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Rank customer countries by failures over a lookback period, broken down by category."""
    layers = Layers(spark, data_dir)
    return dashboard.country_failure_ranking(
        recent(layers.fact, as_of, days), layers.dim_customer
    )
