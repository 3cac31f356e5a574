"""Refresh the materialized dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame

from paylake.domain import LOOKBACK_CHOICES
from paylake.fraud.customers import customer_fraud_bands, top_fraud_customers
from paylake.gold.star import recent
from paylake.layers import Layers
from paylake.operators.frames import persisted
from paylake.plans.publishing import DASHBOARD, deliver
from paylake.reports import dashboard
from paylake.sources import tables
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

HEADLINE = Table(DASHBOARD, "headline_kpis")


def refresh_dashboard(
    warehouse: Warehouse, layers: Layers, as_of: date, days: int
) -> DataFrame:
    """Overwrite all dashboard datasets for one lookback period and return the headline KPIs.

    The period is read once from the gold tables of ``layers`` and cached, so all datasets are
    consistent.
    """
    if days not in LOOKBACK_CHOICES:
        raise ValueError(
            f"the dashboard's lookback is one of {LOOKBACK_CHOICES}, not {days}"
        )
    for table in filter(layers.warehouse.has, (tables.GOLD_FACT, tables.GOLD_CUSTOMER)):
        layers.warehouse.forget_cached(table)
    required_columns = ("customer_id", "transaction_status", "is_fraud", "amount_aud")
    with persisted(
        recent(layers.fact, as_of, days).select(*required_columns)
    ) as period_df:
        fraud_bands = customer_fraud_bands(period_df)
        deliver(
            warehouse,
            DASHBOARD,
            headline_kpis=lambda: dashboard.headline_kpis(period_df),
            outcome_split=lambda: dashboard.summarize_by_outcome(period_df),
            revenue_impact=lambda: dashboard.compute_revenue_impact(period_df),
            country_failure_ranking=lambda: dashboard.country_failure_ranking(
                period_df, layers.dim_customer
            ),
            customer_fraud_bands=lambda: fraud_bands,
            top_fraud_customers=lambda: top_fraud_customers(fraud_bands),
        )
    return warehouse.read(HEADLINE)
