"""Build the star schema from stored silver tables and publish its reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.fraud.customers import high_risk_customers
from paylake.gold import star
from paylake.layers import Layers
from paylake.operations.logs import component_errors
from paylake.plans.publishing import CHECKS, REPORTS, deliver
from paylake.quality.counts import compute_fact_control_totals, gold_counts
from paylake.quality.integrity import gold_orphan_checks
from paylake.reports import revenue
from paylake.session import run_concurrently
from paylake.sources import tables
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

PREVIEW_ROWS = 10

STANDARD_REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "status_revenue": lambda layers: revenue.status_revenue(layers.outcome_tallies),
    "failure_breakdown": lambda layers: revenue.failure_breakdown(
        layers.outcome_tallies
    ),
    "daily_country_volume": lambda layers: revenue.daily_country_volume(
        layers.fact, layers.dim_customer
    ),
    "merchant_country_failures": lambda layers: (
        revenue.merchant_country_failures(layers.merchant_tallies, layers.dim_merchant)
    ),
    "high_risk_customers": lambda layers: high_risk_customers(
        layers.customer_tallies, layers.dim_customer
    ),
    "payment_type_performance": lambda layers: revenue.payment_type_performance(
        layers.outcome_tallies
    ),
    "component_errors": lambda layers: component_errors(
        layers.fact, layers.dim_log_agg
    ),
}


def store_fact(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Overwrite the fact table with clean ``payments``, partitioned by month and sorted by date.

    Bucketed input keeps its bucketing, which avoids a shuffle. Unbucketed input is rebalanced,
    which splits large months across tasks and coalesces small ones.
    """
    fact = star.build_partitioned_fact(payments)
    buckets = warehouse.buckets(tables.SILVER_TRANSACTION)
    if not buckets:
        fact = fact.hint("rebalance", star.MONTH_PARTITION)
    return warehouse.replace(
        tables.GOLD_FACT,
        fact,
        partition_by=star.MONTH_PARTITION,
        buckets=buckets,
        sort_by=star.DATE_KEY,
    )


def store_dimension_tables(warehouse: Warehouse) -> None:
    """Overwrite the customer and merchant dimensions."""
    run_concurrently(
        warehouse.spark,
        lambda: _store_dimension(warehouse, tables.GOLD_CUSTOMER, star.dim_customer),
        lambda: _store_dimension(warehouse, tables.GOLD_MERCHANT, star.dim_merchant),
    )


def store_payment_tables(warehouse: Warehouse) -> None:
    """Overwrite the fact table and the log summary."""
    run_concurrently(
        warehouse.spark,
        lambda: store_fact(warehouse, warehouse.read(tables.SILVER_TRANSACTION)),
        lambda: _store_dimension(warehouse, tables.GOLD_LOG_AGG, star.dim_log_agg),
    )


def store_gold(warehouse: Warehouse) -> None:
    """Overwrite all four tables of the star schema."""
    run_concurrently(
        warehouse.spark,
        lambda: store_payment_tables(warehouse),
        lambda: store_dimension_tables(warehouse),
    )


def publish_analytics_view(warehouse: Warehouse) -> None:
    """Publish the denormalized analytics view, with one row per payment."""
    warehouse.publish_view(
        tables.ANALYTICS_VIEW,
        star.ANALYTICS_QUERY,
        fact=tables.GOLD_FACT,
        customers=tables.GOLD_CUSTOMER,
        merchants=tables.GOLD_MERCHANT,
        log_summary=tables.GOLD_LOG_AGG,
    )


def build_analytics_preview(layers: Layers) -> DataFrame:
    """Return a preview of the analytics view, filtering dimensions by key to avoid shuffling them."""
    preview_rows = layers.fact.take(PREVIEW_ROWS)

    def filter_dimension(dimension: DataFrame, join_key: str) -> DataFrame:
        return dimension.where(
            F.col(join_key).isin([row[join_key] for row in preview_rows])
        )

    return star.transactions_analytics(
        layers.spark.createDataFrame(preview_rows, layers.fact.schema),
        filter_dimension(layers.dim_customer, "customer_id"),
        filter_dimension(layers.dim_merchant, "merchant_id"),
        filter_dimension(layers.dim_log_agg, "transaction_id"),
    )


def publish_gold(warehouse: Warehouse, layers: Layers | None = None) -> None:
    """Publish the analytics view, check results and a preview. Failed checks are non-blocking."""
    publish_analytics_view(warehouse)
    layers = layers or Layers(warehouse.spark, warehouse)
    deliver(
        warehouse,
        CHECKS,
        gold_orphan_checks=lambda: gold_orphan_checks(layers),
        fact_quality=lambda: compute_fact_control_totals(layers.outcome_tallies),
        gold_counts=lambda: gold_counts(layers),
        analytics_preview=lambda: build_analytics_preview(layers),
    )


def store_reports(warehouse: Warehouse, layers: Layers | None = None) -> None:
    """Write the seven standard reports built from the star schema."""
    layers = layers or Layers(warehouse.spark, warehouse)
    reports = {
        name: partial(report, layers) for name, report in STANDARD_REPORTS.items()
    }
    deliver(warehouse, REPORTS, **reports)


def _store_dimension(
    warehouse: Warehouse, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    (source,) = tables.SOURCES[table]
    warehouse.replace(
        table, transform(warehouse.read(source)), buckets=warehouse.buckets(source)
    )
