"""Build the silver layer from stored bronze tables."""

from collections.abc import Mapping
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame

from paylake.fraud.overview import fraud_summary
from paylake.layers import Layers
from paylake.operators.cleaning import Cleaner
from paylake.operators.frames import persisted
from paylake.plans.publishing import CHECKS, deliver
from paylake.quality import profiles
from paylake.quality.integrity import referential_integrity
from paylake.quality.reconciliation import QUALITY_SUMMARY_QUERY, QUALITY_SUMMARY_TABLES
from paylake.session import run_concurrently
from paylake.silver.customers import CUSTOMERS
from paylake.silver.logs import LATEST_EVENT_ORDER, clean_latest_logs, clean_logs
from paylake.silver.merchants import MERCHANTS
from paylake.silver.transactions import TRANSACTIONS
from paylake.sources import tables
from paylake.sources.buckets import BucketSpec
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse


class Entity(NamedTuple):
    """A cleaner with its bronze source table and its clean and reject target tables."""

    cleaner: Cleaner
    raw: Table
    clean: Table
    rejects: Table


CUSTOMER_ENTITY = Entity(
    CUSTOMERS,
    tables.BRONZE_CUSTOMER,
    tables.SILVER_CUSTOMER,
    tables.SILVER_CUSTOMER_REJECTS,
)
MERCHANT_ENTITY = Entity(
    MERCHANTS,
    tables.BRONZE_MERCHANT,
    tables.SILVER_MERCHANT,
    tables.SILVER_MERCHANT_REJECTS,
)
PAYMENT_ENTITY = Entity(
    TRANSACTIONS,
    tables.BRONZE_TRANSACTION,
    tables.SILVER_TRANSACTION,
    tables.SILVER_TRANSACTION_REJECTS,
)
ENTITIES = {
    entity.raw: entity for entity in (CUSTOMER_ENTITY, MERCHANT_ENTITY, PAYMENT_ENTITY)
}
# The version order used to deduplicate each bronze table.
VERSION_ORDERS = {
    **{
        bronze_table: entity.cleaner.versions
        for bronze_table, entity in ENTITIES.items()
    },
    tables.BRONZE_LOG: LATEST_EVENT_ORDER,
}

_CLEAN_TABLES = (
    tables.SILVER_CUSTOMER,
    tables.SILVER_MERCHANT,
    tables.SILVER_TRANSACTION,
    tables.SILVER_LOG,
)


def get_latest_versions(bronze_table: Table, df: DataFrame) -> DataFrame:
    """Return the latest row per ID in ``df``, as silver would deduplicate ``bronze_table``."""
    if bronze_table == tables.BRONZE_LOG:
        df = df.dropna(subset=["log_id", "transaction_id"])
    return VERSION_ORDERS[bronze_table].newest(df)


def clean_entity(
    warehouse: Warehouse, entity: Entity, latest_df: DataFrame | None = None
) -> None:
    """Overwrite an entity's clean and reject tables from the latest versions of its raw rows.

    If ``latest_df`` is not given, the raw rows are deduplicated once and cached for both writes.
    """
    cleaner = entity.cleaner
    buckets = BucketSpec.if_large(
        warehouse.spark, cleaner.key, warehouse.path(entity.raw)
    )
    with ExitStack() as stack:
        if latest_df is None:
            raw_df = warehouse.read(entity.raw)
            latest_df = stack.enter_context(persisted(cleaner.versions.newest(raw_df)))
        # The first write populates the cache. Concurrent writes would both miss it and recompute.
        warehouse.replace(entity.clean, cleaner.accepted(latest_df), buckets=buckets)
        # Rejects are rare, so rebalance to avoid writing one small file per partition.
        warehouse.replace(entity.rejects, cleaner.rejected(latest_df).hint("rebalance"))


def store_silver(
    warehouse: Warehouse,
    only_stale: bool = False,
    latest_by_table: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Overwrite the four clean tables and the three reject tables.

    With ``only_stale``, tables that are up to date or missing a stored source are skipped.
    Large clean tables are bucketed to preserve the partitioning from deduplication, so later joins
    between payments and logs need no shuffle. A bronze table is not deduplicated again if
    ``latest_by_table`` contains its :func:`get_latest_versions` result.
    """
    latest_by_table = latest_by_table or {}

    def should_rebuild(*targets: Table) -> bool:
        sources_exist = all(map(warehouse.has, tables.SOURCES[targets[0]]))
        return not only_stale or (
            sources_exist and not all(map(warehouse.is_current, targets))
        )

    def refresh_entity(entity: Entity) -> None:
        if should_rebuild(entity.clean, entity.rejects):
            clean_entity(warehouse, entity, latest_by_table.get(entity.raw))

    def refresh_payments_then_logs() -> None:
        refresh_entity(PAYMENT_ENTITY)
        if should_rebuild(tables.SILVER_LOG):
            raw_logs, payments = map(warehouse.read, tables.SOURCES[tables.SILVER_LOG])
            buckets = warehouse.buckets(tables.SILVER_TRANSACTION)
            if tables.BRONZE_LOG in latest_by_table:
                logs = clean_latest_logs(latest_by_table[tables.BRONZE_LOG], payments)
            else:
                logs = clean_logs(raw_logs, payments)
            warehouse.replace(tables.SILVER_LOG, logs, buckets=buckets)

    run_concurrently(
        warehouse.spark,
        refresh_payments_then_logs,
        lambda: refresh_entity(CUSTOMER_ENTITY),
        lambda: refresh_entity(MERCHANT_ENTITY),
    )


def publish_silver(warehouse: Warehouse, layers: Layers | None = None) -> None:
    """Publish the silver views, profiles and check results. Failed checks are non-blocking.

    Only the checks read the given ``layers``, since views and profiles may outlive them.
    """
    stored_layers = Layers(warehouse.spark, warehouse)
    layers = layers or stored_layers
    run_concurrently(
        warehouse.spark,
        lambda: deliver(
            warehouse,
            CHECKS,
            referential_integrity=lambda: referential_integrity(layers),
            fraud_summary=lambda: fraud_summary(layers.payments),
        ),
        lambda: _publish_views(warehouse),
        lambda: _register_profile_views(stored_layers),
    )


def _publish_views(warehouse: Warehouse) -> None:
    for table in _CLEAN_TABLES:
        view = Table(table.layer, f"v_{table.name}")
        warehouse.publish_view(view, "SELECT * FROM {table}", table=table)
    warehouse.publish_view(
        tables.QUALITY_SUMMARY_VIEW, QUALITY_SUMMARY_QUERY, **QUALITY_SUMMARY_TABLES
    )


def _register_profile_views(layers: Layers) -> None:
    session_views = {
        "customer_issues": profiles.customer_issues(layers.raw_customers),
        "merchant_issues": profiles.merchant_issues(layers.raw_merchants),
        "transaction_issues": profiles.transaction_issues(layers.raw_payments),
        "log_issues": profiles.log_issues(layers.raw_logs, layers.payments),
    }
    for name, profile in session_views.items():
        profile.createOrReplaceTempView(name)
