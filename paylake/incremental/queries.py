"""Named incremental jobs.

Each job bootstraps its result from rows loaded before ``cutoff``, unless ``target`` already holds
it, then merges the remaining rows and reports the changes. Jobs are idempotent: a rerun or restart
returns the same report and makes no further changes. Without a ``target``, the warehouse is created
in a scratch directory.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.times import timestamp_literal
from paylake.incremental.totals import DailyTotals
from paylake.layers import Layers
from paylake.plans.silver import (
    CUSTOMER_ENTITY,
    MERCHANT_ENTITY,
    PAYMENT_ENTITY,
    Entity,
)
from paylake.session import map_concurrently
from paylake.sources import tables
from paylake.sources.loads import compute_load_fingerprint
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2025, 6, 1)


def restate_daily_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge the latest loads into the stored daily totals and return the change for each date."""
    totals = DailyTotals(spark, Warehouse(spark, target).path(tables.DAILY_TOTALS))
    for batch in _split_at_cutoff(Layers(spark, data_dir).raw_payments, cutoff):
        version = totals.merge(
            batch, totals.ledger.version_for(compute_load_fingerprint(batch))
        )
    return totals.restatement(version)


def _split_at_cutoff(
    raw_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = (F.col("load_timestamp") < timestamp_literal(cutoff)).eqNullSafe(
        True
    )
    return raw_df.where(is_before_cutoff), raw_df.where(~is_before_cutoff)


def _bootstrap_bronze(
    warehouse: Warehouse,
    data_dir: str,
    bronze_tables: Collection[Table],
    cutoff: datetime,
) -> dict[Table, DataFrame]:
    """Initialize missing bronze tables with pre-cutoff rows and return each table's increment."""

    def bootstrap_table(table: Table) -> DataFrame:
        initial, increment = _split_at_cutoff(
            Layers(warehouse.spark, data_dir).raw(table.name), cutoff
        )
        if not warehouse.has(table):
            warehouse.replace(table, initial)
        return increment

    return map_concurrently(warehouse.spark, bronze_tables, bootstrap_table)
