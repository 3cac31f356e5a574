"""Named queries of the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from paylake.gold import star
from paylake.layers import Layers
from paylake.plans.gold import store_fact
from paylake.sources import tables
from paylake.sources.warehouse import Warehouse


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema's customer dimension."""
    dim_df = star.dim_customer(Layers(spark, data_dir).customers)
    return Warehouse(spark, target).replace(tables.GOLD_CUSTOMER, dim_df)


def dim_merchant(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema's merchant dimension."""
    dim_df = star.dim_merchant(Layers(spark, data_dir).merchants)
    return Warehouse(spark, target).replace(tables.GOLD_MERCHANT, dim_df)


def dim_log_agg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema's log summary, which flags errors and fraud detections per payment."""
    dim_df = star.dim_log_agg(Layers(spark, data_dir).logs)
    return Warehouse(spark, target).replace(tables.GOLD_LOG_AGG, dim_df)


def fact_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema's payment fact table, partitioned by month."""
    fact_df = store_fact(Warehouse(spark, target), Layers(spark, data_dir).payments)
    return fact_df.drop(star.MONTH_PARTITION)


def transactions_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per payment, with customer, merchant and log attributes."""
    layers = Layers(spark, data_dir)
    return star.transactions_analytics(
        layers.fact, layers.dim_customer, layers.dim_merchant, layers.dim_log_agg
    )
