"""Row counts and control totals for each layer."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import from_cents
from paylake.gold.measures import aggregate_measures
from paylake.layers import Layers
from paylake.operators.cleaning import Cleaner
from paylake.operators.frames import count_rows, union_all
from paylake.operators.joins import one_to_one_join
from paylake.silver.customers import CUSTOMERS
from paylake.silver.merchants import MERCHANTS
from paylake.silver.transactions import TRANSACTIONS
from paylake.sources import tables
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse


def count_bronze_rows(layers: Layers) -> DataFrame:
    """Count the rows, distinct IDs and null IDs in each bronze table."""
    raw_dfs = (
        layers.raw_merchants,
        layers.raw_customers,
        layers.raw_payments,
        layers.raw_logs,
    )
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_ids"),
            F.count_if(F.isnull(df.columns[0])).alias("null_ids"),
        )
        for table, df in zip(tables.BRONZE, raw_dfs)
    )


def compute_log_coverage(layers: Layers) -> DataFrame:
    """Return the raw log row count and the number of distinct raw payment IDs."""
    return layers.raw_payments.agg(
        F.count_distinct("transaction_id").alias("txn_rows")
    ).select(_row_count_subquery(layers.raw_logs).alias("log_rows"), "txn_rows")


def summarize_daily_log_loads(raw_logs: DataFrame) -> DataFrame:
    """Return the row count, distinct log ID count and event time range for each load date."""
    return raw_logs.groupBy(
        F.col("load_timestamp").cast("date").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("log_id").alias("distinct_log_ids"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def silver_counts(layers: Layers) -> DataFrame:
    """Count clean and rejected rows per entity. Logs have no reject table, so that count is null.

    Stored tables are counted directly. Otherwise each entity is deduplicated once for all counts.
    """
    if not any(map(layers.warehouse.has, tables.SILVER)):
        return _count_clean_and_rejected_rows(layers)
    entities = {
        "CUSTOMERS": (layers.customers, _row_count_subquery(layers.customer_rejects)),
        "MERCHANTS": (layers.merchants, _row_count_subquery(layers.merchant_rejects)),
        "TRANSACTIONS": (layers.payments, _row_count_subquery(layers.payment_rejects)),
        "LOGS": (layers.logs, F.lit(None)),
    }
    return union_all(
        count_rows(clean_df, "clean_rows", entity=entity).withColumn(
            "reject_rows", reject_count
        )
        for entity, (clean_df, reject_count) in entities.items()
    )


def gold_counts(layers: Layers) -> DataFrame:
    """Return the row count and type (fact or dimension) of each star schema table."""
    star_tables = (
        (tables.GOLD_CUSTOMER, layers.dim_customer, "Dimension"),
        (tables.GOLD_MERCHANT, layers.dim_merchant, "Dimension"),
        (tables.GOLD_LOG_AGG, layers.dim_log_agg, "Dimension"),
        (tables.GOLD_FACT, layers.fact, "Fact"),
    )
    row_counts = union_all(
        count_rows(df, "row_count", table_name=table.name).withColumn(
            "table_type", F.lit(table_type)
        )
        for table, df, table_type in star_tables
    )
    return row_counts.orderBy("table_type", "table_name")


def count_warehouse_rows(
    warehouse: Warehouse,
    tables_to_count: Iterable[Table] = (*tables.BRONZE, *tables.SILVER, *tables.GOLD),
) -> DataFrame:
    """Count the rows in each given table, defaulting to all tables written by a refresh."""
    return union_all(
        count_rows(
            warehouse.read(table), "row_count", layer=table.layer, table_name=table.name
        )
        for table in tables_to_count
    )


def compute_fact_control_totals(fact: DataFrame) -> DataFrame:
    """Return one row of control totals for the fact table. Revenue includes failed payments."""
    return aggregate_measures(fact).select(
        F.lit("Data Quality Summary").alias("check_name"),
        F.zeroifnull("payments").alias("total_transactions"),
        F.col("frauds").alias("fraud_count"),
        F.col("approved").alias("approved_count"),
        F.col("failed").alias("failed_count"),
        from_cents("cents").alias("total_revenue_aud"),
    )


def summarize_gold_build(layers: Layers) -> DataFrame:
    """Return a one-row gold build summary with table row counts and the total payment amount."""
    return aggregate_measures(layers.fact).select(
        F.lit("=== GOLD LAYER BUILD COMPLETE ===").alias("status"),
        _row_count_subquery(layers.dim_customer).alias("customers"),
        _row_count_subquery(layers.dim_merchant).alias("merchants"),
        _row_count_subquery(layers.dim_log_agg).alias("log_aggregations"),
        F.zeroifnull("payments").alias("transactions"),
        from_cents("cents").alias("total_revenue_aud"),
    )


def _count_clean_and_rejected_rows(layers: Layers) -> DataFrame:
    def validate_latest(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
        return cleaner.versions.newest(raw_df).select(
            cleaner.key, cleaner.is_valid.alias("valid")
        )

    def count_by_validity(
        df: DataFrame, entity: str, *extra_row_exprs: str
    ) -> DataFrame:
        row_exprs = [
            f"'{entity}', count_if(valid), count_if(NOT valid)",
            *extra_row_exprs,
        ]
        counts = F.expr(
            f"array({', '.join(f'struct({row_expr})' for row_expr in row_exprs)})"
        )
        return df.agg(counts.alias("counts")).select(F.inline("counts"))

    # A clean payment with any logs has exactly one clean log, so the logs need no ranking.
    log_counts = (
        layers.raw_logs.where(F.isnotnull("log_id")).groupBy("transaction_id").count()
    )
    payments = one_to_one_join(
        validate_latest(TRANSACTIONS, layers.raw_payments),
        log_counts,
        "transaction_id",
        "left",
    )
    counts = [
        count_by_validity(
            validate_latest(CUSTOMERS, layers.raw_customers), "CUSTOMERS"
        ),
        count_by_validity(
            validate_latest(MERCHANTS, layers.raw_merchants), "MERCHANTS"
        ),
        count_by_validity(
            payments, "TRANSACTIONS", "'LOGS', count_if(valid AND count > 0), NULL"
        ),
    ]
    return union_all(counts).toDF("entity", "clean_rows", "reject_rows")


def _row_count_subquery(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()
