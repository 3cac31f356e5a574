"""Corrections to a stored warehouse.

Bronze rows are immutable. A correction is appended as a newer version, and the entity is then
reprocessed with the standard cleaning rules.
"""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.times import timestamp_literal
from paylake.operators.cleaning import CLEAN, DROPPED
from paylake.operators.joins import lookup_join, semi_join, anti_join
from paylake.plans.ingest import ingest_feed
from paylake.plans.silver import CUSTOMER_ENTITY, PAYMENT_ENTITY, Entity, store_silver
from paylake.silver.customers import parse_intake
from paylake.silver.transactions import TRANSACTIONS, transaction_rejects
from paylake.sources import loads, schemas, scratch
from paylake.sources.inputs import read_input, with_load_time
from paylake.sources.tables import REPLAYED_REJECTS
from paylake.sources.warehouse import Warehouse


def append_versions(warehouse: Warehouse, entity: Entity, df: DataFrame) -> None:
    """Append raw rows to an entity's bronze table by column name, and refresh stale silver tables.

    Silver logs are added or removed along with their payments. The append is idempotent.
    """
    loads.append_once(warehouse, entity.raw, df, loads.compute_load_fingerprint(df))
    store_silver(warehouse, only_stale=True)


def append_manual_transactions(
    warehouse: Warehouse, manual_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Load manually entered payments and return the cleaning outcome for each submitted ID."""
    append_versions(warehouse, PAYMENT_ENTITY, with_load_time(manual_df, load_time))
    version_counts = _count_versions(warehouse, PAYMENT_ENTITY, manual_df)
    clean_columns = ["transaction_status", "payment_type", "amount_aud"]
    return _with_outcome(warehouse, PAYMENT_ENTITY, version_counts, clean_columns)


def append_customer_intake(warehouse: Warehouse, intake_df: DataFrame) -> DataFrame:
    """Load customer intake forms and return the cleaning outcome for each submitted ID."""
    append_versions(warehouse, CUSTOMER_ENTITY, parse_intake(intake_df))
    version_counts = _count_versions(warehouse, CUSTOMER_ENTITY, intake_df)
    return _with_outcome(
        warehouse, CUSTOMER_ENTITY, version_counts, ["account_status", "risk_score"]
    )


def append_deliveries(warehouse: Warehouse, data_dir: str, load_time: datetime) -> None:
    """Idempotently append the feed, manual entries and intake forms in ``data_dir`` to bronze."""
    spark = warehouse.spark
    ingest_feed(warehouse, read_input(spark, data_dir, "transaction_feed"))
    manual_df = with_load_time(
        read_input(spark, data_dir, "manual_transaction"), load_time
    )
    intake_df = parse_intake(read_input(spark, data_dir, "customer_intake"))
    for entity, df in ((PAYMENT_ENTITY, manual_df), (CUSTOMER_ENTITY, intake_df)):
        loads.append_once(warehouse, entity.raw, df, loads.compute_load_fingerprint(df))


def replay_repaired_rejects(warehouse: Warehouse, load_time: datetime) -> DataFrame:
    """Replay payments that were rejected only for lowercase letters in their currency code.

    The repaired rows are materialized before they are appended, both as an audit trail and because
    the append modifies their source table.
    """
    repaired_df = (
        transaction_rejects(warehouse.read(PAYMENT_ENTITY.raw))
        .where(F.col("reject_reason") == "CURRENCY_INVALID")
        .withColumn("raw_currency", F.col("currency"))
        .withColumn(
            "currency", F.translate("raw_currency", ascii_lowercase, ascii_uppercase)
        )
        .where(~TRANSACTIONS.breaks["CURRENCY_INVALID"])
    )
    replayed_df = warehouse.replace(
        REPLAYED_REJECTS, with_load_time(repaired_df, load_time)
    )
    # A repair outranked by a null-timestamp version is generated again, but is already in bronze.
    columns = schemas.TRANSACTION.names
    is_same_load = F.col(schemas.LOAD_TIMESTAMP) == timestamp_literal(load_time)
    existing_df = warehouse.read(PAYMENT_ENTITY.raw).where(is_same_load)
    append_versions(
        warehouse,
        PAYMENT_ENTITY,
        scratch.spill(anti_join(replayed_df, existing_df, columns)),
    )
    ids_df = replayed_df.select("transaction_id", "raw_currency")
    return _with_outcome(warehouse, PAYMENT_ENTITY, ids_df, ["currency", "amount_aud"])


def _count_versions(
    warehouse: Warehouse, entity: Entity, submitted_df: DataFrame
) -> DataFrame:
    """Count bronze rows per submitted ID. Grouping, unlike a join, combines duplicates map-side."""
    key = entity.cleaner.key
    stored_df = warehouse.read(entity.raw).select(key, F.lit(True).alias("stored"))
    return scratch.spill(
        stored_df.union(submitted_df.select(key, F.lit(False)))
        .groupBy(key)
        .agg(
            F.count_if("stored").alias("versions"), F.every("stored").alias("untouched")
        )
        .where("NOT untouched")
        .drop("untouched")
    )


def _with_outcome(
    warehouse: Warehouse, entity: Entity, ids_df: DataFrame, clean_columns: list[str]
) -> DataFrame:
    """Add each ID's ``outcome`` (CLEAN, a reject reason or DROPPED) and its ``clean_columns``."""
    key = entity.cleaner.key
    clean_df = warehouse.read(entity.clean).select(
        key, F.lit(CLEAN).alias("outcome"), *clean_columns
    )
    rejected_df = warehouse.read(entity.rejects).select(
        key, F.col("reject_reason").alias("outcome")
    )
    # Semi-join on the IDs first to avoid shuffling the silver tables when the ID set is small.
    outcomes_df = semi_join(
        clean_df.unionByName(rejected_df, allowMissingColumns=True), ids_df, key
    )
    return lookup_join(ids_df, outcomes_df, key).fillna({"outcome": DROPPED})
