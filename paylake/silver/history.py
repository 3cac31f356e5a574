"""Customer history (SCD Type 2), rebuilt from raw record versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.ordered import OrderedGroups
from paylake.operators.versions import first_per_key
from paylake.silver.customers import CUSTOMERS

TRACKED_COLUMNS = (
    "customer_country",
    "account_status",
    "risk_score",
    "uses_twofactor_auth",
)


def get_customer_versions(raw_df: DataFrame) -> DataFrame:
    """Return the tracked columns per customer and load, with the load timestamp as ``valid_from``.

    Invalid and undated versions are skipped, so they neither open nor close a validity period.
    """
    valid_df = raw_df.where(F.isnotnull("load_timestamp") & CUSTOMERS.is_valid)
    deduplicated_df = first_per_key(
        valid_df, ["customer_id", "load_timestamp"], CUSTOMERS.versions.sort_order
    )
    return CUSTOMERS.accepted(deduplicated_df).select(
        "customer_id", F.col("load_timestamp").alias("valid_from"), *TRACKED_COLUMNS
    )


def build_customer_history(raw_df: DataFrame) -> DataFrame:
    """Build one row per period in which a customer's tracked columns were unchanged.

    ``valid_to`` is exclusive, and null for the current period.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    periods = (
        OrderedGroups.of(get_customer_versions(raw_df), ["customer_id"], ["valid_from"])
        .with_previous("previous", tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .with_next("valid_to", F.col("valid_from"))
    )
    return periods.rows.select(
        "customer_id",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *TRACKED_COLUMNS
    )
