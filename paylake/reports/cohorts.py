"""Customer retention by sign-up cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import from_cents
from paylake.functions.ratios import percent
from paylake.functions.times import month_start
from paylake.gold.measures import filter_dated_payments, is_approved, aggregate_measures
from paylake.gold.star import DATE_KEY


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each monthly cohort's customers with an approved payment n months after sign-up."""
    customer_cohorts = customers.where(F.isnotnull("account_created_date")).select(
        "customer_id", month_start("account_created_date").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    approved_df = filter_dated_payments(fact).where(is_approved())
    return (
        aggregate_measures(
            approved_df, "customer_id", month_start(DATE_KEY).alias("month")
        )
        .join(customer_cohorts, "customer_id")
        .withColumn(
            "month_offset", F.months_between("month", "cohort_month").cast("int")
        )
        .where("month_offset >= 0")
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            from_cents("cents").alias("approved_aud"),
        )
    )
