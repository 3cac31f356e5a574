"""Datasets for the payments dashboard.

Unless stated otherwise, ``period_df`` is the fact table filtered to a lookback period by
:func:`paylake.gold.star.recent`.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake import domain
from paylake.functions.money import from_cents
from paylake.functions.ratios import percent
from paylake.functions.text import country_name
from paylake.functions.times import in_lookback
from paylake.gold.measures import is_approved, roll_up, aggregate_measures
from paylake.gold.star import DATE_KEY, recent
from paylake.operators.frames import union_all
from paylake.reports.revenue import GAINED, LOST

GRAINS = ("day", "week", "month")

# Maps each count column in the country ranking to its failure status.
_FAILURE_COLUMNS = {
    "declined": domain.DECLINED,
    "timed_out": domain.TIMED_OUT,
    "fraud_detected": domain.FRAUD_DETECTED,
    "error_events": domain.ERROR,
}


@cache
def kpi_columns() -> tuple[Column, ...]:
    """Return the four headline KPI expressions over aggregated measures."""
    return (
        percent("approved", "payments").alias("success_rate_pct"),
        from_cents("approved_cents").alias("approved_revenue_aud"),
        F.col("failed").alias("failure_count"),
        F.col("frauds").alias("fraud_incidents"),
    )


def headline_kpis(period_df: DataFrame) -> DataFrame:
    """Return one row of headline KPIs, all null if the period has no payments."""
    return aggregate_measures(period_df).select(*kpi_columns())


def explode_lookbacks(
    daily_df: DataFrame, as_of: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Explode each daily aggregate into one row per ``lookback_days`` period containing its date."""
    exploded_df = daily_df.withColumn(
        "lookback_days", F.explode(F.lit(list(lookbacks)))
    )
    return exploded_df.where(in_lookback(DATE_KEY, as_of, F.col("lookback_days")))


def compute_kpis_by_lookback(
    fact: DataFrame, as_of: date, lookbacks: Sequence[int] = domain.LOOKBACK_CHOICES
) -> DataFrame:
    """Compute headline KPIs for each lookback period in one pass over the full fact table."""
    daily_df = aggregate_measures(recent(fact, as_of, max(lookbacks)), DATE_KEY)
    # Placeholder rows keep a lookback period in the result even if it has no payments.
    lookbacks_df = fact.sparkSession.tvf.explode(F.lit(list(lookbacks))).toDF(
        "lookback_days"
    )
    totals_df = roll_up(
        union_all([explode_lookbacks(daily_df, as_of, lookbacks), lookbacks_df]),
        "lookback_days",
    )
    return totals_df.select("lookback_days", *kpi_columns())


def kpi_trend(period_df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute headline KPIs by day, week (starting Monday) and month."""
    if invalid_grains := set(grains) - set(GRAINS):
        raise ValueError(f"a grain is one of {GRAINS}, not {sorted(invalid_grains)}")
    period_starts = [
        F.struct(
            F.lit(grain).alias("grain"),
            (F.col(DATE_KEY) if grain == "day" else F.trunc(DATE_KEY, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    daily_df = aggregate_measures(period_df, DATE_KEY).select(
        "*", F.inline(F.array(*period_starts))
    )
    return roll_up(daily_df, "grain", "period_start").select(
        "grain", "period_start", *kpi_columns()
    )


def summarize_by_outcome(period_df: DataFrame) -> DataFrame:
    """Return the count and the revenue gained or lost for approved and failed payments."""
    outcome = F.when(is_approved(), domain.APPROVED).otherwise("FAILED")
    return aggregate_measures(period_df, outcome.alias("outcome")).select(
        "outcome",
        F.col("payments").alias("txn_count"),
        from_cents("approved_cents").alias("revenue_gained_aud"),
        from_cents("failed_cents").alias("revenue_lost_aud"),
    )


def compute_revenue_impact(period_df: DataFrame) -> DataFrame:
    """Return revenue gained and lost as two rows, or no rows if the period has no payments."""
    return (
        aggregate_measures(period_df)
        .where("payments > 0")
        .select(
            from_cents("approved_cents").alias(GAINED),
            from_cents("failed_cents").alias(LOST),
        )
        .unpivot([], [GAINED, LOST], "impact", "amount")
    )


def country_failure_ranking(period_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Count failures by customer country and status, highest first. Excludes unmatched customers."""
    countries = customers.select("customer_id", F.col("customer_country").alias("iso2"))
    status_counts = [
        F.count_if(F.col("transaction_status") == status).alias(name)
        for name, status in _FAILURE_COLUMNS.items()
    ]
    return (
        period_df.groupBy("customer_id")
        .agg(F.count_if(~is_approved()).alias("failures"), *status_counts)
        .join(countries, "customer_id")
        .groupBy("iso2")
        .agg(*[F.sum(name).alias(name) for name in ("failures", *_FAILURE_COLUMNS)])
        .withColumn("country_name", country_name("iso2"))
        .orderBy(F.desc("failures"), "iso2")
    )
