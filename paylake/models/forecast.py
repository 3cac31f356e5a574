"""Forecast daily payment counts as the recent weekly level times a day-of-week seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.gold.measures import filter_dated_payments
from paylake.sources import scratch

# Percentile weights must be integers, so scale them to give the latest week about this weight.
_WEIGHT_SCALE = 2**40


def forecast_volume(
    payments: DataFrame,
    start: date,
    days: int = 28,
    level_half_life: float = 2,
    seasonal_half_life: float = 12,
) -> DataFrame:
    """Return forecast and actual daily payment counts per currency for ``days`` from ``start``.

    The forecast uses only payments dated before ``start``. Level and seasonality are weighted
    medians over all earlier weeks, so both are robust to a single sale day or outage. Weights decay
    exponentially, with half-lives in weeks: the level drifts and needs a short half-life, while
    seasonality is stable.
    """
    if days < 1:
        raise ValueError(f"a forecast covers at least one day, not {days}")
    day = F.col("transaction_date").cast("date").alias("day")
    daily_counts = scratch.checkpoint(
        filter_dated_payments(payments).groupBy("currency", day).count()
    )
    currencies = (
        daily_counts.where(F.col("day") < start)
        .groupBy("currency")
        .agg(F.min("day").alias("first_day"))
    )
    history = _fill_missing_dates(
        currencies, daily_counts, F.col("first_day"), start - timedelta(days=1)
    )
    weekday_forecast = _forecast_by_weekday(
        history, start, level_half_life, seasonal_half_life
    )
    horizon = _fill_missing_dates(
        currencies, daily_counts, F.lit(start), start + timedelta(days=days - 1)
    )
    return horizon.join(weekday_forecast, ["currency", "weekday"], "left").select(
        "currency",
        F.col("day").alias("forecast_date"),
        F.col("count").alias("actual_count"),
        F.zeroifnull("expected").alias("forecast_count"),
    )


def _fill_missing_dates(
    currencies: DataFrame, daily_counts: DataFrame, start: Column, end: date
) -> DataFrame:
    """Return each currency's count for every date in ``[start, end]``, filling gaps with 0."""
    return (
        currencies.select(
            "currency", F.explode(F.sequence(start, F.lit(end))).alias("day")
        )
        .join(daily_counts, ["currency", "day"], "left")
        .withColumns({"count": F.zeroifnull("count"), "weekday": F.weekday("day")})
    )


def _forecast_by_weekday(
    history: DataFrame, start: date, level_half_life: float, seasonal_half_life: float
) -> DataFrame:
    """Compute the ``expected`` payment count for each currency and weekday."""
    weeks_back = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    level = _decay_weighted_median(F.col("week_mean"), level_half_life)
    seasonal_factor = _decay_weighted_median(
        F.try_divide("count", "week_mean"), seasonal_half_life
    )
    return (
        history.withColumn("weeks_back", weeks_back)
        .withColumn(
            "week_mean",
            F.avg("count").over(Window.partitionBy("currency", "weeks_back")),
        )
        .groupBy("currency", "weekday")
        .agg((level * seasonal_factor).alias("expected"))
    )


def _decay_weighted_median(value: Column, half_life: float) -> Column:
    weight = 1 + F.floor(_WEIGHT_SCALE * F.pow(0.5, F.col("weeks_back") / half_life))
    return F.percentile(value, 0.5, weight)
