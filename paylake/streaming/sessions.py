"""Sessionization of each customer's payment attempts by inactivity gap.

``session_window`` needs a watermark, and sends all of a customer's rows to one task. Instead, time
is split into buckets (``cell``) as long as the session gap. All attempts in a bucket belong to one
session, so sessions are built from buckets, of which a customer has at most 48 a day.

A *visit* is a distinct (payment, bucket) pair. Visit counts are additive when sessions are extended
or merged, so a long session is never recounted. The streaming state identifies new visits. Only a
payment whose versions have different transaction dates can span several buckets; these rare
payments are stored, and their repeat visits are subtracted from the session's count. Each batch
reads only the stored sessions near its own date range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.times import floor_time
from paylake.operators.frames import persisted, union_all
from paylake.operators.joins import lookup_join, semi_join
from paylake.sources.keyed_table import KeyedTable
from paylake.streaming.job import StatefulJob, build_date_range_filter

_PAYMENT_KEYS = ["customer_id", "transaction_id"]
_CELL_KEYS = ["customer_id", "cell"]
_VISIT_KEYS = [*_PAYMENT_KEYS, "cell"]
_SESSION_KEYS = ["customer_id", "session_start"]

_VISIT_SCHEMA = (
    "customer_id bigint, transaction_id string, cell timestamp_ntz, day date"
)
_SESSION_SCHEMA = (
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "attempts bigint, visits bigint, first_day date, last_day date"
)


class CustomerSessions(StatefulJob):
    """Maintains customer sessions. A late-arriving attempt can extend a session or merge two."""

    inputs = ("bronze_transaction",)
    pause = timedelta(minutes=30)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lookup_keys = ["customer_id"]
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            _SESSION_KEYS,
            _SESSION_SCHEMA,
            lookup_keys,
            cluster_by="last_day",
        )
        self._recurring = KeyedTable(
            spark,
            f"{folder}/recurring",
            _VISIT_KEYS,
            _VISIT_SCHEMA,
            lookup_keys,
            cluster_by="day",
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        """Aggregate time bounds per visit and per payment. Payment rows have a null ``cell``."""
        attempts = payments.select(*_PAYMENT_KEYS, "transaction_date").dropna()
        bucket = floor_time("transaction_date", self.pause)
        arrival = F.struct(F.current_timestamp().alias("batch"), bucket.alias("cell"))
        first_arrival = F.min("sighting")
        return (
            attempts.withColumn("sighting", arrival)
            .withColumn("cell", F.explode(F.array("sighting.cell", F.lit(None))))
            .groupBy(*_VISIT_KEYS)
            .agg(
                F.min("transaction_date").alias("session_start"),
                F.max("transaction_date").alias("session_end"),
                (first_arrival["batch"] == F.max("sighting.batch")).alias("is_new"),
                first_arrival["cell"].alias("first_cell"),
            )
        )

    def digest(self, batch: DataFrame) -> DataFrame:
        """Keep all visit rows, and only the few payment rows that span multiple buckets."""
        first, last = (
            floor_time(bound, self.pause) for bound in ("session_start", "session_end")
        )
        return batch.where(F.isnotnull("cell") | (first < last))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        visits = batch.where(F.isnotnull("cell"))
        self._recurring.commit(batch_id, self._recurring_visits(batch))
        buckets = visits.groupBy(*_CELL_KEYS).agg(
            *_session_bounds(), F.count_if("is_new").alias("visits")
        )
        date_filter = build_date_range_filter(
            visits.select(_to_date("cell")), "first_day", "last_day", margin=1
        )
        existing = self.sessions.find(
            visits.select("customer_id").distinct(), batch_id, date_filter
        )
        with persisted(
            self._join_up(union_all([buckets, existing]))
        ) as changed_sessions:
            date_columns = {
                "first_day": _to_date("session_start"),
                "last_day": _to_date("session_end"),
            }
            updates = self._with_attempts(changed_sessions).withColumns(date_columns)
            self.sessions.commit(batch_id, updates, deleted=F.col("absorbed"))

    def result(self) -> DataFrame:
        return self.sessions.read().select(*_SESSION_KEYS, "session_end", "attempts")

    def _recurring_visits(self, batch: DataFrame) -> DataFrame:
        """Return the batch's visits for payments that span multiple buckets.

        Includes each payment's first visit, which is not stored while it is the only one.
        """
        visits = batch.select(
            *_PAYMENT_KEYS, F.coalesce("cell", "first_cell").alias("cell")
        )
        recurring = semi_join(visits, batch.where(F.isnull("cell")), _PAYMENT_KEYS)
        return recurring.distinct().withColumn("day", _to_date("cell"))

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge incoming buckets with stored sessions, which have a null ``cell``.

        Returns each session that contains an incoming bucket, plus the stored sessions merged into
        it, flagged as ``absorbed``.
        """
        customer_window = Window.partitionBy("customer_id").orderBy(
            "session_start", "cell"
        )
        previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = (F.col("session_start") <= previous_end + self.pause).eqNullSafe(
            True
        )
        session_window = Window.partitionBy("customer_id", "number")
        session_aggregates = {
            "session_end": F.max("session_end").over(session_window),
            "visits": F.sum("visits").over(session_window),
            "arrived_cells": F.count("cell").over(session_window),
        }
        return (
            intervals.withColumn("absorbed", within_gap)
            .withColumn("number", F.count_if(~F.col("absorbed")).over(customer_window))
            .withColumns(session_aggregates)
            .where("arrived_cells > 0 AND (NOT absorbed OR cell IS NULL)")
            .select(*_SESSION_KEYS, "session_end", "visits", "absorbed")
        )

    def _with_attempts(self, sessions: DataFrame) -> DataFrame:
        """Add ``attempts``: each session's visit count minus repeat visits of the same payment."""
        first, last = (
            floor_time(bound, self.pause) for bound in ("session_start", "session_end")
        )
        buckets = sessions.where(~F.col("absorbed") & (first < last)).select(
            *_SESSION_KEYS,
            F.explode(F.sequence(first, last, F.lit(self.pause))).alias("cell"),
        )
        date_filter = build_date_range_filter(
            buckets.select(_to_date("cell")), "day", "day"
        )
        recurring = self._recurring.find(
            buckets.select("customer_id").distinct(), within=date_filter
        )
        # Spark underestimates the size of exploded rows, so hint a merge join to avoid a broadcast.
        repeat_counts = (
            lookup_join(recurring, buckets.hint("merge"), _CELL_KEYS, "inner")
            .groupBy(*_SESSION_KEYS)
            .agg((F.count("*") - F.count_distinct("transaction_id")).alias("repeats"))
        )
        attempts = F.col("visits") - F.zeroifnull("repeats")
        return sessions.join(repeat_counts, _SESSION_KEYS, "left").withColumn(
            "attempts", attempts
        )


def _to_date(column: str) -> Column:
    return F.col(column).cast("date")


def _session_bounds() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
