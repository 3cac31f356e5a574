"""Streaming jobs for log events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paylake import domain
from paylake.functions.ratios import percent
from paylake.functions.times import floor_time
from paylake.incremental.totals import apply_deltas
from paylake.operators.frames import union_all
from paylake.operators.ordered import OrderedGroups
from paylake.silver.logs import EVENT_KEYS, standardize_logs
from paylake.sources import schemas, scratch
from paylake.sources.keyed_table import KeyedTable
from paylake.streaming.job import (
    StatefulJob,
    StreamJob,
    UpsertJob,
    deduplicate_stream,
    build_date_range_filter,
)

_CELL_KEYS = ["transaction_id", "cell"]
_INSTANT_KEYS = [*_CELL_KEYS, "time", "is_event"]


class LogIngest(StreamJob):
    """Appends every incoming log row, unchanged and exactly once, to a bronze table."""

    inputs = ("bronze_log",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.path = f"{folder}/bronze_log"

    def writer(self, logs: DataFrame) -> DataStreamWriter:
        return logs.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.LOG).parquet(self.path)


class ComponentErrors(StatefulJob):
    """Maintains each component's error rate over one-hour windows that slide every 15 minutes."""

    inputs = ("bronze_log",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.periods = KeyedTable(
            spark,
            f"{folder}/periods",
            ["window_start", "system_component"],
            "window_start timestamp_ntz, system_component string, event_count bigint, "
            "error_count bigint, error_rate_pct double",
        )

    def changes(self, logs: DataFrame) -> DataFrame:
        # Messages can be very long, so deduplicate on a hash of the event to keep the state small.
        key_values = F.array(*[F.col(name).cast("string") for name in EVENT_KEYS])
        event_hash = F.unhex(F.sha2(F.to_json(key_values), 256))
        events = standardize_logs(
            logs.where(F.isnotnull("event_time")).withColumn("id", event_hash)
        )
        is_error = (F.col("error_code") != domain.NONE).alias("is_error")
        return deduplicate_stream(
            events.select("id", "event_time", "system_component", is_error)
        )

    def digest(self, batch: DataFrame) -> DataFrame:
        return (
            batch.select(F.window("event_time", "1 hour", "15 minutes"), *batch.columns)
            .groupBy(F.col("window.start").alias("window_start"), "system_component")
            .agg(
                F.count("*").alias("event_count"),
                F.count_if("is_error").alias("error_count"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = apply_deltas(self.periods, batch_id, batch)
        error_rate = percent("error_count", "event_count")
        self.periods.commit(batch_id, totals.withColumn("error_rate_pct", error_rate))

    def result(self) -> DataFrame:
        return self.periods.read()


class LogMatch(UpsertJob):
    """Matches each payment attempt to the first closing event within five seconds, if any.

    A stream-stream join would pair every attempt of a payment with every one of its events, and
    could not emit an unconfirmed attempt without a watermark. Instead, the distinct timestamps of
    both streams are stored as rows, keyed by payment and 30-second time bucket (``cell``). Each
    batch reads the affected buckets and re-evaluates their attempts. Even a single skewed bucket
    is distributed across tasks.
    """

    inputs = ("bronze_transaction", "bronze_log")
    deadline = timedelta(seconds=5)
    cell_length = timedelta(seconds=30)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.attempts = KeyedTable(
            spark,
            f"{folder}/attempts",
            ["transaction_id", "transaction_date"],
            "transaction_id string, transaction_date timestamp_ntz, confirmed boolean, "
            "confirmed_at timestamp_ntz",
        )
        self._instants = KeyedTable(
            spark,
            f"{folder}/instants",
            _INSTANT_KEYS,
            "transaction_id string, cell timestamp_ntz, time timestamp_ntz, is_event boolean, "
            "day date",
            find_by=_CELL_KEYS,
            cluster_by="day",
        )

    def changes(self, payments: DataFrame, logs: DataFrame) -> DataFrame:
        attempts = payments.select(
            "transaction_id",
            floor_time("transaction_date", self.cell_length).alias("cell"),
            F.col("transaction_date").alias("time"),
            F.lit(False).alias("is_event"),
        )
        # An event near the start of its bucket can also confirm attempts in the previous bucket.
        event_time = F.col("event_time")
        buckets = [
            floor_time(ts, self.cell_length)
            for ts in (event_time, event_time - self.deadline)
        ]
        events = (
            standardize_logs(logs)
            .where(F.col("event_type").isin(*domain.CLOSING_EVENT_TYPES.values()))
            .withColumn("cell", F.explode(F.array_distinct(F.array(*buckets))))
            .select(
                *_CELL_KEYS, event_time.alias("time"), F.lit(True).alias("is_event")
            )
        )
        timeline = union_all([attempts, events]).dropna(subset=_CELL_KEYS)
        return timeline.withColumn("day", F.col("cell").cast("date"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._instants.commit(batch_id, batch.distinct())
        incoming = self._instants.changes(batch_id)
        date_filter = build_date_range_filter(incoming.select("day"), "day", "day")
        existing = self._instants.find(
            incoming.select(*_CELL_KEYS).distinct(), batch_id, date_filter
        )
        with scratch.workspace(self.spark) as materialize:
            timeline = incoming.select(*_INSTANT_KEYS).union(
                materialize(existing.select(*_INSTANT_KEYS))
            )
            self.attempts.commit(batch_id, self._judged(timeline))

    def result(self) -> DataFrame:
        return self.attempts.read()

    def _judged(self, timeline: DataFrame) -> DataFrame:
        """Return each attempt's confirmation status, deduplicating redelivered attempts."""
        time, is_event = F.col("time"), F.col("is_event")
        within_deadline = (F.col("next_event") <= time + self.deadline).eqNullSafe(True)
        ordered_groups = OrderedGroups.of_stored(
            timeline, _CELL_KEYS, ["time", "is_event"]
        )
        return (
            ordered_groups.with_next("next_event", F.when(is_event, time))
            .with_next("next_attempt", F.when(~is_event, time))
            .rows.where(~is_event & ~time.eqNullSafe(F.col("next_attempt")))
            .select(
                "transaction_id",
                time.alias("transaction_date"),
                within_deadline.alias("confirmed"),
                F.when(within_deadline, F.col("next_event")).alias("confirmed_at"),
            )
        )
