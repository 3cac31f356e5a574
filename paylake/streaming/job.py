"""Base classes for streaming jobs: reading a landing folder, starting, stopping and resuming."""

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paylake.session import SHUFFLE_PARTITIONS, using_settings
from paylake.sources.inputs import input_path
from paylake.sources.schemas import INPUT_SCHEMAS

# Applied unless overridden in the session. Spark's default state store uses the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark skips files more than a week older than the newest file it has seen.
_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_BYTES_PER_BATCH = 64 * 2**30
_MAX_DATE_RANGES = 16


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        landing_path: str,
        every: str | None = None,
        bytes_per_batch: int = _BYTES_PER_BATCH,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under ``LANDING_PATH/INPUT.parquet`` for each input.

        With a trigger interval in ``every``, such as ``"1 minute"``, the job runs until stopped.
        Otherwise it processes the available files and terminates. ``state_partitions`` defaults to
        the session's shuffle partitions and cannot be changed after the first start.
        """
        streams = [
            self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .options(maxBytesPerTrigger=bytes_per_batch, **_SOURCE_OPTIONS)
            .parquet(self.source(landing_path, name))
            for name in self.inputs
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            state_conf[SHUFFLE_PARTITIONS] = str(state_partitions)
        with using_settings(self.spark, state_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, landing_path: str, state_partitions: int | None = None) -> None:
        """Process the files that have landed since the last run, and wait for the job to stop."""
        self.start(landing_path, state_partitions=state_partitions).awaitTermination()

    def source(self, landing_path: str, name: str) -> str:
        """Return the source path of the named input."""
        return input_path(landing_path, name)

    def finish(self) -> None:
        """Run work too expensive for every batch, once the job has caught up. No-op by default."""

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from one stream per entry in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""


class UpsertJob(StreamJob):
    """A job that applies each micro-batch to its target tables idempotently."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of changes to apply. Defaults to the single input stream."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the target tables. After a failure, Spark replays the same micro-batch."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)


class StatefulJob(UpsertJob):
    """An upsert job whose :meth:`changes` stream uses Spark's state store.

    Every action on a stateful micro-batch updates the state again and runs without adaptive query
    execution. So the batch is materialized once, and :meth:`apply` gets a static table of known size.
    """

    def digest(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch before it is materialized. Must evaluate the batch only once."""
        return batch_df

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        df = self.digest(batch_df)
        path = f"{self.folder}/current_batch"
        df.write.parquet(path, mode="overwrite")
        self.apply(self.spark.read.schema(df.schema).parquet(path), batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, while partial aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def build_date_range_filter(
    dates_df: DataFrame, start_column: str, end_column: str, margin: int = 0
) -> Column:
    """Build a filter that keeps every date interval within ``margin`` days of a date in ``dates_df``.

    Intervals run from ``start_column`` to ``end_column``. The filter consists of a few literal
    ranges, so it can be pushed down to the scan to skip rows from other periods.
    """
    # Safe to collect: the calendar bounds the number of distinct dates.
    distinct_days_df = dates_df.select(F.unix_date(dates_df.columns[0])).distinct()
    days = sorted(day for (day,) in distinct_days_df.collect())
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    bounds = (
        [0, *sorted(indices_by_gap[: _MAX_DATE_RANGES - 1]), len(days)] if days else []
    )
    range_filters = [
        (F.col(end_column) >= F.date_from_unix_date(F.lit(days[start] - margin)))
        & (F.col(start_column) <= F.date_from_unix_date(F.lit(days[end - 1] + margin)))
        for start, end in zip(bounds, bounds[1:])
    ]
    return reduce(or_, range_filters, F.lit(False))
