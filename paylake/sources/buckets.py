"""Bucketing support for joining large stored tables on a single key without a shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from paylake.session import SHUFFLE_PARTITIONS
from paylake.sources import files

# Session config key for the minimum size, in bytes, at which tables are bucketed. Below the
# default, a shuffle is cheaper than the overhead of one file per bucket.
THRESHOLD_SETTING = "spark.paylake.bucketing.minBytes"
_DEFAULT_THRESHOLD = 8 * 2**30
# Above this bucket count, the threshold scales proportionally to avoid small files.
_BUCKETS_AT_THRESHOLD = 1024
_MARKER_FILE = "_BUCKETS"


class BucketSpec(NamedTuple):
    """Bucketing layout of a table: ``count`` buckets, assigned by the hash of ``column``."""

    column: str
    count: int

    @classmethod
    def if_large(
        cls, spark: SparkSession, column: str, *source_paths: str
    ) -> BucketSpec | None:
        """Return a spec for a table built from ``source_paths``, or None if they are too small.

        The bucket count equals the shuffle partition count, so data just shuffled by ``column``
        is already partitioned by bucket. Also returns None if that exceeds Spark's bucket limit.
        """
        threshold = int(spark.conf.get(THRESHOLD_SETTING, str(_DEFAULT_THRESHOLD)))
        num_buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
        within_limit = num_buckets <= int(
            spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        total_bytes = sum(files.size(spark, folder) for folder in source_paths)
        is_large = total_bytes >= threshold * max(
            1, num_buckets / _BUCKETS_AT_THRESHOLD
        )
        return cls(column, num_buckets) if within_limit and is_large else None

    @classmethod
    def noted_in(cls, spark: SparkSession, folder: str) -> BucketSpec | None:
        """Read a table's bucket spec from the marker file written by :meth:`note_in`, if any."""
        for name in files.names(spark, folder, prefix=f"{_MARKER_FILE}-"):
            _, column, num_buckets = name.split("-")
            return cls(column, int(num_buckets))
        return None

    def note_in(self, spark: SparkSession, folder: str) -> None:
        """Write the spec as a marker file in the table folder, for sessions using another catalog."""
        files.touch(spark, f"{folder}/{_MARKER_FILE}-{self.column}-{self.count}")
