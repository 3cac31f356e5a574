"""Helpers for creating, unioning, caching and profiling DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylake.session import using_settings

# Without this, a cached result keeps every shuffle partition, however small.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_CACHE_LOCK = Lock()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it is pruned from joins and unions."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def persisted(rows: DataFrame, now: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed.

    With ``now``, the cache is materialized eagerly so that joins are planned on its actual size.
    """
    with _CACHE_LOCK, using_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        if now:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def count_rows(rows: DataFrame, count_name: str, **labels: str) -> DataFrame:
    """Return a single row with ``labels`` as literal columns, followed by the row count."""
    label_columns = [F.lit(label).alias(name) for name, label in labels.items()]
    return rows.select(*label_columns, F.count("*").alias(count_name))


def profile(rows: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Compute named aggregates in one pass and return ``(metric, value)`` rows sorted by metric."""
    return (
        rows.agg(*[aggregate.alias(name) for name, aggregate in metrics.items()])
        .unpivot([], list(metrics), "metric", "value")
        .fillna(0)
        .orderBy("metric")
    )
