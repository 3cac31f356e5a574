"""Audit extracts for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.draws import KeyedRandom
from paylake.operators.joins import lookup_join
from paylake.operators.ordered import OrderedGroups
from paylake.operators.versions import VersionOrder

SAMPLE_ONE_IN = 101


def rank_duplicate_versions(raw_df: DataFrame, order: VersionOrder) -> DataFrame:
    """Rank all raw versions of each duplicate ID. Rank 1 is the version kept for validation."""
    duplicate_keys = (
        raw_df.where(F.isnotnull(order.key))
        .groupBy(order.key)
        .agg(F.count("*").alias("versions"))
        .where("versions > 1")
    )
    duplicates_df = lookup_join(raw_df, duplicate_keys, order.key, "inner").withColumn(
        "precedence", order.precedence
    )
    groups = OrderedGroups.of(duplicates_df, [order.key], ["precedence"])
    return groups.with_running_totals(version_rank=F.lit(1)).rows.drop("precedence")


def sample_by_key(
    df: DataFrame, key: str, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample each key with probability ``1 / one_in``.

    Selection depends only on the key and the seed, so it stays stable as the table grows.
    """
    return df.where(KeyedRandom(key, seed).one_in("sample", one_in))
