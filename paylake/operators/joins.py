"""Join helpers for large and skewed data.

None of them forces a broadcast of an input table, because every dimension grows with the business.
Spark broadcasts a side that it finds to be small, and otherwise shuffles both sides and splits any
skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | list[str]

# Bloom filter size in 64-bit words. A million keys give a false positive rate of about 1%.
_FILTER_WORDS = 2**18


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``dimension_df`` to ``df`` using a null-safe join.

    Spark can only split skewed partitions of a shuffle created for the join itself, and it skips
    that shuffle for a side that has just been deduplicated or grouped by the join key. A null-safe
    comparison hashes differently from a plain key, so this join always gets its own shuffle.
    """
    join_keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(dimension_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, parents: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``parents``."""
    return lookup_join(df, parents.select(keys), keys, "left_semi")


def bloom_semi_join(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Run :func:`semi_join` with a Bloom filter that drops most non-matches before the shuffle.

    Use this when few rows match. The filter has a fixed size, so it becomes ineffective when
    ``parents`` is very large, but the result is always correct.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            shifted_hash.bitwiseAND(63).cast("int"),
        )
        for shifted_hash in (F.shiftright(key_hash, offset) for offset in (40, 46, 52))
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = parents.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return semi_join(
        df.join(F.broadcast(bloom_df), might_contain, "left_semi"), parents, key
    )


def anti_join(df: DataFrame, parents: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``df`` whose join key does not exist in ``parents``."""
    return lookup_join(df, parents.select(keys), keys, "left_anti")


def one_to_one_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two tables of similar size that are each unique on ``key``.

    After deduplication both are partitioned and sorted by the key, so a sort-merge join is cheap.
    The hint keeps Spark from broadcasting a side that only looks small because it compresses well.
    """
    return left.join(right.hint("merge"), key, how)
