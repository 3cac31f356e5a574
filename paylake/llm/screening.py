"""Bloom-style join prefilter that avoids shuffling large rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 2**21


def flag_candidate_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the rows whose ``keys`` may be in ``lookup_df``.

    Keys are hashed into a fixed-size bitmap, so there are a few false positives but no false
    negatives. Beyond roughly ten million keys the bitmap saturates and the false positive rate
    rises, so the downstream join must still match exactly.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(flag_column, F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )
