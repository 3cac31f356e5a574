"""Heavy-hitter detection: find a column's most frequent values without grouping by it."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are merged in this many groups before the final merge, so no task receives all of them.
_MERGE_GROUPS = 256
# The error of a frequent-items sketch is less than 4 * row count / number of counters.
_ERROR_FACTOR = 4


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the values of ``column`` with at least ``min_share`` of its non-null rows, in one pass.

    There are no false negatives, but values less than ``tolerance`` below the threshold may be
    included. The error in each count is less than ``tolerance`` times the row count.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("the tolerance must be positive and smaller than the share")
    max_error = tolerance / 2
    num_counters = ceil(_ERROR_FACTOR / max_error)
    top_k = ceil(1 / (min_share - tolerance))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        df.where(F.isnotnull(column))
        .select(F.col(column).alias("value"), F.spark_partition_id().alias("partition"))
        .groupBy(F.col("partition") % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit(column).alias("key_name"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select("key_name", F.inline(top_items), "total_rows")
        .where(F.col("count") >= F.col("total_rows") * (min_share - max_error))
        .select(
            "key_name",
            F.col("item").cast("string").alias("key_value"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
