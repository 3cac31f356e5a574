"""Check that OrderedGroups matches window functions while splitting groups across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylake.operators.ordered import OrderedGroups
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.rows import create_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("null_share", [0.0, 0.5, 0.998])
def test_ordered_groups_match_window_functions(spark, null_share):
    rng = Random(0)
    df = create_df(
        spark,
        "key string, position bigint, value bigint",
        [
            (
                rng.choice(["large", "large", None, str(rng.randrange(300))]),
                position,
                None if rng.random() < null_share else rng.randrange(-9, 10),
            )
            for position in rng.sample(range(4000), 4000)
        ],
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("position")
    expected_df = df.select(
        "*",
        F.last(value, True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("a"),
        F.first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("b"),
        F.sum(F.zeroifnull(value)).over(window).alias("c"),
    )
    groups = (
        OrderedGroups.of(df, ["key"], ["position"])
        .with_previous("a", value)
        .with_next("b", value)
        .with_running_totals(c=F.zeroifnull(value))
    )
    assert collect_sorted_tuples(
        groups.rows, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        F.lit("same").alias("key")
    )
    groups = OrderedGroups.of(
        duplicates_df.withColumn("position", F.lit(0)), ["key"], ["position"]
    )
    numbered_df = groups.with_running_totals(number=F.lit(1)).rows
    row_numbers, partition_ids = zip(
        *collect_tuples(numbered_df, "number", F.spark_partition_id())
    )
    assert sorted(row_numbers) == list(range(1, 16_001))
    assert max(map(partition_ids.count, set(partition_ids))) <= 8_000
