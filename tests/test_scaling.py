"""Check the physical plan properties needed to handle large and skewed data."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from paylake.catalog import get_named_queries
from paylake.session import using_settings
from paylake.sources import buckets, tables
from paylake.sources.closing_events import generate_closing_events
from paylake.sources.demo import DemoData
from paylake.sources.inputs import input_path
from paylake.sources.keyed_table import KeyedTable
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.rows import payment, create_df
from tests.work import jobs_run

QUERIES = get_named_queries()

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_final_plan(df):
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write multi-file inputs where one customer and one merchant each have half the payments."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    generator = DemoData(spark, payment_count=40_000)
    hot_keys = {"customer_id": 1_000_000, "merchant_id": "MER-000000"}
    payments_df = generator.payments().withColumns(
        {
            key: F.when(F.hash(F.lit(key), "transaction_id") > 0, value).otherwise(
                F.col(key)
            )
            for key, value in hot_keys.items()
        }
    )
    inputs = {
        "bronze_customer": generator.customers(),
        "bronze_merchant": generator.merchants(),
        "bronze_transaction": payments_df,
        "bronze_log": generate_closing_events(payments_df, generator.load_time),
    }
    for name, df in inputs.items():
        df.write.parquet(input_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    ("name", "joins"),
    [
        ("transactions_analytics", 2),
        ("transaction_anomalies", 2),
        ("country_failure_ranking", 0),
    ],
)
def test_skewed_join_keys_are_split_across_tasks(spark, skewed_dir, name, joins):
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with using_settings(spark, skew_settings):
        assert (
            get_final_plan(QUERIES[name](spark, skewed_dir)).count("skew=true") == joins
        )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("country_failure_ranking", "customer_id"),
    ],
)
def test_totals_are_preaggregated_by_join_key(spark, small_dir, name, key):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    first_input = re.search(
        rf"Join \[(coalesce\()?{key}.*?(FileScan|Reused)", plan, re.DOTALL
    )
    assert f"HashAggregate(keys=[{key}" in first_input.group()


def test_transactions_are_partially_deduplicated_before_single_shuffle(
    spark, small_dir
):
    plan = get_final_plan(QUERIES["clean_transactions"](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_logs_are_partially_deduplicated_before_each_shuffle(spark, small_dir):
    plan = get_final_plan(QUERIES["clean_logs"](spark, small_dir))
    assert plan.count("Exchange") == 2
    assert len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)) == 2


@pytest.mark.parametrize("name", ["silver_counts"])
def test_counting_raw_rows_shuffles_each_entity_once(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)_id", plan)
    assert sorted(shuffle_keys) == [
        "customer",
        "merchant",
        "transaction",
        "transaction",
    ]
    assert len(re.findall(r"Exchange (?:hash|range)partitioning", plan)) == len(
        shuffle_keys
    )


def test_patched_table_read_and_lookup_do_not_shuffle_base_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = Table("silver", "numbers")
    warehouse.replace(table, spark.range(1000), buckets=buckets.BucketSpec("id", 8))
    warehouse.patch(table, "id", "first", spark.range(990, 1010), spark.range(5))
    for df, row_count in (
        (warehouse.read(table), 1005),
        (warehouse.find(table, spark.range(9)), 4),
    ):
        join_to_base = re.search(
            r"Join(?:(?!Join).)*?Bucketed: true", get_final_plan(df), re.DOTALL
        )
        assert "Exchange" not in join_to_base.group() and df.count() == row_count


def test_heavily_patched_table_does_not_broadcast_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = Table("silver", "numbers")
    warehouse.replace(table, spark.range(2000))
    warehouse.patch(table, "id", "few", spark.range(2000, 2001), spark.range(1))
    warehouse.patch(table, "id", "many", spark.range(1000, 20_000), spark.range(1, 5))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_final_plan(warehouse.read(table))
    assert "Broadcast" not in plan and plan.count("Exchange") == 1
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (key,) for key in range(5, 20_000)
    ]


def test_patch_avoids_per_column_jobs_and_latest_patch_is_read_without_shuffle(
    spark, tmp_path
):
    def make_df(*pairs):
        return create_df(spark, "id string, value bigint", pairs)

    warehouse = Warehouse(spark, str(tmp_path))
    table = Table("silver", "pairs")
    warehouse.replace(table, make_df(("a", 0), ("b", 0)))
    with jobs_run(spark) as jobs:
        warehouse.patch(
            table,
            "id",
            "first",
            make_df(("a", 1), ("c", 1), (None, 1)),
            make_df(("b", 0)),
        )
    warehouse.patch(table, "id", "last", make_df((None, 2)), make_df(("c", 0)))
    assert collect_sorted_tuples(warehouse.patched_since(table, "first")) == [
        ("a", 1),
        (None, 2),
    ]
    assert collect_tuples(warehouse.patched_since(table, "last")) == [(None, 2)]
    assert "Exchange" not in get_final_plan(warehouse.patched_since(table, "last"))
    # One job writes the patch, and one reads the base table's schema.
    assert len(jobs) == 2


def test_bucketed_snapshot_is_not_shuffled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    with using_settings(spark, {buckets.THRESHOLD_SETTING: "0"}):
        table.commit(0, spark.range(1000))
        table.commit(1, spark.range(990, 1010))
    for df in (table.read(), table.find(spark.range(10))):
        plan = get_final_plan(df)
        join_to_snapshot = re.search(
            r"Join(?:(?!Join).)*?Bucketed: true", plan, re.DOTALL
        )
        assert "Exchange" not in join_to_snapshot.group()
