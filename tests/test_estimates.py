"""Check that approximate queries and samples stay within their stated error bounds."""

from collections import Counter, defaultdict
from math import ceil, floor, sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylake.domain import DEFAULT_AS_OF, LOOKBACK_CHOICES
from paylake.estimates import queries
from paylake.estimates.heavy_keys import find_heavy_hitters
from paylake.layers import Layers
from paylake.quality.audit import sample_by_key
from paylake.quality.queries import sample_transactions
from tests.compare import collect_by_key, expected_rows, collect_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimated_rows, groups, quantiles):
    assert sorted(map(repr, groups)) == sorted(repr(row[:2]) for row in estimated_rows)
    for first_key, second_key, row_count, *estimates in estimated_rows:
        values = sorted(groups[first_key, second_key])
        assert row_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * row_count), 1)
            max_rank = min(ceil((quantile + 0.005) * row_count) + 1, row_count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in expected_rows("clean_transactions", data_dir):
        groups[row["currency"], row["transaction_status"]].append(row["amount_aud"])
    estimated_rows = collect_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert_quantiles(estimated_rows, groups, (0.5, 0.9, 0.99))


def test_latency_quantiles(spark, data_dir):
    payments = expected_rows("clean_transactions", data_dir)
    payment_times = {row["transaction_id"]: row["transaction_date"] for row in payments}
    groups = defaultdict(list)
    for row in expected_rows("clean_logs", data_dir):
        paid_at = payment_times[row["transaction_id"]]
        logged_at = row["event_time"]
        if paid_at and logged_at:
            month = paid_at.date().replace(day=1)
            groups[row["system_component"], month].append(
                (logged_at - paid_at).total_seconds()
            )
    estimated_rows = collect_tuples(queries.approx_log_latency(spark, data_dir))
    assert_quantiles(estimated_rows, groups, (0.5, 0.95, 0.99))


def test_active_customers(spark, data_dir):
    merchants = expected_rows("clean_merchants", data_dir)
    countries = {row["merchant_id"]: row["merchant_country"] for row in merchants}
    customer_ids = defaultdict(list)
    for row in expected_rows("payments", data_dir):
        if row["approved"] and row["paid_on"] and row["merchant_id"] in countries:
            for days in LOOKBACK_CHOICES:
                if 0 <= (DEFAULT_AS_OF - row["paid_on"]).days <= days:
                    customer_ids[countries[row["merchant_id"]], days].append(
                        row["customer_id"]
                    )
    estimated_rows = collect_tuples(queries.approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimated_rows} == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=3))
        for key, ids in customer_ids.items()
    }


def test_heavy_hitters(spark, data_dir):
    result_df = queries.approx_heavy_keys(spark, data_dir)
    table_by_column = {
        "merchant_id": "bronze_transaction",
        "customer_id": "bronze_transaction",
        "transaction_id": "bronze_log",
    }
    for column, table in table_by_column.items():
        values = (
            pq.read_table(f"{data_dir}/{table}.parquet")[column].drop_null().to_pylist()
        )
        counts, total = Counter(map(str, values)), len(values)
        heavy_hitters = collect_by_key(
            result_df.where(result_df.key_name == column), *result_df.columns[1:]
        )
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for value, metrics in heavy_hitters.items():
            assert counts[value] >= 0.004 * total
            assert metrics == (pytest.approx(counts[value], abs=0.001 * total), total)


def test_finds_heavy_hitter_at_threshold_among_rare_keys(spark):
    bucket = F.col("id") % 10_000
    key = (
        F.when(bucket < 50, -1)
        .when(bucket < 89, -2)
        .otherwise(F.col("id"))
        .alias("key")
    )
    df = spark.range(2_000_000, numPartitions=40).select(key)
    assert collect_tuples(find_heavy_hitters(df, "key"), "key_value") == [("-1",)]


def test_audit_sample_is_uniform_and_depends_only_on_id_and_seed(spark, large_dir):
    payments_df = Layers(spark, large_dir).payments
    sample_df = sample_transactions(spark, large_dir)
    for stratum in ("transaction_status", "currency"):
        sample_counts = Counter(collect_tuples(sample_df, stratum))
        for value, size in Counter(collect_tuples(payments_df, stratum)).items():
            assert abs(sample_counts[value] - size / 101) <= 5 * sqrt(size / 101) + 3
    fraud_sample_df = sample_by_key(
        payments_df.where("is_fraud").repartition(3), "transaction_id"
    )
    assert set(collect_tuples(fraud_sample_df)) == set(
        collect_tuples(sample_df.where("is_fraud"))
    )
    assert (
        sample_df.intersect(sample_transactions(spark, large_dir, seed=1)).count() < 40
    )
