"""Evaluate models on held-out data or on synthetic data with injected effects."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylake.functions.times import timestamp_literal
from paylake.layers import Layers
from paylake.models import fraud, queries
from paylake.models.anomalies import transaction_anomalies
from paylake.models.forecast import forecast_volume
from paylake.models.segments import segment_customers
from paylake.models.signals import with_signals
from paylake.operations import outages
from paylake.operations.queries import failure_root_causes
from paylake.sources.warehouse import Warehouse
from tests.compare import (
    collect_by_key,
    expected_rows,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.rows import (
    at,
    clean_payments,
    customer,
    log,
    merchant,
    payment,
    write_inputs,
)

SCORE_FROM = date(2025, 4, 1)


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()[np.array(labels)]
    positive_count = sum(labels)
    return (ranks.mean() - (positive_count + 1) / 2) / (len(labels) - positive_count)


def load_payments_with_signals(spark, data_dir):
    layers = Layers(spark, data_dir)
    return with_signals(layers.payments, layers.customers, layers.merchants)


def test_fraud_model_outperforms_risk_score_on_holdout(spark, large_dir, tmp_path):
    scored_df = queries.fraud_model(spark, large_dir, str(tmp_path))
    predictions = collect_by_key(
        scored_df, "transaction_id", "is_fraud", "fraud_probability"
    )
    dated_rows = [
        row
        for row in expected_rows("transactions_analytics", large_dir)
        if row["transaction_date"]
    ]
    holdout = [row for row in dated_rows if row["transaction_date_key"] >= SCORE_FROM]
    train_labels = [
        row["is_fraud"]
        for row in dated_rows
        if row["transaction_date_key"] < SCORE_FROM
    ]
    assert len(predictions) == len(holdout)
    labels, probabilities = zip(
        *[predictions[row["transaction_id"]] for row in holdout]
    )
    assert list(labels) == [row["is_fraud"] for row in holdout]
    aucs = {
        "model": area_under_roc(labels, probabilities),
        "risk_score": area_under_roc(
            labels, [row["customer_risk_score"] or 0 for row in holdout]
        ),
    }
    assert aucs["model"] > aucs["risk_score"] + 0.05
    assert 0.8 < np.mean(probabilities) / np.mean(train_labels) < 1.25
    reported_aucs = collect_by_key(
        Warehouse(spark, str(tmp_path)).read(fraud.QUALITY_TABLE), "ranking", "auc"
    )
    assert reported_aucs == pytest.approx(aucs, abs=1e-3)


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, awkward_dir):
    payments_df = load_payments_with_signals(spark, awkward_dir)
    is_holdout = F.col("transaction_date").cast("date") >= SCORE_FROM
    relabelled_df = payments_df.withColumn("is_fraud", F.col("is_fraud") | is_holdout)
    original_scores, relabelled_scores = (
        collect_by_key(
            fraud.train_and_score(Warehouse(spark), df, SCORE_FROM),
            "transaction_id",
            "fraud_probability",
        )
        for df in (payments_df, relabelled_df)
    )
    assert original_scores == pytest.approx(relabelled_scores)
    assert all(0 <= probability <= 1 for probability in original_scores.values())


def test_fraud_model_scores_payments_without_training_data(spark, tmp_path):
    scored_df = queries.fraud_model(
        spark, write_inputs(tmp_path, bronze_transaction=[payment()])
    )
    assert collect_tuples(scored_df) == [("T1", False, 0.5)]


@pytest.mark.parametrize("size", ["small_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, size):
    data_dir = request.getfixturevalue(size)
    segments_pdf = queries.customer_segments(spark, data_dir).toArrow().to_pandas()
    txn_counts = Counter(
        row["customer_id"] for row in expected_rows("clean_transactions", data_dir)
    )
    assert sorted(zip(segments_pdf.customer_id, segments_pdf.total_txns)) == sorted(
        txn_counts.items()
    )
    log_count = np.log(segments_pdf.total_txns)
    log_amount = np.log1p(segments_pdf.total_amount_aud)
    features = np.column_stack([log_count, log_amount, segments_pdf.failure_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_labels == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_customers_share_a_segment(spark):
    rows = [payment(str(i), customer_id=i) for i in range(3)]
    assert (
        collect_tuples(segment_customers(clean_payments(spark, rows)), "segment")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("size", ["small_dir", "medium_dir", "large_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    start = date(2025, 6, 3)
    payments = expected_rows("payments", data_dir)
    counts = Counter((row["currency"], row["paid_on"]) for row in payments)
    forecast = collect_tuples(queries.volume_forecast(spark, data_dir))
    assert len({row[:2] for row in forecast}) == len(forecast) == 6 * 28
    model_error = naive_error = 0
    for currency, day, actual, predicted in forecast:
        assert actual == counts[currency, day]
        model_error += abs(predicted - actual)
        naive_error += abs(
            counts[currency, start + timedelta((day - start).days % 7 - 7)] - actual
        )
    assert model_error < naive_error


def test_forecast_ignores_outliers_and_future_data(spark):
    days = [at(days=-days_ago) for days_ago in range(1, 43)]
    timestamps = [day for day in days for _ in range(day.weekday() + 1)]
    timestamps += [at(days=-2)] * 500 + [at(days=1)] * 99
    rows = [payment(str(i), transaction_date=ts) for i, ts in enumerate(timestamps)]
    rows.append(payment("new currency", currency="EUR"))
    forecast_df = forecast_volume(clean_payments(spark, rows), at().date(), days=7)
    predicted = collect_by_key(forecast_df, "forecast_date", "forecast_count")
    assert predicted == pytest.approx({day: day.weekday() + 1 for day in predicted})


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    old_days = [at(days=-days_ago) for days_ago in range(92, 400)]
    timestamps = [day for day in old_days for _ in range(day.weekday() + 1)]
    timestamps += [at(days=-days_ago) for days_ago in range(1, 29)] * 4
    rows = [payment(str(i), transaction_date=ts) for i, ts in enumerate(timestamps)]
    forecast_df = forecast_volume(clean_payments(spark, rows), at().date(), days=7)
    predicted = collect_by_key(forecast_df, "forecast_date", "forecast_count")
    assert predicted == pytest.approx({day: day.weekday() + 1 for day in predicted})


def test_atypical_payments_have_highest_anomaly_scores(spark, tmp_path):
    rng, night = Random(0), at(hours=-9)
    profiles = {
        1: {},
        2: {"transaction_date": night},
        3: {"amount_usd": 5000.0, "merchant_id": "M2"},
    }
    rows = [
        payment(
            f"{customer_id}-{i}", customer_id=customer_id, amount_usd=rng.uniform(8, 12)
        )
        | profile
        for customer_id, profile in profiles.items()
        for i in range(100)
    ]
    rows += [
        payment("large", amount_usd=5000.0),
        payment("late", transaction_date=night),
    ]
    data_dir = write_inputs(
        tmp_path,
        bronze_transaction=[*rows, payment("failed", transaction_status="DECLINED")],
    )
    scored_df = queries.transaction_anomalies(spark, data_dir).orderBy(
        F.desc("anomaly_score")
    )
    ranking = collect_tuples(scored_df, "transaction_id", "main_reason")
    assert len(ranking) == len(rows)
    assert ranking[:2] == [("large", "MERCHANT_AMOUNT"), ("late", "CUSTOMER_AT_NIGHT")]


def test_undetected_fraud_scores_higher_than_legitimate_payments(spark, large_dir):
    df = load_payments_with_signals(spark, large_dir).where(
        "is_fraud OR transaction_status = 'APPROVED'"
    )
    scored_df = transaction_anomalies(
        df.withColumn("transaction_status", F.lit("APPROVED"))
    )
    labels, scores = zip(
        *collect_tuples(
            scored_df.join(df, "transaction_id"), "is_fraud", "anomaly_score"
        )
    )
    assert area_under_roc(labels, scores) > 0.6


def test_anomaly_scores_are_finite_for_edge_case_payments(spark, awkward_dir):
    scored_df = queries.transaction_anomalies(spark, awkward_dir)
    scores = collect_by_key(scored_df, "transaction_id", "anomaly_score")
    payments = expected_rows("payments", awkward_dir)
    assert set(scores) == {row["transaction_id"] for row in payments if row["approved"]}
    assert all(0 <= score < float("inf") for score in scores.values())


def test_detects_injected_outages_and_root_causes(spark, tmp_path):
    rng = Random(0)
    start = datetime(2025, 5, 1)
    payments = []
    logs = []
    for i in range(300 * 120):
        hour, bank, customer_id = i // 120, rng.choice("ABCD"), rng.randrange(3)
        component = rng.choice(["GATEWAY", "ROUTING", "PROCESSOR", "BANK_API"])
        in_outage = (
            (50 <= hour < 54 and component == "ROUTING")
            or (52 <= hour < 58 and (bank, customer_id) == ("B", 1))
            or 200 <= hour < 202
        )
        status = (
            "TIMED_OUT" if rng.random() < (0.85 if in_outage else 0.08) else "APPROVED"
        )
        overrides = {
            "transaction_date": start + timedelta(hours=hour),
            "transaction_status": status,
        }
        payments.append(
            payment(str(i), customer_id=customer_id, bank_name=bank, **overrides)
        )
        logs.append(log(transaction_id=str(i), system_component=component))
    countries = enumerate(["AU", "US", "DE"])
    data_dir = write_inputs(
        tmp_path,
        bronze_customer=[
            customer(customer_id, customer_country=code)
            for customer_id, code in countries
        ],
        bronze_merchant=[merchant()],
        bronze_transaction=payments,
        bronze_log=logs,
    )
    episodes_df = failure_root_causes(spark, data_dir)
    assert collect_sorted_tuples(
        episodes_df, "episode_start", "episode_end", "cause"
    ) == [
        (start + timedelta(hours=start_hour), start + timedelta(hours=end_hour), cause)
        for start_hour, end_hour, cause in [
            (50, 54, "system_component=ROUTING"),
            (52, 58, "bank_name=B, customer_country=US"),
            (200, 202, "all traffic"),
        ]
    ]


def generate_traffic(spark, hours, rows_per_hour, failure_rate_sql):
    """Generate payments with independent attributes and a failure rate set by a SQL expression."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    status = F.when(
        hash_bucket("fate", 10**6) < F.expr(failure_rate_sql) * 10**6, "ERROR"
    )
    return (
        spark.range(hours * rows_per_hour)
        .withColumns(
            {name: hash_bucket(name, 3).cast("string") for name in outages.ATTRIBUTES}
        )
        .withColumn("elapsed", F.floor(F.col("id") / rows_per_hour))
        .withColumns(
            {
                "transaction_date": timestamp_literal(at())
                + F.expr("elapsed * INTERVAL 1 HOUR"),
                "transaction_status": status.otherwise("APPROVED"),
                "is_fraud": F.lit(False),
                "amount_aud": F.lit(10.0),
            }
        )
    )


@pytest.mark.parametrize("rate_that_day", [0.32, 0.22, 0.17])
def test_moderate_failure_increase_at_high_volume_is_one_global_episode(
    spark, rate_that_day
):
    traffic_df = generate_traffic(
        spark, 24 * 14, 4000, f"if(elapsed div 24 = 8, {rate_that_day}, 0.17)"
    )
    episodes = collect_tuples(
        outages.find_failure_root_causes(traffic_df),
        "episode_start",
        "episode_end",
        "cause",
    )
    assert episodes == [(at(days=8), at(days=9), "all traffic")] * (
        rate_that_day > 0.17
    )


def test_identifies_root_causes_with_three_and_four_attributes(spark):
    causes = {
        100: "system_component=1, bank_name=2, customer_country=0, payment_type=1",
        300: "bank_name=0, merchant_country=2, payment_type=2",
    }
    outage_predicate = " OR ".join(
        f"elapsed BETWEEN {start} AND {start + 11} AND {cause.replace(',', ' AND')}"
        for start, cause in causes.items()
    )
    episodes_df = outages.find_failure_root_causes(
        generate_traffic(spark, 500, 900, f"if({outage_predicate}, 1, 0.17)")
    )
    assert collect_tuples(episodes_df, "episode_start", "episode_end", "cause") == [
        (at(hours=start), at(hours=start + 12), cause)
        for start, cause in causes.items()
    ]


def test_partition_count_scales_with_segment_hours(spark, monkeypatch):
    monkeypatch.setattr(outages, "_CELLS_PER_TASK", 20_000, raising=False)
    original_with_baseline = outages._with_baseline
    partition_counts = []

    def recording_with_baseline(totals_df):
        hourly_df = original_with_baseline(totals_df)
        partition_counts.append(hourly_df.rdd.getNumPartitions())
        return hourly_df

    monkeypatch.setattr(outages, "_with_baseline", recording_with_baseline)
    traffic_df = generate_traffic(
        spark, 200, 200, "if(elapsed BETWEEN 100 AND 103, 0.9, 0.17)"
    )
    episodes = collect_tuples(
        outages.find_failure_root_causes(traffic_df),
        "episode_start",
        "episode_end",
        "cause",
    )
    assert episodes == [(at(hours=100), at(hours=104), "all traffic")]
    assert partition_counts[0] >= 40


def test_failure_with_outlier_timestamp_does_not_extend_episode(spark, tmp_path):
    timestamps = [at(hours=hour) for hour in range(500) for _ in range(20)] + [
        datetime(1970, 1, 1)
    ]
    rows = [
        payment(
            str(i),
            transaction_date=ts,
            transaction_status="ERROR" if ts < at(hours=2) else "APPROVED",
        )
        for i, ts in enumerate(timestamps)
    ]
    episodes_df = failure_root_causes(
        spark, write_inputs(tmp_path, bronze_transaction=rows)
    )
    assert collect_tuples(episodes_df, "episode_start", "episode_end") == [
        (at(), at(hours=2))
    ]


def test_outages_a_day_apart_are_separate_episodes(spark, tmp_path):
    rows = [
        payment(
            f"{hour}-{i}",
            transaction_date=at(hours=hour),
            transaction_status=(
                "ERROR" if i == 0 or hour // 6 in (20, 25) else "APPROVED"
            ),
        )
        for hour in range(600)
        for i in range(10)
    ]
    episodes_df = failure_root_causes(
        spark, write_inputs(tmp_path, bronze_transaction=rows)
    )
    assert collect_tuples(episodes_df, "episode_start", "episode_end") == [
        (at(hours=120), at(hours=126)),
        (at(hours=150), at(hours=156)),
    ]


def test_constant_failure_rate_produces_no_episodes(spark, awkward_dir):
    assert failure_root_causes(spark, awkward_dir).isEmpty()
