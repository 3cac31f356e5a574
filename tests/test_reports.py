"""Test reports, checks and analytics against hand-computed results."""

from datetime import date
from decimal import Decimal
from paylake.fraud.velocity import payment_velocity
from paylake.gold.queries import transactions_analytics
from paylake.operations.repeats import find_double_charges, match_failures_to_retries
from paylake.reports import queries as reports
from tests.compare import collect_by_key, collect_sorted_tuples, collect_tuples
from tests.rows import (
    at,
    clean_payments,
    customer,
    fraud,
    log,
    merchant,
    payment,
    write_inputs,
)


def test_empty_lookback_window_has_null_metrics(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, bronze_transaction=[fraud(transaction_date=at(days=-100))]
    )
    assert collect_sorted_tuples(reports.kpis_by_lookback(spark, data_dir)) == [
        (30, None, None, None, None),
        (90, None, None, None, None),
        (180, 0.0, 0.0, 1, 1),
        (365, 0.0, 0.0, 1, 1),
    ]
    assert collect_tuples(reports.revenue_impact(spark, data_dir)) == []
    assert collect_tuples(reports.revenue_impact(spark, data_dir, days=180)) == [
        ("Revenue Gained", 0.0),
        ("Revenue Lost", 10.0),
    ]


def test_fx_revaluation_uses_latest_quote_as_of_transaction_date(spark, tmp_path):
    quotes = [
        {
            "currency": "usd ",
            "quote_date": date(2025, 4, 30),
            "rate_to_aud": Decimal(2),
        },
        {"currency": "USD", "quote_date": date(2025, 5, 1), "rate_to_aud": Decimal(0)},
        {"currency": "USD", "quote_date": date(2025, 6, 15), "rate_to_aud": Decimal(3)},
    ]
    rows = [
        payment(str(days), currency="USD", transaction_date=at(days=days))
        for days in (-60, -30, 0, 3000)
    ]
    data_dir = write_inputs(tmp_path, bronze_transaction=rows, fx_quote=quotes)
    revalued_df = reports.fx_revaluation(spark, data_dir).orderBy("month_start")
    monthly_totals = collect_tuples(revalued_df, "quoted_count", "revalued_aud")
    assert monthly_totals == [(0, 15.3), (1, 20), (1, 30), (1, 30)]


def test_retry_must_be_strictly_after_failure_and_within_30_minutes(spark):
    failure_times = {
        "too early": at(minutes=-30, microseconds=-1),
        "just in time": at(minutes=-30),
        "same instant": at(),
    }
    rows = [
        payment("second"),
        payment("first"),
        fraud("fraud", transaction_date=at(minutes=-1)),
    ]
    rows += [
        payment(txn_id, transaction_date=ts, transaction_status="DECLINED")
        for txn_id, ts in failure_times.items()
    ]
    recoveries_df = match_failures_to_retries(clean_payments(spark, rows))
    assert collect_by_key(
        recoveries_df, "transaction_id", "recovered_by", "wait_seconds"
    ) == {
        "too early": (None, None),
        "just in time": ("first", 1800.0),
        "same instant": (None, None),
    }


def test_each_double_charge_links_to_previous_payment(spark):
    offsets = {"a": 0, "b": 0, "c": 60, "d": 120.5}
    rows = [
        payment(txn_id, transaction_date=at(seconds=offset))
        for txn_id, offset in offsets.items()
    ]
    double_charges_df = find_double_charges(
        clean_payments(spark, [*rows, payment("e", amount_usd=11.0)])
    )
    assert collect_by_key(
        double_charges_df, "transaction_id", "previous_transaction_id", "gap_seconds"
    ) == {
        "b": ("a", 0.0),
        "c": ("b", 60.0),
    }


def test_velocity_window_is_inclusive_and_exact_after_large_amount_expires(spark):
    offsets = {"a": 0, "b": 1, "c": 2, "d": 10, "e": 10, "f": 11.5}
    rows = [
        payment(txn_id, transaction_date=at(minutes=offset))
        for txn_id, offset in offsets.items()
    ]
    rows.append(payment("huge", amount_usd=1e25, transaction_date=at(days=-1)))
    bursts_df = payment_velocity(clean_payments(spark, rows))
    assert collect_by_key(bursts_df, "transaction_id", "attempts", "attempted_aud") == {
        "d": (5, 50.0),
        "e": (5, 50.0),
    }
