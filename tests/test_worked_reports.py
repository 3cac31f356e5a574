"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime
from itertools import count

import pytest

from paylake.catalog import get_named_queries
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.rows import NOON, at, customer, log, merchant, payment, write_inputs

DECLINED = "DECLINED"
FRAUD = "FRAUD_DETECTED"
TIMEOUT = "TIMED_OUT"
_numbers = count()


def make_payments(num_rows=1, status="APPROVED", amount=10.0, **overrides):
    return [
        payment(
            f"P{next(_numbers)}",
            transaction_status=status,
            amount_usd=amount,
            **overrides,
        )
        for _ in range(num_rows)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, payments=(), customers=(), merchants=(), logs=()):
        data_dir = write_inputs(
            tmp_path,
            bronze_transaction=payments,
            bronze_customer=customers,
            bronze_merchant=merchants,
            bronze_log=logs,
        )
        return get_named_queries()[name](spark, data_dir)

    return run_report


def test_uk_and_gb_rank_separately_with_same_country_name(report):
    customers = [
        customer(i, customer_country=code) for i, code in enumerate(["GB", "UK", "NZ"])
    ]
    payments = (
        make_payments(1, TIMEOUT, customer_id=0)
        + make_payments(1, DECLINED)
        + make_payments(2, FRAUD)
    )
    payments += make_payments(customer_id=2) + make_payments(
        5, "ERROR", transaction_date=at(days=-90)
    )
    assert collect_tuples(report("country_failure_ranking", payments, customers)) == [
        ("UK", 3, 1, 0, 2, 0, "United Kingdom"),
        ("GB", 1, 0, 1, 0, 0, "United Kingdom"),
        ("NZ", 0, 0, 0, 0, 0, "NZ"),
    ]


def test_trend_weeks_start_on_monday_and_cross_months(report):
    saturday = datetime(2025, 5, 31)
    sunday = datetime(2025, 6, 1)
    monday = datetime(2025, 6, 2)
    payments = make_payments(2, transaction_date=saturday) + make_payments(
        1, FRAUD, transaction_date=sunday
    )
    payments += make_payments(transaction_date=monday) + make_payments(
        transaction_date=datetime(2025, 7, 1)
    )
    assert collect_sorted_tuples(report("kpi_trend", payments)) == [
        ("day", saturday.date(), 100.0, 20.0, 0, 0),
        ("day", sunday.date(), 0.0, 0.0, 1, 1),
        ("day", monday.date(), 100.0, 10.0, 0, 0),
        ("month", date(2025, 5, 1), 100.0, 20.0, 0, 0),
        ("month", date(2025, 6, 1), 50.0, 10.0, 1, 1),
        ("week", date(2025, 5, 26), 66.67, 20.0, 1, 1),
        ("week", monday.date(), 100.0, 10.0, 0, 0),
    ]


def test_retention_counts_distinct_approved_payers_per_calendar_month(report):
    cohort_fields = {"account_created_date": date(2025, 5, 31)}
    customers = [customer(customer_id, **cohort_fields) for customer_id in (1, 2, 3)]
    payments = (
        make_payments(2)
        + make_payments(customer_id=2)
        + make_payments(1, DECLINED, customer_id=3)
    )
    payments += make_payments(transaction_date=datetime(2025, 5, 1)) + make_payments(
        transaction_date=at(days=-60)
    )
    assert collect_sorted_tuples(report("cohort_retention", payments, customers)) == [
        (date(2025, 5, 1), 0, 3, 1, 33.33, 10.0),
        (date(2025, 5, 1), 1, 3, 2, 66.67, 30.0),
    ]


def test_top_ten_merchants_break_ties_by_id_and_report_share_of_total_losses(report):
    merchant_ids = [f"M{i:02d}" for i in range(12)]
    payments = [
        row
        for merchant_id in merchant_ids
        for row in make_payments(1, DECLINED, merchant_id=merchant_id)
    ]
    payments += make_payments(4, FRAUD, merchant_id="M11") + make_payments(
        9, merchant_id="M10"
    )
    ranking_df = report(
        "top_merchants_by_lost_revenue", payments, merchants=map(merchant, merchant_ids)
    )
    assert collect_sorted_tuples(
        ranking_df, "loss_rank", "merchant_id", "lost_revenue_aud", "share_pct"
    ) == [
        (1, "M11", 50.0, 31.25),
        *[
            (rank, merchant_id, 10.0, 6.25)
            for rank, merchant_id in enumerate(merchant_ids[:9], 2)
        ],
    ]


def test_thirty_day_rolling_window_includes_both_endpoints(report):
    payments = make_payments(1, FRAUD) + make_payments(2, transaction_date=at(days=30))
    payments += make_payments(
        1, DECLINED, transaction_date=at(days=31)
    ) + make_payments(transaction_date=None)
    assert collect_sorted_tuples(report("merchant_rolling_failures", payments)) == [
        ("M1", NOON.date(), 1, 1, 100.0, 100.0),
        ("M1", at(days=30).date(), 2, 3, 33.33, 33.33),
        ("M1", at(days=31).date(), 1, 3, 33.33, 0.0),
    ]


def test_extreme_amount_does_not_affect_precision_of_later_velocity_window(report):
    payments = [
        row
        for amount in (1e37, 1e300, 0.01, 0.01, 0.01)
        for row in make_payments(amount=amount)
    ]
    payments += make_payments(
        4, amount=0.01, transaction_date=at(minutes=10, seconds=1)
    )
    payments += make_payments(
        1, DECLINED, 0.03, transaction_date=at(minutes=20, seconds=1)
    )
    bursts_df = report("payment_velocity", payments)
    assert collect_sorted_tuples(
        bursts_df, "failed_attempts", "attempts", "attempted_aud"
    ) == [
        *[(0, 5, pytest.approx(1e300, 1e-15))] * 5,
        (1, 5, 0.07),
    ]
