"""Tests for streaming jobs across micro-batches: late data, corrections, restarts and failures."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paylake.domain import DEFAULT_AS_OF
from paylake.operators import ordered
from paylake.silver.customers import clean_customers
from paylake.silver.merchants import clean_merchants
from paylake.sources import files, scratch
from paylake.sources.keyed_table import KeyedTable
from paylake.streaming.logs import ComponentErrors, LogIngest, LogMatch
from paylake.streaming.payments import (
    CleanTransactions,
    FraudAlerts,
    FraudBands,
    HourlyKpis,
)
from paylake.streaming.sessions import CustomerSessions
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.rows import (
    create_arrow_table,
    at,
    customer,
    create_input_df,
    fraud,
    log,
    payment,
)
from tests.work import count_file_scans


class StreamingJobHarness:
    """Writes landing files and runs a new job instance on the same state directory each time."""

    def __init__(self, spark, folder, job_type, *job_args):
        self.landing = folder / "landing"
        self.new_job = lambda: job_type(spark, str(folder / "job"), *job_args)
        self._numbers = count()
        for name in job_type.inputs:
            (self.landing / f"{name}.parquet").mkdir(parents=True)

    def land(self, *rows):
        name = "bronze_log" if "log_id" in rows[0] else "bronze_transaction"
        path = self.landing / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
        pq.write_table(create_arrow_table(name, rows), path)

    def deliver(self, *rows):
        self.land(*rows)
        job = self.new_job()
        job.catch_up(str(self.landing))
        return job.result()


def test_ingest_preserves_duplicates_without_reprocessing_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LogIngest)
    assert harness.deliver(log(), log()).count() == 2
    harness.new_job().catch_up(str(harness.landing))
    assert harness.deliver(log()).count() == 3


def test_corrections_move_payment_between_clean_and_reject_tables(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CleanTransactions)

    def process_row(row):
        clean_df = harness.deliver(row)
        rejects_df = harness.new_job().tables.rejects.read()
        return collect_tuples(clean_df, "amount_usd"), collect_tuples(
            rejects_df, "reject_reason"
        )

    assert process_row(payment(transaction_status="PENDING")) == (
        [],
        [("STATUS_INVALID",)],
    )
    assert process_row(payment(load_timestamp=at(days=2))) == ([(10.0,)], [])
    assert process_row(payment(load_timestamp=at(days=1), amount_usd=-1.0)) == (
        [(10.0,)],
        [],
    )
    assert process_row(payment(load_timestamp=at(days=3), currency=None)) == ([], [])


def test_correction_retracts_payment_from_original_hour(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyKpis)
    harness.deliver(
        fraud(), payment("other", transaction_date=at(hours=5), amount_usd=1e25)
    )
    hourly_kpis_df = harness.deliver(
        payment(transaction_date=at(hours=5), load_timestamp=at(days=1)),
        payment(
            "other",
            transaction_date=at(hours=5),
            amount_usd=0.01,
            load_timestamp=at(days=1),
        ),
    )
    assert collect_tuples(hourly_kpis_df) == [(at(hours=5), 2, 100.0, 10.01, 0, 0)]


@pytest.mark.parametrize(
    ("job", "total"),
    [
        ((HourlyKpis,), "approved_revenue_aud"),
        ((FraudBands, DEFAULT_AS_OF, 90), "approved_amount_aud"),
    ],
)
def test_extreme_amounts_are_aggregated_and_retracted_without_precision_loss(
    spark, tmp_path, job, total
):
    harness = StreamingJobHarness(spark, tmp_path, *job)
    extreme_amounts = {"a": 1e37, "b": 1e300}
    rows = [payment(key, amount_usd=amount) for key, amount in extreme_amounts.items()]
    assert collect_tuples(harness.deliver(fraud(), payment("c"), *rows), total) == [
        (pytest.approx(1e300),)
    ]
    rows = [
        payment(key, amount_usd=0.01, load_timestamp=at(days=1))
        for key in extreme_amounts
    ]
    assert collect_tuples(harness.deliver(*rows), total) == [(10.02,)]


@pytest.mark.parametrize("job_type", [HourlyKpis, CustomerSessions, LogMatch])
def test_small_batch_avoids_full_scan_of_stored_payments(spark, tmp_path, job_type):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    backdated_fields = {"transaction_date": at(days=-30)}
    harness.deliver(
        *[payment(f"old {i}", customer_id=i, **backdated_fields) for i in range(50)]
    )
    state_dirs = ("ledger", "sessions", "instants")
    state_files = [
        file
        for name in state_dirs
        for file in (tmp_path / "job" / name).rglob("part-*")
    ]
    assert state_files
    for file in state_files:
        # Corrupt the data but keep the Parquet footer, so a scan fails unless it skips the row groups.
        content = file.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        corrupted = (
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
        files.write_bytes(spark, str(file), corrupted)
    for row in (payment(), payment(amount_usd=5.0, load_timestamp=at(days=1))):
        harness.land(row)
        harness.new_job().catch_up(str(harness.landing))


def test_log_match_handles_million_events_for_one_payment_in_one_time_bucket(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, LogMatch)
    event = create_input_df(spark, "bronze_log", [log()]).select(F.struct("*")).scalar()
    event_time_expr = F.expr("event_time + id * INTERVAL '0.000020' SECOND")
    burst_df = spark.range(1_000_000).select("id", F.inline(F.array(event)))
    burst_df.withColumn("event_time", event_time_expr).write.parquet(
        f"{harness.landing}/bronze_log.parquet/burst"
    )
    attempts_df = harness.deliver(
        *[payment(transaction_date=at(seconds=s)) for s in (-6, 7.00001, 21)]
    )
    assert collect_sorted_tuples(attempts_df, "transaction_date", "confirmed_at") == [
        (at(seconds=-6), None),
        (at(seconds=7.00001), at(seconds=7.00002)),
        (at(seconds=21), None),
    ]


def test_reassigning_fraud_updates_bands_for_both_customers(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FraudBands, DEFAULT_AS_OF, 90)
    bands_df = harness.deliver(fraud(), payment("other"))
    assert collect_tuples(bands_df, "customer_id", "fraud_share_pct") == [(1, 50.0)]
    bands_df = harness.deliver(fraud(customer_id=2, load_timestamp=at(days=1)))
    assert collect_tuples(bands_df, "customer_id", "fraud_share_pct") == [(2, 100.0)]


def test_alert_is_emitted_once_and_never_retracted(spark, tmp_path):
    customers_df = clean_customers(
        create_input_df(spark, "bronze_customer", [customer(risk_score=701)])
    )
    merchants_df = clean_merchants(create_input_df(spark, "bronze_merchant", []))
    harness = StreamingJobHarness(
        spark, tmp_path, FraudAlerts, customers_df, merchants_df
    )
    harness.deliver(fraud(), fraud())
    alerts_df = harness.deliver(
        fraud(amount_usd=5.0), payment(load_timestamp=at(days=1))
    )
    assert collect_tuples(alerts_df) == [("T1", 1, "M1", "AU", 701, None, None, True)]
    assert harness.new_job().alerts.changes(1).isEmpty()


def test_log_match_handles_either_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LogMatch)
    harness.deliver(log(event_time=at(seconds=33)))
    attempts_df = harness.deliver(
        payment(transaction_date=at(seconds=28)),
        payment(transaction_date=at(seconds=27.5)),
    )
    assert collect_sorted_tuples(attempts_df, "transaction_date", "confirmed_at") == [
        (at(seconds=27.5), None),
        (at(seconds=28), at(seconds=33)),
    ]
    attempts_df = harness.deliver(log(event_time=at(seconds=28), event_type=" error"))
    assert collect_tuples(attempts_df, "confirmed_at") == [(at(seconds=28),)] * 2


def test_log_match_splits_only_skewed_time_buckets_and_deduplicates_attempts(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(ordered, "_LARGE_GROUP", 20, raising=False)
    harness = StreamingJobHarness(spark, tmp_path, LogMatch)
    checkpoint = scratch.checkpoint
    checkpointed_ids = set()

    def checkpoint_spy(df):
        df = checkpoint(df)
        if "transaction_id" in df.columns:
            checkpointed_ids.update(collect_tuples(df, "transaction_id"))
        return df

    monkeypatch.setattr(scratch, "checkpoint", checkpoint_spy)
    attempts = [
        payment("calm"),
        *[payment(transaction_date=at(seconds=s)) for s in range(25)],
    ]
    harness.deliver(*attempts)
    harness.land(log(event_time=at(seconds=12)), log(transaction_id="calm"))
    expected_skewed = [
        ("T1", at(seconds=s), at(seconds=12) if 7 <= s <= 12 else None)
        for s in range(25)
    ]
    for df in (harness.deliver(*attempts), harness.new_job().attempts.changes(1)):
        actual = collect_sorted_tuples(
            df, "transaction_id", "transaction_date", "confirmed_at"
        )
        assert actual == [*expected_skewed, ("calm", at(), at())]
    assert checkpointed_ids == {("T1",)}


def test_late_attempt_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CustomerSessions)
    sessions_df = harness.deliver(
        payment("a"), payment("a", transaction_date=at(hours=1))
    )
    assert collect_sorted_tuples(sessions_df) == [
        (1, at(), at(), 1),
        (1, at(hours=1), at(hours=1), 1),
    ]
    sessions_df = harness.deliver(payment("b", transaction_date=at(minutes=30)))
    assert collect_tuples(sessions_df) == [(1, at(), at(hours=1), 2)]


def test_session_batch_stores_one_row_for_payment_in_single_time_bucket(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, CustomerSessions)
    commit = KeyedTable.commit
    scan_counts = []

    def commit_spy(table, version, df, deleted=None):
        if "cell" in table.keys:
            scan_counts.append(count_file_scans(df))
        commit(table, version, df, deleted)

    monkeypatch.setattr(KeyedTable, "commit", commit_spy)
    incomplete_rows = [
        payment(None),
        payment(customer_id=None),
        payment(transaction_date=None),
    ]
    harness.deliver(payment("a"), payment("b"), payment("b"), *incomplete_rows)
    sessions_df = harness.deliver(
        payment("a", transaction_date=at(minutes=30)), payment("b")
    )
    assert collect_tuples(sessions_df) == [(1, at(), at(minutes=30), 2)]
    batch_df = spark.read.parquet(str(tmp_path / "job" / "current_batch"))
    batch_rows = collect_sorted_tuples(batch_df, "transaction_id", "cell")
    assert collect_tuples(harness.deliver(*incomplete_rows)) == [
        (1, at(), at(minutes=30), 2)
    ]
    assert batch_rows == [("a", at(minutes=30)), ("a", None), ("b", at())]
    assert scan_counts == [2, 2, 2]


@pytest.mark.parametrize(
    ("job_type", "make_row", "counter"),
    [
        (ComponentErrors, log, "event_count"),
        (HourlyKpis, payment, "transaction_count"),
        (CustomerSessions, payment, "attempts"),
    ],
)
@pytest.mark.parametrize("stored_before_failing", [False, True])
def test_retried_batch_is_counted_exactly_once(
    spark, tmp_path, job_type, make_row, counter, stored_before_failing
):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.deliver(make_row("a"))
    harness.land(make_row("a"), make_row("b"))
    failing_job = harness.new_job()

    def apply_and_fail(batch_df, batch_id):
        if stored_before_failing:
            job_type.apply(failing_job, batch_df, batch_id)
        raise OSError("made up for the test")

    failing_job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(str(harness.landing))
    assert set(
        collect_tuples(harness.deliver(make_row("b"), make_row("c")), counter)
    ) == {(3,)}


def test_running_job_processes_landing_files_incrementally(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LogIngest)
    job = harness.new_job()
    harness.land(log("a"))
    harness.land(log("b"))
    query = job.start(str(harness.landing), every="100 milliseconds", bytes_per_batch=1)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [progress.numInputRows for progress in query.recentProgress][:2] == [
            1,
            1,
        ]
    finally:
        query.stop()
