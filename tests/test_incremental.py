"""Check that incremental merges match a full rebuild, including after replays and crashes."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from paylake.incremental import queries
from paylake.incremental.totals import DailyTotals
from paylake.operators import joins
from paylake.silver.queries import clean_transactions
from paylake.sources import buckets, tables
from paylake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from paylake.sources.schemas import INPUT_SCHEMAS
from paylake.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    collect_sorted_tuples,
    collect_tuples,
)
from tests.rows import at, create_input_df, payment, create_df


def raw(spark, *rows):
    return create_input_df(spark, "bronze_transaction", rows)


def create_empty_warehouse(spark, folder, table=tables.BRONZE_TRANSACTION):
    warehouse = Warehouse(spark, str(folder))
    warehouse.create_if_missing(table, INPUT_SCHEMAS[table.name])
    return warehouse


def crash(*arguments, **keywords):
    raise OSError("made up for the test")


@pytest.mark.parametrize("words", [1, 64])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    expected = [(key,) for key in (*range(0, 1000, 7), None)]
    df = create_df(spark, "id bigint", [(key,) for key in (*range(1000), None)])
    keys_df = create_df(spark, "id bigint", [*expected, *expected, (-1,)])
    assert collect_sorted_tuples(joins.bloom_semi_join(df, keys_df, "id")) == expected


def test_restatement_returns_same_report_after_restart(
    spark, small_dir, tmp_path, monkeypatch
):
    commit = KeyedTable.commit

    def crash_after_ledger_commit(table, version, rows, deleted=None):
        (crash if version == 1 and deleted is not None else commit)(
            table, version, rows, deleted
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "commit", crash_after_ledger_commit)
        queries.restate_daily_totals(spark, small_dir, str(tmp_path))
    report_df = queries.restate_daily_totals(spark, small_dir, str(tmp_path))
    assert_matches_sql(report_df, "restate_daily_totals", small_dir)


def test_merge_rewrites_only_affected_dates_and_deletes_empty_dates(spark, tmp_path):
    daily_totals = DailyTotals(spark, str(tmp_path))
    daily_totals.merge(
        raw(spark, payment("moves"), payment("stays", transaction_date=at(days=-1)))
    )
    redated_payment = payment(
        "moves", transaction_date=at(days=1), load_timestamp=at(days=2)
    )
    correction_df = raw(spark, redated_payment)
    version = daily_totals.merge(correction_df)
    assert collect_by_key(
        daily_totals.table.changes(version), "transaction_date_key", DELETED_COLUMN
    ) == {
        date(2025, 6, 15): True,
        date(2025, 6, 16): False,
    }
    assert collect_sorted_tuples(daily_totals.restatement(version)) == [
        (date(2025, 6, 14), 1, 1, 10.0, 10.0, False),
        (date(2025, 6, 15), 1, 0, 10.0, 0.0, True),
        (date(2025, 6, 16), 0, 1, 0.0, 10.0, True),
    ]
    assert daily_totals.table.changes(daily_totals.merge(correction_df)).isEmpty()


def test_totals_are_exact_after_adding_and_retracting_large_amounts(spark, tmp_path):
    daily_totals = DailyTotals(spark, str(tmp_path))
    amount_by_day = {0: 1e37, 1: 1e300, 2: 1.5e308}

    def merge_and_collect_totals(*rows):
        restated_df = daily_totals.restatement(daily_totals.merge(raw(spark, *rows)))
        return [row[4] for row in collect_sorted_tuples(restated_df)]

    def make_payment(day, prefix, amount, **overrides):
        return payment(
            f"{prefix}{day}",
            transaction_date=at(days=day),
            amount_usd=amount,
            **overrides,
        )

    small_rows = [make_payment(day, "small", 0.01) for day in amount_by_day]
    large_rows = [
        make_payment(day, "large", amount, currency="GBP")
        for day, amount in amount_by_day.items()
    ]
    assert merge_and_collect_totals(*small_rows, *large_rows) == pytest.approx(
        [1.9e37, 1.9e300, float("inf")], 1e-15
    )
    corrections = [
        make_payment(day, "large", 0.02, load_timestamp=at(days=9))
        for day in amount_by_day
    ]
    assert merge_and_collect_totals(*corrections) == [0.03] * 3
