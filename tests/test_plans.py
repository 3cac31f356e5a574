"""Test the jobs that build a persisted warehouse and apply corrections to it."""

import re

import pyarrow.parquet as pq
import pytest
from paylake.catalog import get_named_queries
from paylake.plans import queries
from paylake.sources import schemas, tables
from paylake.sources.tables import Table
from tests.compare import collect_tuples
from tests.rows import NOON, at, customer, payment, write_inputs


def list_parquet_files(folder):
    return set(folder.rglob("part-*.parquet"))


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_dashboard_refresh_rejects_unsupported_lookback(spark, small_dir):
    with pytest.raises(ValueError, match="lookback"):
        queries.dashboard_refresh(spark, small_dir, days=45)


# Synthetic test data; all but the first five lines are intentionally malformed.
VALID_LINE_PREFIX = "T1,M1,7,2025-07-02 10:00:00.25,-1.50,BTC,PAYPAL,APPROVED,"
FEED_LINE_CASES = [
    (VALID_LINE_PREFIX + '"Ash, ""Oak"" & Co"', "LOADED"),
    (VALID_LINE_PREFIX + " padded ", "LOADED"),
    (',"",,,,,,,', "LOADED"),
    (VALID_LINE_PREFIX + '"' + 'long "" line\n' * 20_000 + '"', "LOADED"),
    (",".join(schemas.MANUAL_TRANSACTION.names), "HEADER"),
    ("", "BAD_SHAPE"),
    (VALID_LINE_PREFIX[:-1], "BAD_SHAPE"),
    (VALID_LINE_PREFIX + "bank,extra", "BAD_SHAPE"),
    (VALID_LINE_PREFIX + '"open', "BAD_SHAPE"),
    (VALID_LINE_PREFIX + 'stray"quote', "BAD_SHAPE"),
    (VALID_LINE_PREFIX + '"closed" early', "BAD_SHAPE"),
    (VALID_LINE_PREFIX.replace(",7,", f",{2**63},"), "BAD_VALUE"),
    (VALID_LINE_PREFIX.replace(",7,", ", 7,"), "BAD_VALUE"),
    (VALID_LINE_PREFIX.replace("-1.50", '"1,50"'), "BAD_VALUE"),
    (VALID_LINE_PREFIX.replace("07-02", "02-30"), "BAD_VALUE"),
]


def write_transaction_feed(folder, cases):
    rows = [
        {
            "line_id": line_id,
            "file_name": "a.csv",
            "received_at": NOON,
            "raw_line": line,
        }
        for line_id, (line, _) in enumerate(cases)
    ]
    return write_inputs(folder, transaction_feed=rows)
