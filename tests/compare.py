"""Reading results back, and comparing them with DuckDB's."""

import duckdb
import pyarrow as pa
import pytest

from paylake.crosscheck import build_crosscheck_sql
from paylake.sources import tables
from paylake.sources.schemas import INPUT_SCHEMAS

# The statement that says what each silver and gold table holds.
STORED_TABLES = {
    tables.SILVER_CUSTOMER: "clean_customers",
    tables.SILVER_CUSTOMER_REJECTS: "customer_rejects",
    tables.SILVER_MERCHANT: "clean_merchants",
    tables.SILVER_MERCHANT_REJECTS: "merchant_rejects",
    tables.SILVER_TRANSACTION: "clean_transactions",
    tables.SILVER_TRANSACTION_REJECTS: "transaction_rejects",
    tables.SILVER_LOG: "clean_logs",
    tables.GOLD_CUSTOMER: "dim_customer",
    tables.GOLD_MERCHANT: "dim_merchant",
    tables.GOLD_LOG_AGG: "dim_log_agg",
    tables.GOLD_FACT: "fact_transactions",
}

# Columns that are not rounded, so that the order of additions shows in their last digits.
_UNROUNDED_COLUMNS = {"exposure", "avg_gap_seconds"}


def collect_tuples(rows, *columns):
    """Some or all columns of a DataFrame as a list of tuples, in the DataFrame's order."""
    return _arrow_to_tuples((rows.select(*columns) if columns else rows).toArrow())


def collect_sorted_tuples(rows, *columns):
    return sorted(collect_tuples(rows, *columns), key=_nulls_last)


def collect_by_key(rows, key, *columns):
    """A dict from a unique key to one column's value or to a tuple of several."""
    found = collect_tuples(rows, key, *columns)
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in found}
    assert len(result) == len(found), f"{key} is not unique"
    return result


def expected_table(name, data_dir):
    """The result of a cross-check statement on a data folder."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(build_crosscheck_sql(name)).to_arrow_table()


def expected_rows(name, data_dir):
    return expected_table(name, data_dir).to_pylist()


def assert_matches_sql(rows, name, data_dir, ordered=False):
    """Check column names, types and every value against a cross-check statement."""
    actual = rows if isinstance(rows, pa.Table) else rows.toArrow()
    expected = expected_table(name, data_dir)
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    actual_rows = _arrow_to_tuples(actual)
    wanted_rows = _arrow_to_tuples(expected)
    if not ordered:
        actual_rows.sort(key=_nulls_last)
        wanted_rows.sort(key=_nulls_last)
    assert len(actual_rows) == len(wanted_rows)
    unrounded = [name in _UNROUNDED_COLUMNS for name in expected.column_names]
    for found, wanted in zip(actual_rows, wanted_rows):
        tolerant = tuple(
            pytest.approx(value, rel=1e-9) if loose and value else value
            for value, loose in zip(wanted, unrounded)
        )
        assert found == tolerant


def _column_names_and_types(table: pa.Table):
    return [(field.name, str(field.type)) for field in table.schema]


def _arrow_to_tuples(table: pa.Table):
    # NaN differs from itself, so it is replaced by a value that can be compared and sorted.
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns))


def _nulls_last(row):
    return [(value is None, isinstance(value, str), value) for value in row]
