"""Tests that an existing warehouse stays consistent through corrections, rebuilds and archiving."""

import pyarrow.parquet as pq
import pytest
from paylake.plans import queries
from paylake.sources import files, loads, tables
from paylake.sources.schemas import INPUT_SCHEMAS
from paylake.sources.warehouse import Warehouse
from tests.compare import (
    collect_sorted_tuples,
    collect_tuples,
)
from tests.rows import at, create_input_df, log, payment


def crash(*arguments):
    raise OSError("made up for the test")


def test_append_once_recovers_partial_load_without_duplicates(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    table = tables.BRONZE_TRANSACTION
    warehouse.create_if_missing(table, INPUT_SCHEMAS[table.name])
    df = create_input_df(
        spark, table.name, [payment(str(i)) for i in range(40)]
    ).repartition(4)
    move_side_effects = iter([files.move, crash])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            files, "move", lambda *arguments: next(move_side_effects)(*arguments)
        )
        loads.append_once(warehouse, table, df, loads.compute_load_fingerprint(df))
    for retry_df in (df, df.repartition(3)):
        loads.append_once(
            warehouse, table, retry_df, loads.compute_load_fingerprint(retry_df)
        )
    assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(df)
