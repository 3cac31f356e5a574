"""Idempotent appends.

A load is first staged in ``TABLE/_loads/NAME``, where it is invisible to readers. Its data files
are then moved into the table. The staging folder remains as a record of the load, so a retry moves
only the files left behind by a crash.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources import files
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

_JOINED = "_JOINED"


def compute_load_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint that depends only on the rows and how often each occurs."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"rows{row_count}x{int(hash_sum or 0) % 2**64:016x}"


def append_once(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_name: str,
    origin_columns: Sequence[str] = (),
) -> None:
    """Append ``df`` to an existing table by column name, unless the load is already committed.

    ``origin_columns`` lists extra provenance columns to write, as in :meth:`Warehouse.append`.
    """
    folder = _load_path(warehouse, table, load_name)
    if not files.is_complete(warehouse.spark, folder):
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in warehouse.read(table).schema
        ]
        writer = df.select(*columns, *origin_columns).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(folder, mode="overwrite")
    _commit_load(warehouse, table, folder)


def is_latest_load(warehouse: Warehouse, table: Table, load_name: str) -> bool:
    """Return whether the named load was the most recent change to the table."""
    spark = warehouse.spark
    marker_path = f"{_load_path(warehouse, table, load_name)}/{_JOINED}"
    if not files.exists(spark, marker_path):
        return False
    return files.get_modification_time(spark, marker_path) >= warehouse.changed_at(
        table
    )


def recover_loads(warehouse: Warehouse, table: Table) -> list[str]:
    """Finish any commits interrupted by a crash and return the names of all committed loads."""
    load_names = files.names(
        warehouse.spark, _load_path(warehouse, table, ""), prefix=""
    )
    folders = {name: _load_path(warehouse, table, name) for name in load_names}
    complete_loads = [
        name for name in load_names if files.is_complete(warehouse.spark, folders[name])
    ]
    for name in complete_loads:
        _commit_load(warehouse, table, folders[name])
    return complete_loads


def record_loads(warehouse: Warehouse, table: Table, load_names: Iterable[str]) -> None:
    """Mark the given loads as already committed after a table has been rewritten."""
    for name in load_names:
        files.mark_complete(warehouse.spark, _load_path(warehouse, table, name))


def _load_path(warehouse: Warehouse, table: Table, load_name: str) -> str:
    return f"{warehouse.path(table)}/_loads/{load_name}"


def _commit_load(warehouse: Warehouse, table: Table, folder: str) -> None:
    spark = warehouse.spark
    if staged_files := files.names(spark, folder, prefix="part-"):
        # Mark the table as modified before moving files, so a crash cannot hide the change.
        files.mark_complete(spark, warehouse.path(table))
        files.touch(spark, f"{folder}/{_JOINED}")
        for file_name in staged_files:
            files.move(
                spark, f"{folder}/{file_name}", f"{warehouse.path(table)}/{file_name}"
            )
        warehouse.forget_cached(table)
