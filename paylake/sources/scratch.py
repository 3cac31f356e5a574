"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paylake.sources import files

Spill = Callable[[DataFrame], DataFrame]

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder. On a cluster that would be
    invisible to the executors, so the missing setting is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="paylake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage for the lifetime of the application."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"paylake-{purpose}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back to truncate the lineage.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    Iterative joins need this because size estimates multiply with every iteration.
    """
    return _materialize_to_parquet(
        rows, f"{create_folder(rows.sparkSession, 'spill')}/rows", compression
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Spill]:
    """Yield a function like :func:`spill` whose tables are released when the context exits.

    Use :func:`spill` itself for any result that must outlive the context.
    """
    with files.temporary_folder(
        spark, get_shared_folder(spark), "paylake-work"
    ) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid4().hex}")


def _materialize_to_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
