"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import paylake
from paylake.sources import files, scratch

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package so executors do not need it installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Batches:
    """Split batches until each fits within ``max_bytes`` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from limit_batch_size(
                [batch.slice(0, mid), batch.slice(mid)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values`` sliced at consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's code to the executors, once per application."""
    package = Path(paylake.__file__).parent
    buffer = io.BytesIO()
    # If the package is not a directory, it is in an archive that spark-submit already distributed.
    if not package.is_dir() or any(
        "paylake-code" in name for name in spark.sparkContext.listFiles
    ):
        return
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    scratch_dir = scratch.create_folder(spark, "code")
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
