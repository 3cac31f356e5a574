"""Read and write a corpus's token ids as compact binary files, in ascending document order.

A token folder holds one ``tokens-*.s8b`` file per task and a Parquet ``index``. A file is a
sequence of frames, each a few megabytes. A frame consists of the eight-byte :data:`MAGIC` and four
:mod:`~paylake.llm.simple8b` streams: delta-encoded document ids, a null mask for those ids, token
counts per document, and the token ids. The index has one row per frame.

Each task attempt writes to a unique file name, and Spark commits the index last. A folder with an
index is therefore complete, and partial files left by a lost executor are never read.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import documents, simple8b
from paylake.llm.batches import (
    Batches,
    binary_slices,
    limit_batch_size,
    map_batches,
    lengths_to_offsets,
)
from paylake.llm.tokenizing import BATCH_BYTES, ID_TYPE, Encoding
from paylake.operators.ordered import add_running_totals
from paylake.sources import files, scratch

MAGIC = b"S8BTOK01"

_FRAME_SCHEMA = (
    "file string, offset long, size long, crc32 long, n_documents long, n_tokens long"
)
_FRAMES_PER_TASK = 16
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3"}


def write_token_files(docs: DataFrame, folder: str, encoding: Encoding) -> None:
    """Tokenize all documents into ``folder``, which must not already contain a token index.

    Null or empty text is encoded as just the end-of-text id. Every row is written, including
    duplicates. Null ids sort last, and rows with the same id are ordered by text hash. Empty input
    produces an empty index. The folder may be on any shared file system accessible to both Spark
    and Arrow.
    """
    spark = docs.sparkSession
    if files.exists(spark, _index_path(folder)):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
    sorted_docs = (
        documents.select_with_key(docs)
        # Break ties by input partition id to avoid skew when many rows are identical.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_file, folder=files.qualify_path(spark, folder), encoding=encoding
    )
    with scratch.workspace(spark) as spill:
        frames = spill(map_batches(sorted_docs, write_partition, _FRAME_SCHEMA))
        index = add_running_totals(
            frames, [], ["file", "offset"], end=F.col("n_tokens")
        )
        index = index.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end")
        index.write.parquet(_index_path(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each document in a token folder.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt frame fails the read.
    """
    index = spark.read.parquet(_index_path(folder))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _FRAMES_PER_TASK
    )
    return map_batches(
        index.repartitionByRange(num_partitions, "start").sortWithinPartitions("start"),
        partial(_read_frames, folder=files.qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _index_path(folder: str) -> str:
    return f"{folder}/index"


def _write_file(batches: Batches, folder: str, encoding: Encoding) -> Batches:
    frames = _encode_frames(batches, encoding)
    if (first_frame := next(frames, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid4().hex}.s8b"
    file_system, path = _resolve_filesystem(folder)
    index = []
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for frame, counts in chain([first_frame], frames):
            location = {"file": file_name, "offset": file.tell(), "size": len(frame)}
            index.append(location | {"crc32": zlib.crc32(frame)} | counts)
            file.write(frame)
    yield pa.RecordBatch.from_pylist(index)


def _encode_frames(
    batches: Batches, encoding: Encoding
) -> Iterator[tuple[bytes, dict[str, int]]]:
    for batch in limit_batch_size(batches, BATCH_BYTES):
        ids, offsets = encoding.encode(batch["text"])
        doc_id_deltas = np.diff(batch["doc_id"].fill_null(0).to_numpy(), prepend=0)
        is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        columns = [
            values.astype(np.uint64)
            for values in (doc_id_deltas, is_null, np.diff(offsets))
        ]
        words = np.concatenate([simple8b.encode(values) for values in (*columns, ids)])
        frame = MAGIC + words.astype(simple8b.WORD_TYPE, copy=False).tobytes()
        yield frame, {"n_documents": batch.num_rows, "n_tokens": len(ids)}


def _read_frames(index: Batches, folder: str) -> Batches:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in index):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            frame = file.read_at(entry["size"], entry["offset"])
        if not frame.startswith(MAGIC) or zlib.crc32(frame) != entry["crc32"]:
            raise OSError(
                f"{entry['file']} is damaged in the frame at byte {entry['offset']}"
            )
        words = np.frombuffer(frame, simple8b.WORD_TYPE, offset=len(MAGIC))
        doc_id_deltas, is_null, lengths, ids = map(
            simple8b.decode, simple8b.split_streams(words)
        )
        offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    np.cumsum(doc_id_deltas).view(np.int64), mask=is_null.astype(bool)
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_slices(ids.astype(ID_TYPE), offsets),
            }
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    url = urlsplit(folder)
    scheme = _ARROW_SCHEMES.get(url.scheme, url.scheme)
    return FileSystem.from_uri(f"{scheme}://{url.netloc}{quote(url.path)}")
