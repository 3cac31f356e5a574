"""Pack tokenized documents into training sequences with few splits and little padding.

Documents longer than a sequence are split into full sequences and a remainder. Spark counts the
pieces by length, :mod:`~paylake.llm.cutting_stock` turns that small histogram into packing
patterns, and each piece is assigned to a sequence by its rank among pieces of the same slot size.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm import cutting_stock, documents
from paylake.llm.batches import (
    Batches,
    binary_slices,
    limit_batch_size,
    map_batches,
    lengths_to_offsets,
)
from paylake.llm.cutting_stock import Pattern
from paylake.llm.tokenizing import BATCH_BYTES, ID_TYPE, Encoding
from paylake.operators.ordered import add_running_totals
from paylake.sources import scratch

# Lengths are rounded up to this many significant bits for planning. That leaves a few hundred slot
# sizes at any sequence length, and costs about half a percent of padding.
_SLOT_BITS = 7


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    sequence_length: int = 2048,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` for every piece.

    Each token belongs to exactly one piece. ``start`` is the piece's token offset in its document,
    and ``ids`` holds its token ids as little-endian unsigned 32-bit integers. Sequences are
    numbered from zero and filled contiguously from ``offset`` zero. If the sequence count exceeds
    the theoretical minimum by more than the ``max_padding`` fraction plus one sequence, pieces are
    split further until it is within that limit.

    A null or empty text encodes to just the end token. Every row is packed as a separate document,
    even if its id is null or duplicated. Empty input produces no pieces. Output is deterministic.
    """
    tokenize = partial(_tokenize_and_split, encoding=encoding, longest=sequence_length)
    schema = (
        "doc_id long, text_hash long, doc_tokens long, base long, size long, ids binary"
    )
    tokenized = scratch.spill(
        map_batches(documents.select_with_key(docs), tokenize, schema).withColumn(
            "stored_id", F.monotonically_increasing_id()
        ),
        compression="zstd",
    )
    # Safe to collect: one row per length, so at most sequence_length rows.
    histogram = dict(tokenized.groupBy("size").count().collect())
    longest, patterns = _plan_packing(histogram, sequence_length, max_padding)
    assignments = _assign_to_sequences(tokenized.drop("ids"), longest, patterns)
    bytes_per_id = ID_TYPE.itemsize
    return tokenized.join(assignments.hint("shuffle_hash"), "stored_id").select(
        "doc_id",
        (F.col("base") + F.col("skip")).alias("start"),
        "length",
        F.substring(
            "ids", F.col("skip") * bytes_per_id + 1, F.col("length") * bytes_per_id
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into padded sequences.

    Returns ``(sequence_id, ids, lengths, doc_ids)`` for every sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = np.full(sequence_length, pad_id, ID_TYPE).tobytes()
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.substring(F.concat(token_ids, F.lit(padding)), 1, len(padding)).alias(
                "ids"
            ),
            F.col("pieces.length").alias("lengths"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _tokenize_and_split(batches: Batches, encoding: Encoding, longest: int) -> Batches:
    for batch in limit_batch_size(batches, BATCH_BYTES):
        ids, offsets = encoding.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // longest)
        doc_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        ) * longest
        boundaries = np.append(offsets[doc_indices] + piece_starts, len(ids))
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices)
                    for name in documents.KEY_COLUMNS
                },
                "doc_tokens": doc_tokens[doc_indices],
                "base": piece_starts,
                "size": np.diff(boundaries),
                "ids": binary_slices(ids, boundaries),
            }
        )


def _round_up_to_slot(length: int, longest: int) -> int:
    step = 1 << max(length.bit_length() - _SLOT_BITS, 0)
    return min(-(-length // step) * step, longest)


def _plan_packing(
    histogram: Mapping[int, int], sequence_length: int, max_padding: float
) -> tuple[int, list[Pattern]]:
    """Return a maximum piece length that meets the padding limit, and its packing patterns."""
    min_sequences = -(
        -sum(size * count for size, count in histogram.items()) // sequence_length
    )
    longest = sequence_length
    while True:
        demand = Counter()
        for size, count in histogram.items():
            demand[longest] += size // longest * count
            if remainder := size % longest:
                demand[_round_up_to_slot(remainder, longest)] += count
        patterns = cutting_stock.solve(+demand, sequence_length)
        n_sequences = sum(pattern.repeats for pattern in patterns)
        if n_sequences - 1 <= min_sequences * (1 + max_padding) or longest == 1:
            return longest, patterns
        longest //= 2


def _assign_to_sequences(
    tokenized: DataFrame, longest: int, patterns: list[Pattern]
) -> DataFrame:
    """Split pieces to at most ``longest`` tokens and assign them to sequences.

    Returns ``(stored_id, skip, length, sequence_id, offset)`` for each resulting piece.
    """
    slots_json = str(
        [_round_up_to_slot(length, longest) for length in range(longest + 1)]
    )
    pieces = (
        tokenized.withColumn(
            "skip", F.explode(F.expr(f"sequence(0L, size - 1, {longest}L)"))
        )
        .withColumn("length", F.least(F.col("size") - F.col("skip"), F.lit(longest)))
        .withColumn(
            "slot",
            F.from_json(F.lit(slots_json), "array<int>")[F.col("length").cast("int")],
        )
        .withColumn("shuffled", F.xxhash64(*documents.KEY_COLUMNS, "base", "skip"))
        .select("stored_id", "skip", "length", "slot", "shuffled")
    )
    ranked = add_running_totals(pieces, ["slot"], ["shuffled"], rank=F.lit(1))
    # Safe to broadcast: one row per pattern and slot size, regardless of the document count.
    plan = F.broadcast(_build_rank_ranges(tokenized.sparkSession, patterns))
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("slot"), "rank")
    return (
        ranked.join(plan, "slot")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select("stored_id", "skip", "length", "sequence_id", "offset")
    )


def _build_rank_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table that maps each slot size's rank ranges to ranges of sequence ids."""
    ranges = []
    allocated = Counter()
    first_sequence = 0
    for slot_counts, repeats in patterns:
        for slot, count in slot_counts.items():
            first_rank = allocated[slot] + 1
            allocated[slot] += count * repeats
            ranges.append((slot, first_rank, allocated[slot], first_sequence, count))
        first_sequence += repeats
    column_names = ["slot", "first_rank", "last_rank", "first_sequence", "per_sequence"]
    columns = np.array(ranges, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
