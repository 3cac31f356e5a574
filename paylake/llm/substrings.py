"""Substring deduplication using content-defined chunking with a gear rolling hash.

A chunk boundary is placed wherever the hash of the last 16 characters is a local minimum.
Boundaries depend only on nearby text, so a passage produces the same chunks wherever it appears,
and an insertion affects only adjacent chunks. Chunks are then deduplicated by digest across the
corpus.

A passage rarely starts or ends on a boundary. Each span of duplicate chunks is therefore extended
in both directions, word by word, while it matches the context around the first occurrence of its
edge chunk. The minimum length is applied to the extended span.
"""

from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paylake.llm import documents
from paylake.llm.batches import Batches, limit_batch_size, map_batches
from paylake.llm.expressions import let
from paylake.llm.screening import flag_candidate_matches
from paylake.operators.joins import lookup_join, semi_join
from paylake.sources import scratch

_GEAR_BITS = 16
_GEAR = np.random.default_rng(0).permutation(2**_GEAR_BITS).astype(np.uint16)
# A boundary snaps to the start of the next word if it is within this many characters.
_MAX_SNAP = 16
# Maximum span extension on each side, in multiples of the horizon (about eight chunks).
_CONTEXT_HORIZONS = 16
_WHITESPACE_TO_SPACE = str.maketrans(dict.fromkeys(documents.WHITESPACE, " "))
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CONTEXT_SCHEMA = pa.schema(
    {"digest": pa.int64(), "before": pa.string(), "after": pa.string()}
)


def remove_repeated_passages(
    docs: DataFrame, horizon: int = 24, min_chars: int = 80
) -> DataFrame:
    """Remove duplicate passages across the corpus, keeping the first occurrence of each.

    Returns ``(doc_id, text, removed_spans, n_removed_chars, n_repeated_chars)`` for every row.

    Occurrences are ordered by document id (nulls last) and position. Duplicate chunks are removed
    from ``text`` only if they form a span of at least ``min_chars``, including matching words on
    either side, so common phrases are preserved. Spans are end-exclusive code point offsets into
    the original text. ``n_repeated_chars`` also counts the chunks of first occurrences. Chunks
    average twice ``horizon`` characters. A run of a single repeated word contains no chunk
    boundary, so such runs are left to the quality rules.

    Null text stays null. Rows with the same id and text are treated as one document and get the
    same result. Empty input produces empty output.
    """
    chunked = map_batches(
        documents.select_with_key(docs),
        partial(_chunk_documents, horizon=horizon),
        "doc_id long, text_hash long, cuts array<int>, digests array<long>",
    )
    reach = horizon * _CONTEXT_HORIZONS
    with scratch.workspace(docs.sparkSession) as spill:
        chunks = spill(_find_duplicate_chunks(spill(chunked)))
        first_occurrences = spill(_find_first_occurrences(chunks))
        doc_spans = spill(_find_repeated_spans(chunks, first_occurrences, min_chars))
        contexts = spill(
            _get_first_occurrence_context(
                doc_spans, first_occurrences, documents.select_with_key(docs), reach
            )
        )
        duplicates = spill(_with_context(doc_spans, contexts))
        meets_min_length = F.col("end") - F.col("start") >= min_chars
        short_spans = duplicates.where(~meets_min_length)
        extendable_spans = spill(
            _filter_by_extended_length(
                short_spans, documents.select_with_key(docs), reach, min_chars
            )
        )
        spans_to_remove = duplicates.where(meets_min_length).unionByName(
            extendable_spans
        )
        repeated = doc_spans.select(*documents.KEY_COLUMNS, F.inline("repeated"))
        repeated = repeated.unionByName(
            _find_source_chunks(extendable_spans, doc_spans, first_occurrences)
        )
        doc_spans = scratch.spill(_group_spans_by_document(repeated, spans_to_remove))

    originals = documents.select_with_key(docs, F.isnotnull("text").alias("has_text"))
    remove_spans_udf = F.arrow_udf(
        lambda texts, span_lists: _remove_spans(texts, span_lists, reach),
        f"text string, removed {_SPANS_SCHEMA}",
    )
    # Only send texts with spans to remove to the Python worker.
    removal_result = remove_spans_udf(
        F.when(F.size("copied") > 0, F.col("text")), F.col("copied")
    )
    removed, repeated = (
        F.coalesce(name, F.array().cast(_SPANS_SCHEMA))
        for name in ("cut.removed", "repeated")
    )
    return (
        lookup_join(originals, doc_spans, documents.KEY_COLUMNS)
        .withColumn("cut", removal_result)
        .select(
            "doc_id",
            F.coalesce("cut.text", F.when(F.col("has_text"), F.col("text"))).alias(
                "text"
            ),
            removed.alias("removed_spans"),
            _count_covered_chars(removed).alias("n_removed_chars"),
            _count_covered_chars(F.concat(removed, repeated)).alias("n_repeated_chars"),
        )
    )


def find_chunk_boundaries(text: str, horizon: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the text length."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = _gear_hashes(code_points)
    window_min = _sliding_minimum(hashes, horizon)
    center_hashes = hashes[horizon:-horizon]
    left_min = window_min[: len(center_hashes)]
    right_min = window_min[horizon + 1 :]
    cut_points = (
        np.flatnonzero((center_hashes < left_min) & (center_hashes <= right_min))
        + horizon
        + 1
    )
    word_starts = np.append(np.flatnonzero(code_points <= ord(" ")) + 1, len(text))
    snapped = word_starts[np.searchsorted(word_starts, cut_points)]
    cut_points = np.where(snapped - cut_points <= _MAX_SNAP, snapped, cut_points)
    boundaries = np.concatenate([[0], cut_points, [len(text)]])
    return boundaries[np.append(True, boundaries[1:] != boundaries[:-1])].astype(
        np.int32
    )


def _gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[character]`` at every position by window doubling."""
    hashes = _GEAR[code_points.astype(np.uint16)]
    width = 1
    while width < _GEAR_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _chunk_documents(batches: Batches, horizon: int) -> Batches:
    for batch in limit_batch_size(batches):
        boundaries, digests = [], []
        for text in batch["text"].to_pylist():
            boundaries.append(find_chunk_boundaries(text, horizon))
            chunks = [
                text[start:end].encode()
                for start, end in pairwise(boundaries[-1].tolist())
            ]
            digests.append(
                np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
            )
        yield (
            batch.select(documents.KEY_COLUMNS)
            .append_column("cuts", pa.array(boundaries, pa.list_(pa.int32())))
            .append_column("digests", pa.array(digests, pa.list_(pa.int64())))
        )


def _find_duplicate_chunks(chunked: DataFrame) -> DataFrame:
    chunks = chunked.select(
        "*", F.posexplode("digests").alias("index", "digest")
    ).select(
        *documents.KEY_COLUMNS,
        "digest",
        F.expr("cuts[index]").alias("start"),
        F.expr("cuts[index + 1] - cuts[index]").alias("length"),
    )
    # Most chunks are unique, and a count filters them out more cheaply than a min aggregation.
    return semi_join(
        chunks, chunks.groupBy("digest").count().where("count > 1"), "digest"
    )


def _occurrence_key() -> Column:
    return F.struct(*documents.key_sort_fields(), "start")


def _find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return ``(digest, length, first)`` for each chunk that occurs at more than one location."""
    return (
        chunks.groupBy("digest", "length")
        .agg(
            F.min(_occurrence_key()).alias("first"),
            F.max(_occurrence_key()).alias("last"),
        )
        .where("first <> last")
        .drop("last")
    )


def _find_repeated_spans(
    chunks: DataFrame, first_occurrences: DataFrame, min_chars: int
) -> DataFrame:
    """Collect each document's recurring ``chunks`` and merge them into spans.

    ``repeated`` holds spans that already meet ``min_chars``. ``copied`` holds spans that duplicate
    earlier text, regardless of length because they may still be extended.
    """
    end = F.col("start") + F.col("length")
    is_copy = _occurrence_key() != F.col("first")
    chunk_struct = F.struct(
        "start", end.alias("end"), "digest", is_copy.alias("is_copy")
    )
    long_spans = F.filter(
        _merge_adjacent_chunks(F.col("chunks")),
        lambda span: span.end - span.start >= min_chars,
    )
    repeated = F.transform(long_spans, lambda span: span.dropFields("head", "tail"))
    copied = let(
        F.filter("chunks", lambda chunk: chunk["is_copy"]), _merge_adjacent_chunks
    )
    return (
        lookup_join(chunks, first_occurrences, ["digest", "length"], "inner")
        .groupBy(*documents.KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(chunk_struct)).alias("chunks"))
        .select(
            *documents.KEY_COLUMNS,
            "chunks",
            repeated.alias("repeated"),
            copied.alias("copied"),
        )
    )


def _merge_adjacent_chunks(chunks: Column) -> Column:
    """Merge adjacent chunks of a sorted array into spans.

    ``head`` and ``tail`` are the digests of a span's first and last chunks.
    """

    def build_span(head: Column, tail: Column) -> Column:
        fields = {
            "start": head.start,
            "end": tail.end,
            "head": head.digest,
            "tail": tail.digest,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    heads = F.filter(
        chunks, lambda chunk, i: ~chunk.start.eqNullSafe(F.get(chunks, i - 1).end)
    )
    tails = F.filter(
        chunks, lambda chunk, i: ~chunk.end.eqNullSafe(F.get(chunks, i + 1).start)
    )
    return F.zip_with(heads, tails, build_span)


def _get_first_occurrence_context(
    doc_spans: DataFrame, first_occurrences: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Return the ``(digest, before, after)`` context of each edge chunk's first occurrence."""
    edge_digests = doc_spans.select(
        F.explode(F.concat("copied.head", "copied.tail")).alias("digest")
    )
    edge_chunks = semi_join(
        first_occurrences, edge_digests.distinct(), "digest"
    ).select("digest", "length", "first.*")
    locations = F.collect_list(F.struct("digest", "start", "length")).alias("places")
    return map_batches(
        _aggregate_and_join_texts(edge_chunks, locations, texts),
        partial(_extract_batch_contexts, reach=reach),
        "digest long, before string, after string",
    ).distinct()


def _aggregate_and_join_texts(
    df: DataFrame, agg_expr: Column, texts: DataFrame
) -> DataFrame:
    """Aggregate ``df`` by document key with ``agg_expr`` and inner join the result to ``texts``."""
    candidate_texts = flag_candidate_matches(
        texts, df, documents.KEY_COLUMNS, "is_wanted"
    ).where("is_wanted")
    return lookup_join(
        candidate_texts,
        df.groupBy(*documents.KEY_COLUMNS).agg(agg_expr),
        documents.KEY_COLUMNS,
        "inner",
    )


def _extract_batch_contexts(batches: Batches, reach: int) -> Batches:
    for batch in limit_batch_size(batches):
        contexts = [
            {"digest": digest, **_extract_context(text, start, start + length, reach)}
            for text, locations in zip(
                batch["text"].to_pylist(), batch["places"].to_pylist()
            )
            for digest, start, length in map(dict.values, locations)
        ]
        yield pa.RecordBatch.from_pylist(contexts, _CONTEXT_SCHEMA)


def _extract_context(text: str, start: int, end: int, reach: int) -> dict[str, str]:
    """Return up to ``reach`` characters on each side of a span, with ``before`` reversed.

    Whitespace characters and the start and end of the text are each represented as a space.
    """
    sides = {
        "before": text[max(start - reach, 0) : start][::-1],
        "after": text[end : end + reach],
    }
    return {
        name: f"{side} "[:reach].translate(_WHITESPACE_TO_SPACE)
        for name, side in sides.items()
    }


def _with_context(doc_spans: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add first-occurrence context to each duplicate span: ``before`` its head, ``after`` its tail."""
    duplicates = doc_spans.select(*documents.KEY_COLUMNS, F.inline("copied"))
    for edge, side in (("head", "before"), ("tail", "after")):
        duplicates = lookup_join(
            duplicates, contexts.select(F.col("digest").alias(edge), side), edge
        )
    return duplicates.drop("head", "tail")


def _copied_span_struct() -> Column:
    return F.struct("start", "end", "before", "after")


def _filter_by_extended_length(
    duplicates: DataFrame, texts: DataFrame, reach: int, min_chars: int
) -> DataFrame:
    """Keep the duplicate spans that meet ``min_chars`` once extended with matching words."""

    def filter_batch(batch_texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def filter_spans(text: str, spans: list[dict]) -> list[dict]:
            extended_bounds = (_extend_span(text, span, reach) for span in spans)
            return [
                span
                for span, (start, end) in zip(spans, extended_bounds)
                if end - start >= min_chars
            ]

        pairs = zip(batch_texts, span_lists)
        return pa.array(
            [filter_spans(text.as_py(), spans.as_py()) for text, spans in pairs],
            span_lists.type,
        )

    candidates = _aggregate_and_join_texts(
        duplicates, F.collect_list(_copied_span_struct()).alias("copied"), texts
    )
    filtered_spans = F.arrow_udf(filter_batch, candidates.schema["copied"].dataType)(
        "text", "copied"
    )
    return candidates.select(
        *documents.KEY_COLUMNS, F.inline(filtered_spans)
    ).distinct()


def _find_source_chunks(
    duplicates: DataFrame, doc_spans: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the document key and bounds of the first occurrence of each chunk in ``duplicates``."""

    def is_within_span(chunk: Column) -> Column:
        return F.exists(
            "spans", lambda span: (span.start <= chunk.start) & (chunk.end <= span.end)
        )

    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    joined = lookup_join(
        doc_spans,
        duplicates.groupBy(*documents.KEY_COLUMNS).agg(spans),
        documents.KEY_COLUMNS,
        "inner",
    )
    digests = joined.select(
        F.explode(F.filter("chunks", is_within_span)["digest"]).alias("digest")
    )
    locations = semi_join(first_occurrences, digests.distinct(), "digest").select(
        "length", "first.*"
    )
    return locations.select(
        *documents.KEY_COLUMNS, "start", (F.col("start") + F.col("length")).alias("end")
    )


def _group_spans_by_document(repeated: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the ``repeated`` and ``copied`` spans of each document that has either."""
    repeated = repeated.select(
        *documents.KEY_COLUMNS, F.struct("start", "end").alias("repeated")
    )
    copied = duplicates.select(
        *documents.KEY_COLUMNS, _copied_span_struct().alias("copied")
    )
    agg_exprs = [F.collect_list(name).alias(name) for name in ("repeated", "copied")]
    all_spans = repeated.unionByName(copied, allowMissingColumns=True)
    return all_spans.groupBy(*documents.KEY_COLUMNS).agg(*agg_exprs)


def _count_covered_chars(spans: Column) -> Column:
    """Count the characters in the union of possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        chars = acc.chars + end - F.greatest(acc.end, span.start)
        return F.struct(chars.alias("chars"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans), F.expr("struct(0L AS chars, 0 AS end)"), add_span
    ).chars


def _remove_spans(texts: pa.Array, span_lists: pa.Array, reach: int) -> pa.Array:
    def remove_from_text(
        text: str, spans: list[dict]
    ) -> tuple[str, list[tuple[int, int]]]:
        removed = []
        for start, end in sorted(_extend_span(text, span, reach) for span in spans):
            if removed and start <= removed[-1][1]:
                start, previous_end = removed.pop()
                end = max(end, previous_end)
            removed.append((start, end))
        gaps = pairwise([(0, 0), *removed, (len(text), len(text))])
        return "".join(text[left[1] : right[0]] for left, right in gaps), removed

    results = [
        remove_from_text(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in zip(texts, span_lists)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})
    )


def _extend_span(text: str, span: dict, reach: int) -> tuple[int, int]:
    """Return a span's bounds, extended over adjacent words that match its first occurrence."""
    start, end = span["start"], span["end"]
    context = _extract_context(text, start, end, reach)
    before, after = (
        _common_word_prefix(context[side], span[side]) for side in ("before", "after")
    )
    # Keep the leading space so the surrounding words stay separated after removal.
    return start - len(before.removesuffix(" ")), min(end + len(after), len(text))


def _common_word_prefix(first: str, second: str) -> str:
    """Return the common prefix of two strings, truncated to a word boundary.

    A partial word longer than ``_MAX_SNAP`` is kept, to support scripts without spaces.
    """
    words, space, partial_word = commonprefix([first, second]).rpartition(" ")
    return words + space + (partial_word if len(partial_word) > _MAX_SNAP else "")
