"""Credential detection in text, using only Spark's built-in functions.

Regex patterns detect secrets with a known format. Any other long token is reported if the tests in
:mod:`~paylake.llm.randomness` cannot distinguish it from a randomly generated key.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm import documents
from paylake.llm.expressions import let
from paylake.llm.randomness import (
    ENCODINGS,
    has_encoding,
    filter_plausibly_random,
    with_randomness,
)
from paylake.sources import scratch

# An assignment to a credential-like name, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

_MIN_ASSIGNED_CHARS = 6
_PARTS_SCHEMA = "array<struct<end:int,value:string>>"


def scan_secrets(
    docs: DataFrame, min_token_chars: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Detect likely credentials, returning ``(doc_id, text_hash, spans)`` for every row.

    Each span is ``(start, end, kind, p_value)``, with end-exclusive offsets in code points. Spans
    are sorted by start and then in :data:`KINDS` order. Each pattern yields its leftmost
    non-overlapping matches, excluding assigned values shorter than six characters. Tokens of at
    least ``min_token_chars`` that appear random and are not contained in a pattern match are
    reported with their ``p_value``.

    A token that matches no encoding, such as a path with ``/`` and ``-``, is tested on its maximal
    runs in each encoding. Overlapping random runs are merged, keeping the largest ``p_value``.

    Null or empty texts have no spans. Ids may be null, duplicate rows get identical results, and
    empty input produces empty output.
    """
    patterns = {**PATTERNS, RANDOM: rf"[A-Za-z0-9+/_-]{{{min_token_chars},}}"}
    matches = F.concat(
        *[_extract_matches(F.col("text"), *item) for item in patterns.items()]
    )
    scanned = scratch.spill(
        documents.select_with_key(docs).select(
            *documents.KEY_COLUMNS,
            F.monotonically_increasing_id().alias("row"),
            matches.alias("matches"),
        )
    )
    match_spans = _locate_matches(scanned, min_token_chars)
    is_token = F.col("kind") == RANDOM
    tokens = match_spans.where(is_token & ~F.col("inside_a_match"))
    scored_tokens = scratch.spill(with_randomness(tokens, F.col("value")).drop("value"))
    random_tokens = filter_plausibly_random(
        scored_tokens, F.col("end") - F.col("start"), false_discovery_rate
    )
    findings = (
        match_spans.where(~is_token)
        .unionByName(_merge_overlapping_spans(random_tokens), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("start", "rank", "end", "kind", "p_value")).alias(
                "spans"
            )
        )
    )
    spans = F.transform(F.sort_array("spans"), lambda span: span.dropFields("rank"))
    return scanned.join(findings, "row", "left").select(
        *documents.KEY_COLUMNS, F.coalesce(spans, F.array()).alias("spans")
    )


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """Extract regex matches, each with its end offset relative to the previous match's end."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                F.lit(KINDS.index(kind)).alias("rank"),
                index.alias("index"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
            ),
        )

    def with_relative_offsets(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_relative_offsets)


def _parts(kind: Column, value: Column, min_chars: int) -> Column:
    """Return a match as an array of ``(end, value)`` parts.

    A token that matches no encoding is split into each encoding's runs. Other matches stay whole.
    """

    def append_run(acc: Column, run: Column) -> Column:
        end = F.zeroifnull(F.try_element_at(acc, F.lit(-1))["end"]) + run["advance"]
        return F.concat(
            acc, F.array(F.struct(end.alias("end"), run["value"].alias("value")))
        )

    def extract_runs(alphabet: str) -> Column:
        matches = _extract_matches(
            value, RANDOM, rf"[{re.escape(alphabet)}]{{{min_chars},}}"
        )
        return F.aggregate(matches, F.array().cast(_PARTS_SCHEMA), append_run)

    full_match = F.array(F.struct(F.length(value).alias("end"), value.alias("value")))
    encoding_runs = F.array_distinct(F.concat(*map(extract_runs, ENCODINGS.values())))
    return F.when((kind == RANDOM) & ~has_encoding(value), encoding_runs).otherwise(
        full_match
    )


def _locate_matches(scanned: DataFrame, min_token_chars: int) -> DataFrame:
    """Explode valid matches into one row per part, with absolute ``start`` and ``end`` offsets.

    Each window partition covers a single document.
    """
    end = F.sum("advance").over(Window.partitionBy("row", "rank").orderBy("index"))
    assigned_value = F.regexp_extract("value", PATTERNS["assign"], 2)
    pattern_end = F.when(F.col("kind") != RANDOM, F.col("end"))
    max_pattern_end = F.max(pattern_end).over(
        Window.partitionBy("row").orderBy("start")
    )
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", end)
        .withColumn(
            "part", F.explode(_parts(F.col("kind"), F.col("value"), min_token_chars))
        )
        .withColumn("end", F.col("end") - F.length("value") + F.col("part.end"))
        .withColumn("value", F.col("part.value"))
        .drop("part")
        .withColumn("start", F.col("end") - F.length("value"))
        .where(
            (F.col("kind") != "assign")
            | (F.length(assigned_value) >= _MIN_ASSIGNED_CHARS)
        )
        .withColumn("inside_a_match", F.col("end") <= F.zeroifnull(max_pattern_end))
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") >= F.zeroifnull(prev_max_end))
        .withColumn("group", F.count_if("is_apart").over(doc_window))
        .groupBy("row", "kind", "rank", "group")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("p_value").alias("p_value"),
        )
    )
