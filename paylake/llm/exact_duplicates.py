"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Each pass splits the unresolved groups by the next bytes of their texts. A group is resolved once it
has a single row or its texts are fully consumed. Only the remaining bytes of unresolved texts are
carried into the next pass. Texts are compared byte for byte rather than by hash, so collisions
cannot cause false matches.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm import documents
from paylake.llm.screening import flag_candidate_matches
from paylake.operators.joins import lookup_join
from paylake.sources import scratch

# Digit width grows geometrically, so an n-byte text takes about log(n) passes. Most need only one.
_FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 2**22
# Grouping by remaining byte count separates texts that share a prefix but differ in length.
_SUBGROUP_KEYS = ["group", "unread", "digit"]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), documents.WHITESPACE, text
    )


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts are duplicates if they are identical after ``normalise``. Each group keeps the row with
    the most code points in its original text, breaking ties by smallest id, nulls last.
    ``derived`` maps extra column names to functions of the normalised text.

    Null texts are treated as empty, and all empty texts form one group. Fully identical rows are
    each returned and counted, and only one is marked ``kept``. Empty input gives an empty result.
    """
    derived = derived or {}
    document = F.struct(
        (-F.length("text")).alias("shortness"),
        *documents.key_sort_fields(),
        *[derive(F.col("normalised")).alias(name) for name, derive in derived.items()],
    )
    unresolved_df = (
        documents.select_with_key(docs)
        .withColumn("normalised", normalise(F.col("text")))
        .select(
            document.alias("document"),
            F.lit(0).cast("long").alias("group"),
            F.col("normalised").cast("binary").alias("rest"),
        )
    )
    with scratch.workspace(docs.sparkSession) as spill:
        resolved_dfs = []
        for depth in count():
            digit_bytes = min(
                _FIRST_DIGIT_BYTES * _DIGIT_GROWTH**depth, _MAX_DIGIT_BYTES
            )
            refined_df = _refine_groups(unresolved_df, digit_bytes, spill)
            resolved_dfs.append(
                refined_df.where("decided").withColumn("depth", F.lit(depth))
            )
            unresolved_df = refined_df.where("NOT decided")
            if not unresolved_df.count():
                break
        result_df = _select_representatives(reduce(DataFrame.unionByName, resolved_dfs))
        return scratch.spill(
            result_df.select(
                *[f"document.{name}" for name in documents.KEY_COLUMNS],
                F.col("keeper.document.doc_id").alias("keep_id"),
                "group_size",
                (F.col("keeper.row") == F.col("row")).alias("kept"),
                *[f"document.{name}" for name in derived],
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with :func:`exact_duplicates`, preserving all columns."""
    return documents.fetch_by_key(docs, exact_duplicates(docs).where("kept"))


def _refine_groups(df: DataFrame, digit_bytes: int, spill: scratch.Spill) -> DataFrame:
    """Split each group by the next ``digit_bytes`` bytes. Unique rows get a null group."""
    df = df.select(
        "document",
        "group",
        F.length("rest").alias("unread"),
        F.substring("rest", 1, digit_bytes).alias("digit"),
        F.substr("rest", F.lit(digit_bytes + 1)).alias("rest"),
    )
    duplicate_keys_df = spill(
        df.groupBy(*_SUBGROUP_KEYS)
        .count()
        .where("count > 1")
        .select(*_SUBGROUP_KEYS, F.monotonically_increasing_id().alias("subgroup"))
    )
    # Most rows are unique, so drop their remaining bytes before the join to avoid shuffling them.
    df = flag_candidate_matches(df, duplicate_keys_df, _SUBGROUP_KEYS, "may_share")
    df = df.withColumn("rest", F.when(F.col("may_share"), F.col("rest")))
    is_resolved = F.isnull("subgroup") | (F.col("unread") <= digit_bytes)
    return spill(
        lookup_join(df, duplicate_keys_df, _SUBGROUP_KEYS).select(
            "document",
            F.monotonically_increasing_id().alias("row"),
            F.col("subgroup").alias("group"),
            is_resolved.alias("decided"),
            F.when(~is_resolved, F.col("rest")).alias("rest"),
        )
    )


def _select_representatives(df: DataFrame) -> DataFrame:
    df = df.select("depth", "group", "document", "row")
    candidate = F.struct("document", "row")
    duplicates_df = df.where(F.isnotnull("group"))
    representatives_df = duplicates_df.groupBy("depth", "group").agg(
        F.min(candidate).alias("keeper"), F.count("*").alias("group_size")
    )
    unique_df = df.where(F.isnull("group")).withColumns(
        {"keeper": candidate, "group_size": F.lit(1)}
    )
    return lookup_join(
        duplicates_df, representatives_df, ["depth", "group"], "inner"
    ).unionByName(unique_df)
