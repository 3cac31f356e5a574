"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its queue up to and including it, divided by the source's target. Sorting
all documents by finish time interleaves the sources so that every prefix of the mixture has the
target proportions. The mixture is truncated at the word budget.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import documents
from paylake.operators.joins import lookup_join
from paylake.operators.ordered import add_running_totals
from paylake.sources import scratch

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return assign_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles ``weights`` over sources in code point order, null last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sources_df = sources_df.withColumn("unnamed", F.isnull("source"))
        ranked_df = add_running_totals(
            sources_df, [], ["unnamed", "source"], rank=F.lit(1)
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", F.lit(list(weights))[index]).drop(
            "unnamed", "rank"
        )

    return assign_weights


@dataclass(frozen=True)
class DataMixture:
    """A weighted mixture of documents, returned by :func:`mix_sources`.

    ``offered`` has one row per input row, with its ``size`` in words and its source's
    ``source_size`` and ``target``. ``schedule`` has one row per sampled document and ``epoch``;
    ``position`` is its word offset in the mixture, so sorting by it gives the training order.
    """

    offered: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``offered`` with a ``taken`` column of words sampled per row across all epochs."""
        sampled_words_df = self.schedule.groupBy("row").agg(
            F.sum("size").alias("taken")
        )
        usage_df = self.offered.join(sampled_words_df, "row", "left")
        return usage_df.withColumn("taken", F.zeroifnull("taken")).drop("row")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all columns, once per entry in the schedule."""
        return documents.fetch_by_key(docs, self.schedule, also_by=["source"])


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataMixture:
    """Sample documents by ``source``, up to ``budget_share`` times the corpus word count.

    The budget is split across sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. Documents are never split, so a source falls
    short of its target by less than one document. The result is deterministic for a given seed,
    regardless of input partitioning.

    Null sources are grouped as one source. Null texts and texts without words have size zero and
    are never sampled. Duplicate rows and rows with null ids are treated as ordinary documents.
    Empty input gives an empty mixture.
    """
    word_count = F.regexp_count("text", F.lit(documents.WORD)).cast("long")
    doc_sizes_df = scratch.spill(
        documents.select_with_key(docs, "source")
        .withColumns({"size": word_count, "row": F.monotonically_increasing_id()})
        .drop("text")
    )
    sources_df = scratch.spill(
        weight_fn(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
    )
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    candidates_df = lookup_join(
        doc_sizes_df,
        _allocate_budget(sources_df, budget, max_epochs),
        "source",
        "inner",
    )

    queued_df = (
        candidates_df.where("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "shuffled", F.xxhash64(F.lit(seed), "epoch", *documents.KEY_COLUMNS)
        )
    )
    cumulative_df = add_running_totals(
        queued_df, ["source"], ["epoch", "shuffled"], served=F.col("size")
    )
    finish_times_df = cumulative_df.withColumn(
        "finish", F.col("served") / F.col("target")
    )
    interleaved_df = add_running_totals(
        finish_times_df, [], ["finish", "source"], end=F.col("size")
    )
    position = (F.col("end") - F.col("size")).alias("position")
    schedule_df = interleaved_df.where(F.col("end") <= budget)
    return DataMixture(
        candidates_df,
        schedule_df.select(
            "row", *documents.KEY_COLUMNS, "source", "size", "epoch", position
        ),
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Assign each source a ``target`` word count by water-filling.

    Increases the words per unit of weight until the uncapped sources use the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight").cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
