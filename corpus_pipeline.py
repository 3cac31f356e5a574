"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return unmodified rows of ``docs``,
including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from paylake.llm.documents import read_table
from paylake.llm.exact_duplicates import drop_exact_duplicates
from paylake.llm.near_duplicates import drop_near_duplicates
from paylake.llm.quality import drop_low_quality
from paylake.llm.queries import build_training_mix, build_training_pieces
from paylake.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Identical rows count as duplicates, as do all null and blank texts. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) per cluster of texts with 80% five-word shingle overlap.

    Texts without words never match and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix.

    Null sources are treated as one source. Texts without words are never sampled.
    """
    return build_training_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack each row's tokens into sequences. A document sampled twice is packed twice.

    A null or empty text produces only the end-of-document token.
    """
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing between stages."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    # Packing materializes its own token ids, so the intermediate texts can be released afterwards.
    with scratch.workspace(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
