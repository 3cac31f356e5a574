"""Named queries that run each corpus operator with production settings on a table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import exact_duplicates as exact
from paylake.llm import near_duplicates as near
from paylake.llm import token_files
from paylake.llm.documents import read_table
from paylake.llm.licenses import scan_licenses
from paylake.llm.minhash import MinHash
from paylake.llm.mixing import DataMixture, mix_sources, round_robin_weights
from paylake.llm.packing import pack_documents
from paylake.llm.quality import score_quality
from paylake.llm.secret_scan import PATTERNS, RANDOM, scan_secrets
from paylake.llm.substrings import remove_repeated_passages
from paylake.llm.tokenizing import Encoding
from paylake.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from paylake.sources import scratch

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    clusters = near.near_duplicates(
        read_table(spark, data_dir), MinHash(shingle_words=2)
    )
    return clusters.drop("text_hash")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, filter decision and quality score."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(read_table(spark, data_dir))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def token_output(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    target = target or scratch.create_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir), target, Encoding(end_id=0)
    )
    return (
        token_files.read_token_files(spark, target).select("*", _checksum()).drop("ids")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and offsets of likely credentials per document, without their values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(RANDOM)).cast("long").alias("n_random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    usage = build_training_mix(read_table(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the family of its primary license."""
    license_names = F.array_join("matches.license", ",").alias("licenses")
    scanned = scan_licenses(read_table(spark, data_dir))
    return scanned.select("doc_id", "license", "family", "dice", license_names)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    derived_columns = {"text_sha256": lambda normalized: F.sha2(normalized, 256)}
    return exact.exact_duplicates(
        read_table(spark, data_dir), derived=derived_columns
    ).drop("text_hash")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked, using the URL rules or trees that generalize them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return build_training_pieces(read_table(spark, data_dir)).drop("ids")


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Build a mix 1.5 times the corpus size, with source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), budget_share=1.5, max_epochs=2
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning pieces with token ids and checksums."""
    return pack_documents(docs, Encoding(end_id=1), sequence_length=2048).select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


NAMED_QUERIES = (
    near_duplicates,
    quality_rules,
    token_output,
    secret_scan,
    source_mix,
    license_scan,
    repeated_passages,
    exact_duplicates,
    url_filter,
    packed_pieces,
)
