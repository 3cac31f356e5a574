"""Allow or block pages by URL, using only Spark's built-in functions.

Explicit rules take precedence. Unmatched URLs are classified by gradient-boosted trees on lexical
features, trained on labelled URLs or, if none are provided, on the URLs that matched a rule. The
rules compile to a single expression, which suits a manually maintained list of up to a few hundred.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.boosting import Booster
from paylake.llm.expressions import let, total
from paylake.operators.joins import lookup_join
from paylake.sources import scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = "struct<rule:string,verdict:string>"
# Source column and regex for each suffix that is target-encoded from the labelled URLs.
_SUFFIXES = {
    "top_level": ("host", r"(?:\A|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}
_FOLDS = 5
# Prior weight, in URLs, for smoothing a suffix's block rate towards the global rate.
_PRIOR_URLS = 10


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: DataFrame | None = None,
    booster: Booster = Booster(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability)`` for every page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. The longest matching rule applies, with ties broken by list order. An unmatched
    URL is blocked if its probability exceeds 0.5, so it is allowed when there is no training data.

    ``labelled`` has the columns ``url`` and ``blocked``. Rows with a null in either are dropped,
    and the rest are deduplicated. Suffix statistics use all of these rows, while the trees train on
    at most ``booster.max_rows``. Ids may be null, duplicate rows get the same result, and empty
    input produces empty output.
    """
    pages = _with_url_features(pages.select("page_id", "url")).withColumn(
        "ruling", _match_rule(rules)
    )
    if labelled is None:
        labelled = pages.select(
            "url", (F.col("ruling.verdict") == BLOCK).alias("blocked")
        )
    examples = _with_url_features(labelled.select("url", "blocked").dropna().distinct())
    examples = scratch.spill(
        examples.withColumn("fold", F.pmod(F.hash("url"), F.lit(_FOLDS)))
    )
    global_rate = examples.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0

    training = examples
    features = list(_lexical_features())
    for suffix in _SUFFIXES:
        fold_counts = examples.groupBy(suffix, "fold").agg(
            F.count("*").alias("seen"), F.count_if("blocked").alias("blocks")
        )
        fold_counts = scratch.spill(fold_counts)
        # Use out-of-fold counts for training examples to prevent target leakage.
        out_of_fold_counts = [
            F.sum(name).over(Window.partitionBy(suffix)) - F.col(name)
            for name in ("seen", "blocks")
        ]
        training = _with_suffix_stats(
            training,
            fold_counts.select(suffix, "fold", *out_of_fold_counts),
            global_rate,
        )
        pages = _with_suffix_stats(
            pages, fold_counts.groupBy(suffix).sum("seen", "blocks"), global_rate
        )
        features += [f"{suffix}_block_rate", f"{suffix}_frequency"]

    probability = booster.fit(training, features, label="blocked", key="url")
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return pages.withColumn("block_probability", probability).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _with_url_features(df: DataFrame) -> DataFrame:
    """Add the host, path, suffixes and lexical features of ``url``."""
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    return (
        df.withColumn("url", F.coalesce(F.col("url").cast("string"), F.lit("")))
        .withColumn(
            "host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
        )
        .withColumn("path", path)
        .withColumns(
            {name: F.regexp_extract(*spec, 1) for name, spec in _SUFFIXES.items()}
        )
        .withColumns(_lexical_features())
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a ``(rule, verdict)`` struct, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                _RULE_MATCH_SCHEMA
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast(_RULE_MATCH_SCHEMA))


def _lexical_features() -> dict[str, Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "n_parameters": count_matches(query, r"[^&]+"),
        "n_hyphens": count_matches(host, "-"),
        "n_escapes": count_matches(url, "[%@]"),
        "host_digit_ratio": digit_ratio(host),
        "path_digit_ratio": digit_ratio(path),
        "host_entropy": let(host, _entropy),
        "path_entropy": let(path, _entropy),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character distribution, in bits per character."""
    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return total(F.transform(F.sort_array(probabilities), lambda p: -p * F.log2(p)))


def _with_suffix_stats(
    df: DataFrame, suffix_counts: DataFrame, global_rate: float
) -> DataFrame:
    """Add a suffix's smoothed block rate and log frequency as features.

    ``suffix_counts`` holds the join keys (suffix first), then the total and blocked URL counts.
    """
    join_keys = suffix_counts.columns[:-2]
    url_count = F.zeroifnull("seen")
    blocked_count = F.zeroifnull("blocks")
    smoothed_rate = (blocked_count + global_rate * _PRIOR_URLS) / (
        url_count + _PRIOR_URLS
    )
    # Bin both features so that small differences between folds do not leak labels.
    features = {
        f"{join_keys[0]}_block_rate": F.round(smoothed_rate, 1),
        f"{join_keys[0]}_frequency": F.ceil(F.log10(url_count + 1)),
    }
    joined = lookup_join(
        df, suffix_counts.toDF(*join_keys, "seen", "blocks"), join_keys
    )
    return joined.withColumns(features).drop("seen", "blocks")
