"""Statistical randomness tests for strings, implemented as column expressions.

Each test returns a p-value for the null hypothesis that the characters are independent and uniform
over the alphabet of the string's encoding. Generated keys pass, while words, names and paths fail.
"""

import math
import re
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.expressions import let, total

_BASE32 = "234567" + string.ascii_uppercase
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "base32": _BASE32.lower(),
    "BASE32": _BASE32,
    "base36": string.digits + string.ascii_lowercase,
    "BASE36": string.digits + string.ascii_uppercase,
    "base52": string.ascii_uppercase + string.ascii_lowercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

_RUN = "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"
# P-values are binned on a log scale for ranking, with this many bins per factor of e.
_GRID_STEPS = 32
_SMALLEST_P = 1e-30
# Variance inflation of the summed log p-values over independent tests, measured on simulated keys.
_DEPENDENCE = 1.4


def has_encoding(value: Column) -> Column:
    """Check whether any alphabet in :data:`ENCODINGS` contains every character of ``value``."""
    return value.rlike("|".join(map(_alphabet_pattern, ENCODINGS.values())))


def with_randomness(df: DataFrame, value: Column) -> DataFrame:
    """Add the ``encoding`` of ``value``, the three tests' p-values and their combined ``p_value``.

    The encoding is the smallest one that contains every character. Rows with no matching encoding
    are dropped, as are those with a single character class, such as plain words and numbers.
    """
    encoding_matches = [
        F.when(
            value.rlike(_alphabet_pattern(alphabet)),
            _build_encoding_struct(name, alphabet),
        )
        for name, alphabet in ENCODINGS.items()
    ]
    encoding = F.col("code")
    n_runs = F.regexp_count(value, F.lit(_RUN))
    p_values = {
        "p_uniform": _uniformity_p_value(value, encoding["alphabet"]),
        "p_runs": _runs_p_value(n_runs, F.length(value), encoding),
        "p_serial": _serial_correlation_p_value(value, encoding["alphabet"]),
    }
    return (
        df.withColumn("code", F.coalesce(*encoding_matches))
        .where(encoding.isNotNull() & (n_runs > 1))
        .withColumns({"encoding": encoding["name"], **p_values})
        .withColumn("p_value", _combine_p_values(*map(F.col, p_values)))
        .drop("code")
    )


def filter_plausibly_random(
    df: DataFrame, length: Column, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows for which the Benjamini-Hochberg procedure does not reject randomness.

    The expected fraction of dropped rows that are actually random is at most
    ``false_discovery_rate``. The tests gain power with length, so rows are stratified by encoding
    and log2 length. This stops a large number of long paths from skewing the cutoff for short keys.
    """
    stratum_keys = ["encoding", "length_class"]
    p_value_bin = F.floor(-F.log("p_value") * _GRID_STEPS)
    binned = df.withColumns(
        {"length_class": F.floor(F.log2(length)), "grade": p_value_bin}
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("grade")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    cutoffs = (
        binned.groupBy(*stratum_keys, "grade")
        .count()
        .withColumn(
            "significant", F.exp(-F.col("grade") / _GRID_STEPS) <= critical_value
        )
        .groupBy(*stratum_keys)
        .agg(F.min(F.when(F.col("significant"), F.col("grade"))).alias("cutoff"))
    )
    # Safe to broadcast: one cutoff per encoding and power-of-two length class.
    return (
        binned.join(F.broadcast(cutoffs), stratum_keys)
        .where("cutoff IS NULL OR grade < cutoff")
        .select(*df.columns)
    )


def _alphabet_pattern(alphabet: str) -> str:
    return rf"\A[{re.escape(alphabet)}]++\z"


def _build_encoding_struct(name: str, alphabet: str) -> Column:
    """Build a struct literal that describes an encoding.

    It includes the probabilities that two and three random characters share a character class.
    """
    class_sizes = Counter(
        (char.isdigit(), char.islower(), char.isupper()) for char in alphabet
    )
    p_pair, p_triple = (
        sum((n / len(alphabet)) ** power for n in class_sizes.values())
        for power in (2, 3)
    )
    fields = {
        "name": name,
        "alphabet": alphabet,
        "two_alike": p_pair,
        "three_alike": p_triple,
    }
    return F.struct(*[F.lit(value).alias(field) for field, value in fields.items()])


def _uniformity_p_value(value: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the character counts.

    Keys are often shorter than their alphabet, in which case the usual degrees of freedom
    underestimate the tail. They are instead chosen to match the statistic's exact variance and
    skewness.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet).cast("double")
    squared_counts = F.transform(
        F.split(alphabet, ""), lambda char: (n - F.length(F.replace(value, char))) ** 2
    )
    statistic = total(squared_counts) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    z_score = (statistic - (k - 1)) / F.sqrt(variance)
    return let(
        8 * variance**3 / third_moment**2, lambda dof: _chi_squared_tail(z_score, dof)
    )


def _runs_p_value(n_runs: Column, n: Column, encoding: Column) -> Column:
    """Return the p-value of a two-sided runs test on digits, lowercase, uppercase and symbols."""
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    expected = 1 + (n - 1) * (1 - p_pair)
    variance = (n - 1) * p_pair * (1 - p_pair) + (n - 2) * (p_triple - p_pair**2) * 2
    return 2 * _normal_tail(F.abs(n_runs - expected) / F.sqrt(variance))


def _serial_correlation_p_value(value: Column, alphabet: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the characters' alphabet positions."""
    n, k = F.length(value), F.length(alphabet)
    centered = F.transform(
        F.regexp_extract_all(value, F.lit("."), 0),
        lambda char: F.position(char, alphabet) - (k + 1) / 2,
    )

    def sum_lag_products(positions: Column) -> Column:
        n_pairs = F.size(positions) - 1
        previous = F.slice(positions, 1, n_pairs)
        current = F.slice(positions, 2, n_pairs)
        return total(F.zip_with(previous, current, lambda x, y: x * y))

    return 2 * _normal_tail(
        F.abs(let(centered, sum_lag_products)) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    )


def _combine_p_values(*p_values: Column) -> Column:
    """Combine p-values using Fisher's method, with Brown's correction for correlated tests."""
    neg_log_sum = -sum(F.log(F.greatest(p, F.lit(_SMALLEST_P))) for p in p_values)
    z_score = (neg_log_sum - len(p_values)) / math.sqrt(len(p_values) * _DEPENDENCE)
    dof = F.lit(2 * len(p_values) / _DEPENDENCE)
    return F.greatest(_chi_squared_tail(z_score, dof), F.lit(_SMALLEST_P))


def _chi_squared_tail(z_score: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability at ``z_score`` standard deviations above the mean.

    Uses the Wilson-Hilferty approximation: the variable's cube root is approximately normal.
    """
    variance = 2 / (9 * dof)
    return _normal_tail(
        (F.cbrt(1 + z_score * F.sqrt(2 / dof)) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal ``P(Z > z)`` to within 0.3% (Börjesson and Sundberg)."""

    def approximate_tail(x: Column) -> Column:
        density = F.exp(-(x**2) / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x**2 + 5.51))
        return F.when(x >= 0, F.least(upper_tail, F.lit(0.5))).otherwise(1 - upper_tail)

    return let(z, approximate_tail)
