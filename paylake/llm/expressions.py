"""Helpers for building column expressions over arrays of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark recomputes an expression for every element when it appears inside an array function's
    lambda, which turns a linear pass over a text into a quadratic one.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram, or an empty array for fewer than ``n`` items."""

    def hash_ngrams(tokens: Column) -> Column:
        last_start = F.size(tokens) - n
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )
        return F.transform(
            starts, lambda start: F.xxhash64(*[tokens[start + i] for i in range(n)])
        )

    return let(items, hash_ngrams)


def total(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
