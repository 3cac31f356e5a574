"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike ``rand()``, the values do not depend on partitioning or row order, so a task retried after
an executor failure produces the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions import ColumnOrName

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class KeyedRandom:
    """Generate pseudorandom values per ``key``. Different labels give independent values."""

    key: ColumnOrName
    seed: int = 0

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        hashed = F.xxhash64(F.lit(f"{label}/{self.seed}"), self.key)
        return F.pmod(hashed, F.lit(high - low + 1)) + low

    def one_in(self, label: str, n: int) -> Column:
        """Return true with probability ``1 / n``."""
        return self.integer(label, 1, n) == 1

    def fraction(self, label: str) -> Column:
        """Return a uniform random number in ``[0, 1)``."""
        return self.integer(label, 0, _FRACTION_STEPS - 1) / _FRACTION_STEPS

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(
            F.lit(list(values)), self.integer(label, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping[str, float]) -> Column:
        """Sample one key of ``weights`` with probability proportional to its weight."""
        cum_weights = list(accumulate(weights.values()))
        sample = self.fraction(label)
        return F.coalesce(
            *[
                F.when(sample < bound / cum_weights[-1], value)
                for value, bound in zip(weights, cum_weights)
            ]
        )
