"""Row validation that derives both clean and rejected rows from one ordered set of rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.operators.versions import VersionOrder

CLEAN = "CLEAN"
DROPPED = "DROPPED"


@dataclass(frozen=True)
class Cleaner:
    """Defines how one entity's raw rows are deduplicated, validated and standardized.

    ``rules`` maps each reject reason to its violation condition, in priority order. A row is clean
    if every condition is false and rejected if any is true. A condition can also be null, so a row
    may be neither; such a row is *dropped*.

    ``steps`` standardize valid rows. They run in order, and each can use columns set by earlier
    steps. Rules and steps are callables because column expressions need an active Spark session.
    """

    versions: VersionOrder
    rules: Callable[[], Mapping[str, Column]]
    steps: Callable[[], Sequence[dict[str, Column]]]
    clean_columns: Sequence[str]
    reject_columns: Sequence[str]

    @property
    def key(self) -> str:
        """The entity's key column."""
        return self.versions.key

    @cached_property
    def breaks(self) -> Mapping[str, Column]:
        """The violation condition for each reject reason."""
        return self.rules()

    @cached_property
    def is_valid(self) -> Column:
        """True for a clean row, false for a rejected one, null for a dropped one."""
        return ~reduce(or_, self.breaks.values())

    @cached_property
    def reject_reason(self) -> Column:
        """The first rule that a raw row violates, or null."""
        return F.coalesce(
            *[F.when(violated, reason) for reason, violated in self.breaks.items()]
        )

    @cached_property
    def _steps(self) -> Sequence[dict[str, Column]]:
        return self.steps()

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, standardized. Each row is validated independently."""
        df = df.where(self.is_valid)
        for step in self._steps:
            df = df.withColumns(step)
        return df.select(*self.clean_columns)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate a rule, with their raw values and a ``reject_reason``."""
        return df.where(~self.is_valid).select(
            *self.reject_columns, self.reject_reason.alias("reject_reason")
        )

    def dropped(self, df: DataFrame) -> DataFrame:
        """Return rows that are neither valid nor rejected, with the first rule that yields null."""
        null_rules = [
            F.when(violated.isNull(), reason)
            for reason, violated in self.breaks.items()
        ]
        return df.where(self.is_valid.isNull()).select(
            *self.reject_columns, F.coalesce(*null_rules).alias("undecided_rule")
        )
