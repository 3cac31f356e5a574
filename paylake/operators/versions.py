"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RANK_COLUMN = "_rank"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. All null keys count as one key.

    Spark plans a filter on a row number as a group limit on both sides of the shuffle, so even a
    skewed key shuffles only one row from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn(_RANK_COLUMN, rank)
        .where(f"{_RANK_COLUMN} = 1")
        .drop(_RANK_COLUMN)
    )


@dataclass(frozen=True)
class VersionOrder:
    """A total order on the versions of a key, latest first.

    Versions are sorted by the ``clocks`` timestamp columns, descending. Ties are broken by the
    remaining columns in schema order, ascending with nulls last, so the result is deterministic
    regardless of row order or partitioning.
    """

    schema: StructType
    key: str
    undated_is_newest: bool
    clocks: tuple[str, ...] = ("load_timestamp",)

    @cached_property
    def sort_order(self) -> list[Column]:
        """The version order as a list of sort expressions."""
        descending = F.desc_nulls_first if self.undated_is_newest else F.desc_nulls_last
        return [
            *map(descending, self.clocks),
            *map(F.asc_nulls_last, self._tie_breakers),
        ]

    @cached_property
    def precedence(self) -> Column:
        """The version order as a struct sort key, which is smallest for the latest version.

        The struct also contains every non-key column under its original name.
        """
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        sort_fields = []
        for timestamp in map(F.col, self.clocks):
            sorts_last = (
                timestamp.isNotNull() if self.undated_is_newest else timestamp.isNull()
            )
            sort_fields += [sorts_last, epoch - timestamp]
        for value in map(F.col, self._tie_breakers):
            sort_fields += [value.isNull(), value]
        return F.struct(*sort_fields, *self.clocks)

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key."""
        return first_per_key(df, [self.key], self.sort_order)

    def newest_with(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return the latest version of each key, with ``aggregates`` over all its versions.

        Uses an aggregation rather than a window, so it also supports streaming DataFrames.
        """
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        grouped_df = df.groupBy(self.key).agg(
            F.min(self.precedence).alias("newest"), *agg_exprs
        )
        return grouped_df.select(*self.unpacked("newest"), *aggregates)

    def newest_with_count(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key, with the key's row count as ``versions``."""
        return self.newest_with(df, versions=F.count("*"))

    def unpacked(self, struct_col: str) -> list[str]:
        """Return column paths that restore the schema from the key and a :attr:`precedence` struct."""
        return [
            name if name == self.key else f"{struct_col}.{name}"
            for name in self.schema.names
        ]

    @property
    def _tie_breakers(self) -> list[str]:
        return [
            name for name in self.schema.names if name not in (self.key, *self.clocks)
        ]
