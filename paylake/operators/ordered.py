"""Skew-resistant window calculations: previous value, next value and running total.

A plain window sends each group to one task, which becomes a straggler when one customer or payment
holds a large share of the rows. Here the rows are range-partitioned into evenly sized *slices*, so
a large group spans many slices. The window runs per group and slice, and is then combined with a
carry-over row that aggregates the group's other slices. Each slice needs at most two such rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paylake.operators.joins import lookup_join
from paylake.sources import scratch

_SLICE_COLUMN = "_slice"
# Every sort and lookup starts with the key hash, so most comparisons involve a single number.
_HASH_COLUMN = "_hash"
# Approximate row count at which a group is worth splitting, and its expected count in the sample.
_LARGE_GROUP, _SAMPLED_ROWS = 50_000, 20


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Build one with :meth:`of`."""

    sliced: DataFrame
    boundary_hashes: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices. Ties in ``order`` are ordered arbitrarily.

        Without ``keys``, all rows form one group. This triggers a Spark job: range boundaries are
        sampled, so a checkpoint is needed to keep them stable.
        """
        sliced = scratch.checkpoint(
            # Break ties by input partition ID so even many identical rows can be split.
            df.withColumns(
                {_HASH_COLUMN: _hash(keys), _SLICE_COLUMN: F.spark_partition_id()}
            )
            .repartitionByRange(_HASH_COLUMN, *keys, *order, _SLICE_COLUMN)
            .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        # A group can only span slices if it is the last group of one of them.
        last_hashes = (
            sliced.groupBy(_SLICE_COLUMN)
            .agg(F.max(_HASH_COLUMN).alias(_HASH_COLUMN))
            .select(_HASH_COLUMN)
        )
        return cls(sliced, last_hashes, [_HASH_COLUMN, *keys], list(order))

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Like :meth:`of`, for file-backed data that mostly contains small groups.

        Only skewed groups, detected by sampling, are split. Every other group is a single slice,
        which avoids a shuffle and the checkpoint. Sampling does not affect the results.
        """
        hashed_df = df.withColumn(_HASH_COLUMN, _hash(keys))
        sample_counts = (
            hashed_df.sample(_SAMPLED_ROWS / _LARGE_GROUP, seed=0)
            .groupBy(_HASH_COLUMN)
            .count()
        )
        skewed_hashes = scratch.checkpoint(
            sample_counts.where(F.col("count") >= _SAMPLED_ROWS).select(_HASH_COLUMN)
        )
        skewed_df, non_skewed_df = (
            hashed_df.join(F.broadcast(skewed_hashes), _HASH_COLUMN, how).select(
                *hashed_df.columns
            )
            for how in ("left_semi", "left_anti")
        )
        skewed_groups = cls.of(skewed_df, keys, order)
        return replace(
            skewed_groups,
            sliced=skewed_groups.sliced.unionByName(
                non_skewed_df.withColumn(_SLICE_COLUMN, F.lit(0))
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal hash and slice columns."""
        return self.sliced.drop(_HASH_COLUMN, _SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Later calculations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among the group's preceding rows."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null ``value`` among the group's following rows."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def with_running_totals(self, **values: Column) -> OrderedGroups:
        """Add a per-group running total column for each keyword, including the current row."""
        slice_window, carry_window = self._windows(F.asc, last_row=Window.currentRow)
        with_carry_df = self._with_carry(
            {_carry_column_name(name): F.sum(value) for name, value in values.items()},
            lambda agg_col: F.sum(agg_col).over(carry_window),
        )
        totals = {
            name: F.sum(value).over(slice_window)
            + F.zeroifnull(_carry_column_name(name))
            for name, value in values.items()
        }
        return replace(
            self,
            sliced=with_carry_df.withColumns(totals).drop(
                *map(_carry_column_name, values)
            ),
        )

    def _with_nearest(
        self,
        name: str,
        value: Column,
        direction: Callable[[str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        slice_window, carry_window = self._windows(direction, last_row=-1)
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        with_carry_df = self._with_carry(
            {_carry_column_name(name): boundary_agg(value, sort_key)},
            lambda agg_col: F.last(agg_col, ignorenulls=True).over(carry_window),
        )
        nearest = F.coalesce(
            F.last(value, ignorenulls=True).over(slice_window), _carry_column_name(name)
        )
        return replace(
            self,
            sliced=with_carry_df.withColumn(name, nearest).drop(
                _carry_column_name(name)
            ),
        )

    def _windows(
        self, direction: Callable[[str], Column], last_row: int
    ) -> tuple[WindowSpec, WindowSpec]:
        """Return windows over a group's rows in a slice and over its other slices' aggregates.

        Both use expanding frames, which Spark evaluates in linear time. Looking ahead therefore
        reverses the sort direction instead of using a shrinking frame.
        """
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )
        carry_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE_COLUMN))
        return (
            slice_window.rowsBetween(Window.unboundedPreceding, last_row),
            carry_window.rowsBetween(Window.unboundedPreceding, -1),
        )

    def _with_carry(
        self, aggregates: Mapping[str, Column], combine: Callable[[str], Column]
    ) -> DataFrame:
        """Join each row to the combined partial aggregates of its group's other slices.

        Both broadcasts are bounded by the number of slices, regardless of row count.
        """
        slice_keys = [_SLICE_COLUMN, *self.keys]
        carry_df = (
            self.sliced.join(
                F.broadcast(self.boundary_hashes), _HASH_COLUMN, "left_semi"
            )
            .groupBy(*slice_keys)
            .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
            .withColumns({name: combine(name) for name in aggregates})
        )
        return lookup_join(self.sliced, F.broadcast(carry_df), slice_keys)


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Return ``df`` with :meth:`OrderedGroups.with_running_totals` applied."""
    return OrderedGroups.of(df, keys, order).with_running_totals(**values).rows


def _hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"
