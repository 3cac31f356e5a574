"""Stored totals maintained by applying deltas, without re-aggregating historical rows."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.money import (
    to_band_units,
    from_band_units,
    from_cents,
    magnitude_band,
)
from paylake.gold.measures import build_measure_columns
from paylake.gold.star import DATE_KEY
from paylake.incremental.ledger import REPLACED, VersionLedger
from paylake.operators.frames import create_empty_df, persisted
from paylake.silver.transactions import TRANSACTIONS
from paylake.sources import schemas
from paylake.sources.keyed_table import KeyedTable

_BAND = "magnitude_band"


def apply_deltas(table: KeyedTable, version: int, deltas: DataFrame) -> DataFrame:
    """Return the sum of ``deltas`` (one row per key) and the matching rows before ``version``."""
    sums = [
        F.sum(name).alias(name) for name in deltas.columns if name not in table.keys
    ]
    stored = table.find(deltas, before=version)
    return stored.select(*deltas.columns).union(deltas).groupBy(*table.keys).agg(*sums)


class PaymentTotals:
    """Measures of clean payments, grouped by a ``key`` column computed from ``group_expr``.

    Updating a payment retracts its old contribution from the group it was in. Payments with a null
    group are excluded, and empty groups have no row. Each group is stored as one row per magnitude
    band, so any amount can be retracted without loss of precision.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        group_expr: Column,
        ledger_type: type[VersionLedger] = VersionLedger,
    ):
        self._key, self._group = key, group_expr
        self.ledger = ledger_type(spark, f"{folder}/ledger", TRANSACTIONS.versions)
        schema = self._add_up(
            _clean_with_sign(create_empty_df(spark, schemas.TRANSACTION), 1)
        ).schema
        self.table = KeyedTable(
            spark, f"{folder}/totals", [key, _BAND], schema, find_by=[key]
        )

    def merge(self, increment: DataFrame, version: int | None = None) -> int:
        """Update the groups affected by the raw ``increment`` and return the version number."""
        merged_version = self.ledger.merge(increment, version)
        for pending_version in range(self.table.next_version, merged_version + 1):
            changes = self.ledger.changes(pending_version)
            signed_df = _clean_with_sign(changes, 1).union(
                _clean_with_sign(changes.select(f"{REPLACED}.*"), -1)
            )
            with persisted(self._add_up(signed_df), now=True) as deltas:
                totals = apply_deltas(self.table, pending_version, deltas)
                self.table.commit(
                    pending_version, totals, deleted=F.col("payments") == 0
                )
        return merged_version

    def read(self, before: int | None = None) -> DataFrame:
        """Return each group's current totals, or its totals prior to version ``before``."""
        return self.table.read(before).groupBy(self._key).agg(*_sum_across_bands())

    def changes(self, version: int) -> DataFrame:
        """Return the new totals of groups affected by ``version``. Emptied groups are all zero."""
        return self.table.changes(version).groupBy(self._key).agg(*_sum_across_bands())

    def _add_up(self, signed_df: DataFrame) -> DataFrame:
        return (
            signed_df.where(self._group.isNotNull())
            .withColumn(_BAND, magnitude_band("amount_aud"))
            .withColumn("units", to_band_units("amount_aud", _BAND))
            .groupBy(self._group.alias(self._key), _BAND)
            .agg(*_signed_sums())
        )


class DailyTotals(PaymentTotals):
    """Payment totals by calendar date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, DATE_KEY, F.col("transaction_date").cast("date")
        )

    def restatement(self, version: int) -> DataFrame:
        """Compare daily counts and approved amounts before and after ``version``; flag changes."""
        old_df, new_df = (
            self.read(before)
            .select(DATE_KEY, "payments", from_cents("approved_cents"))
            .toDF(DATE_KEY, f"{prefix}_count", f"{prefix}_approved_aud")
            for prefix, before in (("old", version), ("new", version + 1))
        )
        is_restated = F.expr(
            "old_count <> new_count OR old_approved_aud <> new_approved_aud"
        )
        return (
            old_df.join(new_df, DATE_KEY, "full")
            .fillna(0)
            .select(
                DATE_KEY,
                "old_count",
                "new_count",
                "old_approved_aud",
                "new_approved_aud",
            )
            .withColumn("restated", is_restated)
        )


def _clean_with_sign(raw_df: DataFrame, sign: int) -> DataFrame:
    return TRANSACTIONS.accepted(raw_df).withColumn("sign", F.lit(sign))


@cache
def _signed_sums() -> tuple[Column, ...]:
    measures = build_measure_columns(F.col("units"))
    return tuple(
        F.sum(expr * F.col("sign")).alias(name) for name, expr in measures.items()
    )


@cache
def _sum_across_bands() -> tuple[Column, ...]:
    return tuple(
        F.sum(from_band_units(name, _BAND) if name.endswith("cents") else name).alias(
            name
        )
        for name in build_measure_columns(F.col("units"))
    )
