"""Incremental tracking of the latest raw record for each key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paylake.operators.frames import union_all
from paylake.operators.versions import VersionOrder
from paylake.sources import files
from paylake.sources.keyed_table import KeyedTable

REPLACED = "replaced"

_COHORT = "cohort"


def filter_newer_records(
    order: VersionOrder, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the ``incoming`` rows that have a new key or supersede their key's ``stored`` row.

    The ``replaced`` column holds the superseded row, if any. Keys must be unique within each
    input, and the stored row takes precedence on a tie.
    """
    candidates = union_all(
        [
            stored.withColumn("is_new", F.lit(False)),
            incoming.withColumn("is_new", F.lit(True)),
        ]
    )
    window = Window.partitionBy(order.key).orderBy(*order.sort_order, "is_new")
    ranked = candidates.withColumns(
        {
            "place": F.row_number().over(window),
            REPLACED: F.lead(F.struct(*order.schema.names)).over(window),
        }
    )
    return ranked.where("is_new AND place = 1").drop("is_new", "place")


class VersionLedger:
    """Change log of the inserts and updates in each increment, along with the rows they replaced.

    Downstream tables apply the ledger version by version, so a table that falls behind after a
    crash catches up in the next merge.
    """

    _cluster_by: str | None = None

    def __init__(self, spark: SparkSession, path: str, order: VersionOrder):
        fields = [*order.schema, StructField(REPLACED, order.schema)]
        if self._cluster_by:
            fields.append(StructField(self._cluster_by, LongType()))
        schema = StructType(fields)
        self._table = KeyedTable(
            spark, path, [order.key], schema, cluster_by=self._cluster_by
        )
        self._order = order
        self._claims = f"{path}/claims"

    def version_for(self, load_id: str) -> int:
        """Return the version assigned to ``load_id``, claiming the next version if it has none."""
        spark = self._table.spark
        next_version = self._table.next_version
        claims = [
            name.split("-", 2) for name in sorted(files.names(spark, self._claims, ""))
        ]
        # A version left uncommitted by a crash is reclaimed; the latest claim takes precedence.
        owner_by_version = {int(version): owner for _, version, owner in claims}
        for version, owner in owner_by_version.items():
            if owner == load_id:
                return version
        files.touch(
            spark, f"{self._claims}/{len(claims):010d}-{next_version}-{load_id}"
        )
        return next_version

    def merge(self, increment: DataFrame, version: int | None = None) -> int:
        """Upsert new and updated records, and return the version number.

        The merge is idempotent: previously merged rows produce no changes. If ``version`` is
        already committed, it is left unchanged.
        """
        version = self._table.next_version if version is None else version
        incoming, stored = self._contenders(increment, version)
        self._table.commit(
            version, filter_newer_records(self._order, incoming, stored.drop(REPLACED))
        )
        return version

    def changes(self, version: int) -> DataFrame:
        """Return the raw rows upserted in ``version``, each with the row that it ``replaced``."""
        return self._table.changes(version)

    def _contenders(
        self, increment: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        incoming = self._order.newest(increment.select(*self._order.schema.names))
        return incoming, self._table.find(incoming, before=version)


class StreamLedger(VersionLedger):
    """Ledger for micro-batches from :meth:`newest` that skips lookups for new keys.

    The streaming state tracks each key's *cohort*: the batch in which it was first seen. Stored
    rows are clustered by cohort, so a batch reads only the cohorts of its previously seen keys.
    """

    _cluster_by = _COHORT

    def newest(self, stream: DataFrame) -> DataFrame:
        """Emit the latest record seen so far for each key in a micro-batch."""
        with_cohort = stream.withColumn(_COHORT, F.unix_millis(F.current_timestamp()))
        first, last = F.min(_COHORT), F.max(_COHORT)
        return self._order.newest_with(
            with_cohort, **{_COHORT: first, "seen_before": first < last}
        )

    def _contenders(
        self, increment: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        seen_df = increment.where("seen_before")
        # Safe to collect: there is at most one cohort per earlier batch.
        cohorts = [cohort for (cohort,) in seen_df.select(_COHORT).distinct().collect()]
        return increment, self._table.find(
            seen_df, version, within=F.col(_COHORT).isin(cohorts)
        )
