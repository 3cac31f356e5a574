"""A Parquet table that supports upserts and deletes by key.

Parquet files are immutable, and rewriting a table for every batch has a cost proportional to its
size. Instead, each batch is written to a versioned change folder, and reads merge in the latest
change per key. Once the changes reach a significant fraction of the table, the current rows are
compacted into a snapshot. Large snapshots are bucketed, so they are never shuffled again.

A folder is visible only after Spark writes its success marker, so each batch commits atomically.
Changes are retained, so every earlier version stays readable. A writer retains the latest two
snapshots it created. Reading the current rows needs only the latest snapshot and later changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from paylake.operators.frames import create_empty_df, union_all
from paylake.operators.versions import first_per_key
from paylake.sources import files
from paylake.sources.buckets import BucketSpec
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_HASH_COLUMN = "_hash"
_SNAPSHOTS = "snapshots"
# Defer a snapshot until the change sets reach this fraction of the table's size or this count.
_CHANGED_SHARE, _MAX_CHANGES = 0.25, 1024
_SNAPSHOTS_TO_RETAIN = 2
_METADATA_FIELDS = (
    StructField(DELETED_COLUMN, BooleanType()),
    StructField(_VERSION_COLUMN, LongType()),
    StructField(_HASH_COLUMN, LongType()),
)


class KeyedTable:
    """A single-writer table with one row per value of ``keys`` and versions numbered from 0.

    :meth:`find` looks up rows by ``find_by``, which defaults to all key columns. Snapshots are
    sorted by ``cluster_by`` to enable data skipping for lookups that filter on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: StructType | str,
        find_by: list[str] | None = None,
        cluster_by: str | None = None,
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.keys = keys
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._find_by = find_by or keys
        self._snapshot_every = snapshot_every
        self._cluster_by = cluster_by
        self._store = Warehouse(spark, path)
        self._own_folders = files.OwnedFolders(spark)
        self._own_snapshots = []
        self._next_version = self._after_latest_snapshot()

    @property
    def next_version(self) -> int:
        """The first uncommitted version number."""
        while self._store.has(_changes_table(self._next_version)):
            self._next_version += 1
        return self._next_version

    def commit(
        self, version: int, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting rows where ``deleted`` is true.

        Committing an existing version is a no-op, so batch retries are idempotent.
        """
        expected_version = self.next_version
        if version > expected_version:
            raise ValueError(
                f"{self._store.root} expects version {expected_version}, not {version}"
            )
        if version < expected_version:
            return
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        changes_df = (
            df.withColumns(
                {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: F.lit(version)}
            )
            .to(self._stored_schema)
            .withColumn(_HASH_COLUMN, F.xxhash64(*self._find_by))
        )
        folder = self._store.path(_changes_table(version))
        changes_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            folder, mode="overwrite"
        )
        if version % self._snapshot_every == 0:
            self._take_snapshot(version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version ``before``."""
        df, *change_dfs = self._base_and_changes(before)
        for changes_df in change_dfs:
            df = _bucketed_join(df, changes_df, self.keys, "left_anti").unionByName(
                self._latest(changes_df)
            )
        return self._live(df)

    def find(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        within: Column | str = "true",
    ) -> DataFrame:
        """Like :meth:`read`, but return only the rows that match a lookup key in ``keys_df``.

        Only stored rows that satisfy the ``within`` predicate are read. If it holds for one version
        of a key, it must hold for all later versions.
        """
        keys_df = keys_df.withColumn(_HASH_COLUMN, F.xxhash64(*self._find_by))
        filtered_dfs = [df.where(within) for df in self._base_and_changes(before)]
        matched_df = union_all(
            _bucketed_join(df, keys_df, self._find_by, "left_semi")
            for df in filtered_dfs
        )
        return self._live(
            self._latest(matched_df) if len(filtered_dfs) > 1 else matched_df
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by ``version``, with deletes flagged in :data:`DELETED_COLUMN`."""
        return self._scan([_changes_table(version)]).drop(_VERSION_COLUMN, _HASH_COLUMN)

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema.toNullable(), *_METADATA_FIELDS])

    def _after_latest_snapshot(self) -> int:
        names = files.names(self.spark, f"{self._store.root}/{_SNAPSHOTS}", prefix="v")
        versions = sorted((int(name[1:]) for name in names), reverse=True)
        return next(
            (
                version + 1
                for version in versions
                if self._store.has(_snapshot_table(version))
            ),
            0,
        )

    def _take_snapshot(self, version: int) -> None:
        folders = [self._store.path(table) for table in self._parts(version + 1)]
        buckets = BucketSpec.if_large(self.spark, _HASH_COLUMN, *folders)
        base_size, *change_sizes = [
            files.size(self.spark, folder) for folder in folders
        ]
        needs_compaction = (
            sum(change_sizes) >= base_size * _CHANGED_SHARE
            or len(change_sizes) >= _MAX_CHANGES
        )
        if not (needs_compaction if change_sizes else buckets):
            return
        snapshot_df = self.read(version + 1).withColumns(
            {
                DELETED_COLUMN: F.lit(False),
                _VERSION_COLUMN: F.lit(version).cast("bigint"),
                _HASH_COLUMN: F.xxhash64(*self._find_by),
            }
        )
        if buckets:
            snapshot_df = snapshot_df.repartition(buckets.count, _HASH_COLUMN)
        self._own_folders.claim(self._store.path(_snapshot_table(version)))
        self._store.replace(
            _snapshot_table(version),
            snapshot_df,
            buckets=buckets,
            sort_by=self._cluster_by,
        )
        self._own_snapshots.append(_snapshot_table(version))
        if len(self._own_snapshots) > _SNAPSHOTS_TO_RETAIN:
            oldest_snapshot = self._own_snapshots.pop(0)
            if self._own_folders.release(self._store.path(oldest_snapshot)):
                self._store.detach(oldest_snapshot)

    def _parts(self, before: int | None) -> list[Table]:
        """List the latest snapshot prior to ``before``, if any, and the change tables after it."""
        tables = []
        for version in reversed(range(self.next_version if before is None else before)):
            if version % self._snapshot_every == 0 and self._store.has(
                _snapshot_table(version)
            ):
                return [_snapshot_table(version), *tables]
            tables.insert(0, _changes_table(version))
        return tables

    def _base_and_changes(self, before: int | None) -> list[DataFrame]:
        """Return the base, which holds most rows and has unique keys, then any later changes."""
        tables = self._parts(before)
        return (
            [self._scan(tables[:1]), self._scan(tables[1:])]
            if tables[1:]
            else [self._scan(tables)]
        )

    def _scan(self, tables: list[Table]) -> DataFrame:
        if not tables:
            return create_empty_df(self.spark, self._stored_schema)
        if tables[0].layer == _SNAPSHOTS:
            return self._store.read(tables[0])
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._store.path, tables)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [_HASH_COLUMN, *self.keys], [F.desc(_VERSION_COLUMN)])

    def _live(self, df: DataFrame) -> DataFrame:
        return df.where(f"NOT {DELETED_COLUMN}").drop(
            DELETED_COLUMN, _VERSION_COLUMN, _HASH_COLUMN
        )


def _changes_table(version: int) -> Table:
    return Table("changes", f"v{version:010d}")


def _snapshot_table(version: int) -> Table:
    return Table(_SNAPSHOTS, f"v{version:010d}")


def _bucketed_join(
    stored_df: DataFrame, other_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a null-safe semi or anti join on ``keys`` without shuffling the bucketed side.

    Spark uses bucketing only if the bucket column is the entire join key. The hash is therefore
    the only equi-join condition, and the keys themselves are compared with a range predicate.
    """
    other_df = other_df.select(
        F.col(_HASH_COLUMN).alias("other_hash"), F.struct(*keys).alias("other_key")
    )
    keys_match = F.struct(*keys).between(F.col("other_key"), F.col("other_key"))
    return stored_df.join(
        other_df, (F.col(_HASH_COLUMN) == F.col("other_hash")) & keys_match, how
    )
