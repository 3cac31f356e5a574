"""Warehouse storage: Parquet tables under one root folder, registered in Spark's catalog."""

import hashlib
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylake.operators.frames import create_empty_df, union_all
from paylake.operators.joins import bloom_semi_join, lookup_join, semi_join
from paylake.operators.versions import first_per_key
from paylake.sources import files, patches, scratch
from paylake.sources.buckets import BucketSpec
from paylake.sources.patches import Patch
from paylake.sources.schemas import INPUT_SCHEMAS
from paylake.sources.tables import SOURCES, Table


class Warehouse:
    """Tables stored in ``ROOT/LAYER/TABLE`` and exposed in SQL as ``NAME_LAYER.TABLE``.

    The files are the source of truth, so any session can open an existing warehouse regardless of
    its catalog state. ``root`` defaults to a scratch folder that lasts as long as the application.
    ``name`` defaults to one derived from the root, which avoids collisions between warehouses in
    one catalog. A table with :mod:`~paylake.sources.patches` is exposed in SQL as a view.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.create_folder(spark, "warehouse")
        )
        self.name = (
            name or f"paylake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._catalog_lock = RLock()
        self._namespaces: set[str] = set()
        if name:
            self._check_name()

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def identifier(self, table: Table) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self.name}_{table.layer}.{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in storage. A partially written table does not count."""
        return files.is_complete(self.spark, self.path(table))

    def changed_at(self, table: Table) -> int:
        """Return the time the table was last written, appended to or patched."""
        return files.get_modification_time(
            self.spark, f"{self._finished_path(table)}/_SUCCESS"
        )

    def is_current(self, table: Table) -> bool:
        """Return whether the table exists and is up to date with all existing upstream tables."""
        return self.has(table) and all(
            self.is_current(source)
            and self.changed_at(source) <= self.changed_at(table)
            for source in filter(self.has, SOURCES.get(table, ()))
        )

    def is_patched(self, table: Table) -> bool:
        """Return whether the table has patches to merge on read."""
        return files.exists(self.spark, f"{self.path(table)}/{patches.PATCHES_FOLDER}")

    def buckets(self, table: Table) -> BucketSpec | None:
        """Return the table's bucket spec, or ``None`` if it is not bucketed."""
        return BucketSpec.noted_in(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a stored table, registering it in the catalog only if it is bucketed or patched."""
        path = self._finished_path(table)
        if self._is_registered(table) or self.buckets(table) or self.is_patched(table):
            return self.spark.table(self._attach(table))
        return self.spark.read.load(path, "parquet", INPUT_SCHEMAS.get(table.name))

    def find(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the single-column ``keys_df``. A bucketed table is not shuffled."""
        if self.is_patched(table) and keys_df.columns == [self._patch_key(table)]:
            return self._find_patched(table, keys_df, self._patch_rows(table))
        return self._with_keys(table, self.read(table), keys_df)

    def read_view(self, view: Table) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.identifier(view))

    def forget_cached(self, table: Table) -> None:
        """Refresh a table's cached metadata, as another application may have changed its files."""
        if self._is_registered(table):
            identifier = self._attach(table)
            backing_tables = (
                _parts(identifier) if self.is_patched(table) else [identifier]
            )
            self._find_partitions(backing_tables[0])
            for backing_table in backing_tables:
                self.spark.catalog.refreshTable(backing_table)

    def detach(self, table: Table) -> None:
        """Drop a table from the catalog without deleting its files."""
        identifier = self.identifier(table)
        with self._catalog_lock:
            if self._is_view(table):
                self.spark.sql(f"DROP VIEW IF EXISTS {identifier}")
            for name in (identifier, *reversed(_parts(identifier))):
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table's definition and data with ``df``, and return the stored table."""
        self._create_namespace(table.layer)
        if self._is_view(table):
            self.detach(table)
        if sort_by and not buckets:
            df = df.sortWithinPartitions(*filter(None, [partition_by, sort_by]))
        writer = _parquet_writer(df).option("path", self.path(table))
        if buckets:
            writer = writer.bucketBy(buckets.count, buckets.column)
            writer = writer.sortBy(sort_by) if sort_by else writer
        writer.saveAsTable(
            self.identifier(table), mode="overwrite", partitionBy=partition_by
        )
        if partition_by and not files.names(
            self.spark, self.path(table), f"{partition_by}="
        ):
            # An empty partitioned write produces no data files, so the schema would be lost.
            return self.replace(table, create_empty_df(self.spark, df.schema))
        if buckets:
            buckets.note_in(self.spark, self.path(table))
        return self.spark.table(self.identifier(table))

    def reload(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table's data, matching columns by name and preserving its definition."""
        aligned_df = df.select(*self.read(table).columns)
        _parquet_writer(aligned_df).insertInto(self._attach(table), overwrite=True)

    def append(
        self, table: Table, df: DataFrame, origin_column: str | None = None
    ) -> None:
        """Append ``df`` to a table, matching columns by name.

        ``origin_column`` names an extra provenance column in ``df``. It is written to the same
        files but is not part of the table's schema; see :meth:`origins`.
        """
        columns = [
            F.col(field.name).cast(field.dataType) for field in self.read(table).schema
        ]
        if origin_column:
            columns.append(F.col(origin_column))
        _parquet_writer(df.select(*columns)).mode("append").save(self.path(table))
        self.spark.catalog.refreshTable(self._attach(table))

    def patch(
        self,
        table: Table,
        key: str,
        name: str,
        upserts_df: DataFrame,
        deletes_df: DataFrame,
    ) -> None:
        """Upsert the rows in ``upserts_df`` and delete the keys in ``deletes_df``.

        Each key must appear at most once across both inputs. An existing patch with the same
        ``name`` is not rewritten, so retries are idempotent.
        """
        existing_patches = Patch.all_in(self.spark, self.path(table))
        patch = self._patch_named(table, name) or Patch(
            len(existing_patches) + 1, key, name
        )
        folder = patch.folder(self.path(table))
        if not files.is_complete(self.spark, folder):
            upserts_df = upserts_df.withColumn(patches.DELETED_COLUMN, F.lit(False))
            deletes_df = deletes_df.select(
                key, F.lit(True).alias(patches.DELETED_COLUMN)
            )
            changes_df = union_all([upserts_df, deletes_df]).select(
                *[
                    F.col(field.name).cast(field.dataType)
                    for field in self.read(table).schema
                ],
                F.lit(patch.number).alias(patches.PATCH_NUMBER_COLUMN),
                patches.DELETED_COLUMN,
            )
            _parquet_writer(changes_df).mode("overwrite").save(folder)
        files.mark_complete(self.spark, self.path(table))
        identifier = self._attach(table)
        self.spark.catalog.refreshTable(_parts(identifier)[1])
        if existing_patches:
            self.spark.sql(f"ALTER VIEW {identifier} AS {self._patched_query(table)}")

    def patched_since(self, table: Table, name: str) -> DataFrame:
        """Return the current rows for keys written by the named patch or any later one."""
        patch = self._patch_named(table, name)
        patches_df = self._patch_rows(table)
        patch_number = F.col(patches.PATCH_NUMBER_COLUMN)
        if patch == Patch.all_in(self.spark, self.path(table))[-1]:
            return _live(patches_df.where(patch_number == patch.number))
        return _latest(patches_df.where(patch_number >= patch.number), patch.key)

    def changes(self, table: Table, name: str) -> DataFrame:
        """Return keys changed by the named patch, with ``old`` and ``new`` rows (null if absent)."""
        patch = self._patch_named(table, name)
        row_struct = F.struct(*self.read(table).columns)
        patches_df = self._patch_rows(table)
        patch_number = F.col(patches.PATCH_NUMBER_COLUMN)
        changes_df = patches_df.where(patch_number == patch.number)
        after_df = changes_df.select(
            patch.key, F.when(~F.col(patches.DELETED_COLUMN), row_struct).alias("new")
        )
        prior_changes_df = (
            patches_df.where(patch_number < patch.number) if patch.number > 1 else None
        )
        before_df = self._find_patched(
            table, after_df.select(patch.key), prior_changes_df
        )
        before_df = before_df.select(patch.key, row_struct.alias("old"))
        return lookup_join(after_df, before_df, patch.key).where("NOT (old <=> new)")

    def origins(self, table: Table, origin_schema: StructType) -> DataFrame:
        """Read the provenance columns that were appended along with a table's rows."""
        return self.spark.read.schema(origin_schema).parquet(self.path(table)).dropna()

    def create_if_missing(self, table: Table, schema: StructType) -> None:
        """Create an empty table if none exists. Raise if an incomplete write left data files."""
        if self.has(table):
            return
        if files.names(self.spark, self.path(table), prefix="part-"):
            raise FileExistsError(
                f"{self.path(table)} holds a half-written table; load it again"
            )
        self.replace(table, create_empty_df(self.spark, schema))

    def publish_view(self, view: Table, query: str, **tables: Table) -> None:
        """Create or replace a persistent view. ``query`` references ``tables`` as ``{keyword}``."""
        self._create_namespace(view.layer)
        view_sql = query.format(
            **{keyword: self._attach(table) for keyword, table in tables.items()}
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(view)} AS {view_sql}")

    def _check_name(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"a warehouse name takes letters, digits and '_', not {self.name!r}"
            )
        for namespace in self.spark.catalog.listDatabases(f"{self.name}_*"):
            warehouse_name, _, layer = namespace.name.rpartition("_")
            folder = unquote(namespace.locationUri)
            if warehouse_name == self.name.lower() and folder != f"{self.root}/{layer}":
                raise ValueError(f"{namespace.name} already belongs to {folder}")

    def _create_namespace(self, layer: str) -> None:
        with self._catalog_lock:
            if layer not in self._namespaces:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION :folder",
                    args={"folder": f"{self.root}/{layer}"},
                )
                self._namespaces.add(layer)

    def _finished_path(self, table: Table) -> str:
        if not self.has(table):
            raise FileNotFoundError(f"no finished table in {self.path(table)}")
        return self.path(table)

    def _is_registered(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def _is_mostly_patches(self, table: Table) -> bool:
        patches_size = files.size(
            self.spark, f"{self.path(table)}/{patches.PATCHES_FOLDER}"
        )
        return 2 * patches_size > files.size(self.spark, self.path(table))

    def _is_view(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(_parts(self.identifier(table))[0])

    def _patch_named(self, table: Table, name: str) -> Patch | None:
        existing_patches = Patch.all_in(self.spark, self.path(table))
        return next((patch for patch in existing_patches if patch.name == name), None)

    def _patch_rows(self, table: Table) -> DataFrame:
        return self.spark.table(_parts(self._attach(table))[1])

    def _find_patched(
        self, table: Table, keys_df: DataFrame, changes_df: DataFrame | None
    ) -> DataFrame:
        """Look up rows by key with ``changes_df`` applied. Only the matching rows are merged."""
        (key,) = keys_df.columns
        base_df = self._with_keys(
            table, self.spark.table(_parts(self._attach(table))[0]), keys_df
        )
        if changes_df is None:
            return base_df
        base_df = base_df.withColumns(
            {
                patches.PATCH_NUMBER_COLUMN: F.lit(0),
                patches.DELETED_COLUMN: F.lit(False),
            }
        )
        return _latest(base_df.unionByName(semi_join(changes_df, keys_df, key)), key)

    def _with_keys(self, table: Table, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        (key,) = keys_df.columns
        if not self.buckets(table):
            return bloom_semi_join(df, keys_df, key)
        # A bucketed join requires plain equality, so null keys are looked up separately.
        null_key_df = df.where(F.isnull(key) & keys_df.where(F.isnull(key)).exists())
        return df.join(keys_df, key, "left_semi").unionByName(null_key_df)

    def _patch_key(self, table: Table) -> str:
        return Patch.all_in(self.spark, self.path(table))[0].key

    def _patched_query(self, table: Table) -> str:
        base_table, patches_table = _parts(self.identifier(table))
        use_ranked_query = self._is_mostly_patches(table) and not self.buckets(table)
        return (
            patches.RANKED_QUERY if use_ranked_query else patches.PATCHED_QUERY
        ).format(
            base=base_table,
            patches=patches_table,
            columns=", ".join(self.spark.table(base_table).columns),
            key=self._patch_key(table),
        )

    def _attach(self, table: Table) -> str:
        """Ensure a stored table is registered in the catalog, and return its identifier."""
        with self._catalog_lock:
            if not self._is_registered(table) or self._is_view(
                table
            ) != self.is_patched(table):
                self._create_namespace(table.layer)
                self.detach(table)
                self._register(table)
        return self.identifier(table)

    def _register(self, table: Table) -> None:
        identifier = self.identifier(table)
        if not self.is_patched(table):
            self._register_files(table, identifier)
            return
        base_table, patches_table = _parts(identifier)
        self._register_files(table, base_table)
        metadata_schema = StructType.fromDDL(
            f"{patches.PATCH_NUMBER_COLUMN} int, {patches.DELETED_COLUMN} boolean"
        )
        schema = StructType([*self.spark.table(base_table).schema, *metadata_schema])
        folder = f"{self.path(table)}/{patches.PATCHES_FOLDER}"
        self.spark.catalog.createTable(
            patches_table, folder, "parquet", schema, recursiveFileLookup="true"
        )
        self.spark.sql(f"CREATE VIEW {identifier} AS {self._patched_query(table)}")

    def _register_files(self, table: Table, identifier: str) -> None:
        path = self._finished_path(table)
        if buckets := self.buckets(table):
            partition_columns = {
                name.split("=")[0]
                for name in files.names(self.spark, path, prefix="*=")
            }
            partition_clause = "".join(
                f"PARTITIONED BY ({column}) " for column in partition_columns
            )
            self.spark.sql(
                f"CREATE TABLE {identifier} ({self.spark.read.parquet(path).schema.toDDL()}) "
                f"USING parquet {partition_clause}"
                f"CLUSTERED BY ({buckets.column}) INTO {buckets.count} BUCKETS LOCATION :path",
                args={"path": path},
            )
        else:
            self.spark.catalog.createTable(
                identifier, path, "parquet", INPUT_SCHEMAS.get(table.name)
            )
        self._find_partitions(identifier)

    def _find_partitions(self, identifier: str) -> None:
        # Use DESCRIBE TABLE because catalog.listColumns runs a Spark job for every column.
        description = self.spark.sql(f"DESCRIBE TABLE {identifier}").collect()
        if any(row.col_name == "# Partition Information" for row in description):
            self.spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")


def _parts(identifier: str) -> list[str]:
    """Return the names of the base and patches tables that back a patched table's view."""
    return [f"{identifier}_base", f"{identifier}_patches"]


def _latest(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key by patch number, excluding deleted keys."""
    return _live(
        first_per_key(changes_df, [key], [F.desc(patches.PATCH_NUMBER_COLUMN)])
    )


def _live(changes_df: DataFrame) -> DataFrame:
    """Drop tombstones and patch metadata columns. Expects one change per key."""
    return changes_df.where(~F.col(patches.DELETED_COLUMN)).drop(
        patches.PATCH_NUMBER_COLUMN, patches.DELETED_COLUMN
    )


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(**files.SUCCESS_MARKER_OPTIONS)
