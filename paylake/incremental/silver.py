"""Clean and reject tables that are updated incrementally instead of being rebuilt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.cleaning import Cleaner
from paylake.operators.frames import create_empty_df, union_all
from paylake.session import run_concurrently
from paylake.sources.keyed_table import KeyedTable


class CleanedTables:
    """An entity's stored ``clean`` and ``rejects`` tables."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        empty = create_empty_df(spark, cleaner.versions.schema)
        keys = [cleaner.key]
        self.clean = KeyedTable(
            spark, f"{folder}/clean", keys, cleaner.accepted(empty).schema
        )
        self.rejects = KeyedTable(
            spark, f"{folder}/rejects", keys, cleaner.rejected(empty).schema
        )
        self._cleaner = cleaner

    def apply(self, version: int, latest_df: DataFrame, seen_before: Column) -> None:
        """Apply the latest raw record for each changed key to the clean and reject tables.

        Each row is upserted into the matching table, if any, and its key is deleted wherever it
        does not match. Only keys flagged by ``seen_before`` can already exist and need deleting.
        """
        cleaner = self._cleaner

        def commit_changes(
            table: KeyedTable, upserts: DataFrame, predicate: Column
        ) -> None:
            deletes = latest_df.where(seen_before & ~predicate.eqNullSafe(True)).select(
                cleaner.key, F.lit(True).alias("leaves")
            )
            table.commit(
                version, union_all([upserts, deletes]), deleted=F.col("leaves")
            )

        run_concurrently(
            self.clean.spark,
            lambda: commit_changes(
                self.clean, cleaner.accepted(latest_df), cleaner.is_valid
            ),
            lambda: commit_changes(
                self.rejects, cleaner.rejected(latest_df), ~cleaner.is_valid
            ),
        )
