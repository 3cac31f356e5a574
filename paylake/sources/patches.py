"""Merge-on-read upserts and deletes that apply to a warehouse table until it is next replaced.

Rewriting a table for every incremental load has a cost proportional to its size. Instead, each
load writes only its changed rows and deleted keys to a numbered folder under ``TABLE/_patches``,
and reads return the latest state of each key. Replacing the table also removes its patches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from paylake.sources import files

PATCHES_FOLDER = "_patches"
PATCH_NUMBER_COLUMN = "_patch"
DELETED_COLUMN = "_deleted"

# Written in SQL because it also defines a persistent view. The plain equi-join avoids shuffling a
# bucketed base table. It cannot match a null key, so the null-key row is ranked with the patches.
PATCHED_QUERY = f"""
WITH patches AS (SELECT * FROM {{patches}}),
contenders AS (
  SELECT {{columns}}, {PATCH_NUMBER_COLUMN}, {DELETED_COLUMN} FROM patches
  UNION ALL SELECT {{columns}}, 0, false FROM {{base}} WHERE {{key}} IS NULL
)
SELECT {{columns}} FROM {{base}} ANTI JOIN patches USING ({{key}}) WHERE {{key}} IS NOT NULL
UNION ALL
SELECT {{columns}}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {{key}} ORDER BY {PATCH_NUMBER_COLUMN} DESC) AS _rank FROM contenders
)
WHERE _rank = 1 AND NOT {DELETED_COLUMN}
"""

# Equivalent query for a table that is mostly patches, such as a streaming sink. A join would save
# little here, and Spark might broadcast all the keys because they compress well.
RANKED_QUERY = f"""
WITH contenders AS (
  SELECT {{columns}}, {PATCH_NUMBER_COLUMN}, {DELETED_COLUMN} FROM {{patches}}
  UNION ALL SELECT {{columns}}, 0, false FROM {{base}}
)
SELECT {{columns}}
FROM (
  SELECT *, row_number() OVER (PARTITION BY {{key}} ORDER BY {PATCH_NUMBER_COLUMN} DESC) AS _rank FROM contenders
)
WHERE _rank = 1 AND NOT {DELETED_COLUMN}
"""


class Patch(NamedTuple):
    """Patch metadata: its sequence number, the table's key column and the patch name."""

    number: int
    key: str
    name: str

    @classmethod
    def all_in(cls, spark: SparkSession, table_folder: str) -> list[Patch]:
        """List a table's patches, oldest first."""
        name_parts = [
            name.split("-", 2)
            for name in files.names(spark, f"{table_folder}/{PATCHES_FOLDER}", "")
        ]
        return sorted(cls(int(number), key, name) for number, key, name in name_parts)

    def folder(self, table_folder: str) -> str:
        """Return the path of the patch's folder."""
        return f"{table_folder}/{PATCHES_FOLDER}/{self.number}-{self.key}-{self.name}"
