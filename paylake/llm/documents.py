"""Shared word definitions, document keys and key-based filters for corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Either may be null and rows may be
duplicated, so documents are identified by :data:`KEY_COLUMNS`: the ID and a hash of the text. Null
text is treated as empty. Operators read only the columns they name, so other columns never collide.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.sources.inputs import input_path

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["doc_id", "text_hash"]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def select_with_key(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select :data:`KEY_COLUMNS`, ``text`` (empty if null) and ``extra_columns``."""
    return docs.select(*_key_columns(), _text_or_empty().alias("text"), *extra_columns)


def key_sort_fields() -> list[Column]:
    """Return struct fields that sort documents by ID, nulls last, breaking ties by text hash."""
    return [F.isnull("doc_id").alias("no_id"), *map(F.col, KEY_COLUMNS)]


def exclude_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``rejected``."""
    key = _unique_column_name(docs, "key")
    keys = rejected.select(F.struct(*KEY_COLUMNS).alias(key))
    return (
        docs.withColumn(key, F.struct(*_key_columns()))
        .join(keys, key, "left_anti")
        .drop(key)
    )


def fetch_by_key(
    docs: DataFrame, lookup_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``docs`` per ``lookup_df`` row, joining on the key and ``also_by`` columns.

    Duplicates are resolved using the remaining columns, so the result is independent of row order.
    """
    key = _unique_column_name(docs, "key")
    rank = _unique_column_name(docs, "rank")
    tiebreaker = F.to_json(
        F.struct(*[_quoted_column(name) for name in docs.columns if name != "text"])
    )
    # Use an identical key type on both sides so the join reuses the window's shuffle.
    key_type = lookup_df.select(*KEY_COLUMNS, *also_by).schema.toNullable()
    keys = lookup_df.select(F.struct(*KEY_COLUMNS, *also_by).cast(key_type).alias(key))
    deduplicated = (
        docs.withColumn(key, F.struct(*_key_columns(), *also_by).cast(key_type))
        .withColumn(
            rank, F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
        )
        .where(F.col(rank) == 1)
    )
    return deduplicated.join(keys, key).drop(key, rank)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    ]


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
