"""Parquet input readers with schema validation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paylake.functions.times import timestamp_literal
from paylake.sources.schemas import INPUT_SCHEMAS, LOAD_TIMESTAMP


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def input_path(data_dir: str, name: str) -> str:
    """Return an input's path, ``NAME.parquet``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, load_time: datetime | None = None
) -> DataFrame:
    """Read an input table, failing if a data column is missing or has the wrong type.

    Spark would read a missing column as nulls, so the actual schema is validated first. Only the
    load timestamp is optional; it defaults to ``load_time``, or to the current UTC time.
    """
    path = input_path(data_dir, name)
    expected_schema = INPUT_SCHEMAS[name]
    df = spark.read.parquet(path)
    if mismatches := _find_schema_mismatches(expected_schema, df.schema):
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    if LOAD_TIMESTAMP in expected_schema.names and LOAD_TIMESTAMP not in df.columns:
        df = with_load_time(df, load_time)
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )


def with_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Set the load timestamp column to ``load_time``, defaulting to the current UTC time."""
    load_time = load_time or datetime.now(timezone.utc).replace(tzinfo=None)
    return df.withColumn(LOAD_TIMESTAMP, timestamp_literal(load_time))


def _find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and field.name != LOAD_TIMESTAMP:
            mismatches.append(f"{field.name} is missing")
        elif actual_types.get(field.name, expected_type) != expected_type:
            mismatches.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches
