"""Column expressions that use only Spark built-ins, so rows never leave the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as a column name as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value
