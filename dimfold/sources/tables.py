"""Table access by name under a data root, and conforming to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """Input lacks a declared column."""


def _fitting(c: Column, source: T.DataType, field: T.StructField) -> Column:
    """``c`` as the declared type; a value that the type cannot hold stops the job."""
    cast = c.try_cast(field.dataType)
    lost = c.isNotNull() & cast.isNull()
    if isinstance(field.dataType, T.IntegralType) and isinstance(source, T.FractionalType):
        lost = lost | (cast.cast(source) != c)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        infinite = F.abs(cast.cast("double")) == float("inf")
        if isinstance(source, T.StringType):
            lost = lost | infinite & ~c.rlike(r"(?i)^\s*[+-]?inf(inity)?\s*$")
        elif isinstance(source, T.NumericType):
            lost = lost | infinite & (F.abs(c.cast("double")) != float("inf"))
    message = F.concat(F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "), c.cast("string"))
    return F.when(F.coalesce(lost, F.lit(False)), F.raise_error(message).cast(field.dataType)).otherwise(cast)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by exact name, in order, cast to their types.

    Missing columns raise before any data is read; extra columns are dropped.
    A value that its declared type cannot hold (a fraction for an integer, a
    number out of range, unreadable text) fails the job in any session mode.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    cols = []
    for field in schema.fields:
        source = df.schema[field.name].dataType
        c = F.col(f"`{field.name}`")
        if source != field.dataType:
            c = _fitting(c, source, field)
        cols.append(c.alias(field.name))
    return df.select(*cols)
