"""Table maintenance as DataFrame rewrites: adding and filling a column the
way an ``ALTER TABLE ... ADD COLUMN`` followed by ``UPDATE ... WHERE`` would."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def backfill_column(df: DataFrame, name: str, dtype: T.DataType,
                    rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Add ``name`` as NULL if it is missing, then set it from the first rule
    whose condition is true; rows no rule matches keep their value.

    Conditions that evaluate to NULL do not match, so running the rewrite
    twice gives the same table.
    """
    if name not in df.columns:
        df = df.withColumn(name, F.lit(None).cast(dtype))
    expr = F.col(name)
    for condition, value in reversed(list(rules)):
        expr = F.when(F.coalesce(condition, F.lit(False)), value.cast(dtype)).otherwise(expr)
    return df.withColumn(name, expr)
