"""Dealing rows to tasks of bounded size.

Spark merges the partitions of a shuffle until each reads some 64 MB, which is
compressed: keys that repeat and histories that are expanded afterwards can
take many times that in memory. Dealt by hand, partitions stay as they are, and
their number follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows for each task.
TASK_ROWS = 200_000


def parts_for(df: DataFrame) -> int:
    """Partitions for work on all rows of ``df``, which are counted; at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
