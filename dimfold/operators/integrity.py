"""Checks the stored tables must pass before a load writes: keys, class
domains, row counts and the shape of type-2 versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.schemas import CLASS_LABELS


class KeyViolation(RuntimeError):
    """A table about to be written has a repeated or NULL key."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur more than once or have a NULL part, with ``n_rows``."""
    null_part = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in key))
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter((F.col("n_rows") > 1) | null_part)
    )


def assert_unique_key(df: DataFrame, key: Sequence[str], what: str = "table") -> None:
    """Raise ``KeyViolation`` unless every key is present and unique."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise KeyViolation(f"{what}: key {list(key)} repeats or is NULL, e.g. {bad}")


def write_checked(df: DataFrame, key: Sequence[str], write: Callable[[DataFrame], None],
                  what: str = "table", cache: bool = True) -> None:
    """Check that ``key`` is unique and non-NULL, then ``write(df)``; nothing is
    written when the check fails.

    With ``cache`` the rows are computed once and kept (memory, then local
    disk) for both the check and the write; lost blocks are recomputed from
    the plan. Without it the check runs on its own plan, which Catalyst
    prunes to the key columns, so wide columns (history arrays) are only
    built by the write.
    """
    target = df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df
    try:
        assert_unique_key(target, key, what)
        write(target)
    finally:
        if cache:
            target.unpersist()


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str] = CLASS_LABELS) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``allowed``, with ``n_rows``."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(allowed)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def table_summary(df: DataFrame, name: str, period: str) -> DataFrame:
    """One row: ``table_name``, ``n_rows`` and the NULL-ignoring period range."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(period).cast("int").alias("min_period"),
        F.max(period).cast("int").alias("max_period"),
    ).select(F.lit(name).alias("table_name"), "n_rows", "min_period", "max_period")


def version_problems(scd: DataFrame, key: Sequence[str], tracked: Sequence[str], start: str,
                     end: str, class_column: str | None = None,
                     allowed: Sequence[str] = CLASS_LABELS) -> DataFrame:
    """Problems of type-2 versions: inverted, overlap, gap, unsplit, bad_class.

    Consecutive versions of a key, ordered by ``start``, are compared; a
    problem between a pair is reported on the later version.
    """
    w = Window.partitionBy(*key).orderBy(F.col(start), F.col(end))
    prev_end = F.lag(end).over(w)
    same_state = reduce(
        lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked)
    )
    checks = [
        F.when(F.col(start) > F.col(end), F.lit("inverted")),
        F.when(prev_end.isNotNull() & (F.col(start) <= prev_end), F.lit("overlap")),
        F.when(prev_end.isNotNull() & (F.col(start) > prev_end + 1), F.lit("gap")),
        F.when(prev_end.isNotNull() & (F.col(start) == prev_end + 1) & same_state, F.lit("unsplit")),
    ]
    if class_column is not None:
        cc = F.col(class_column)
        checks.append(F.when(cc.isNull() | ~cc.isin(list(allowed)), F.lit("bad_class")))
    return (
        scd.select(*key, start, F.array(*checks).alias("_problems"))
        .select(*key, start, F.explode(F.array_compact("_problems")).alias("problem"))
    )
