"""Timelines: per key, what held in each period, and its runs of equal state.

Versions that overlap are resolved period by period: the one that started last
holds while it lasts, then the one beneath it again. A version costs a row for
each period it covers, and a key never more than its periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import any_differs
from dimfold.schemas import CLASS_LABELS
from dimfold.spec import DimensionSpec


def newest_per_period(scd: DataFrame, spec: DimensionSpec, period: str, columns: Sequence[str],
                      through: int | None = None) -> DataFrame:
    """One row per key and covered period with ``columns`` of the version that started last."""
    end = F.col(spec.end) if through is None else F.least(spec.end, F.lit(through))
    covered = scd.withColumn("_end", end).filter(F.col(spec.start) <= F.col("_end"))
    covered = covered.withColumn("_period", F.explode(F.sequence(spec.start, "_end")))
    newest = F.max_by(F.struct(*columns), F.struct(spec.start, spec.end)).alias("_v")
    return covered.groupBy(*spec.key, F.col("_period").alias(period)).agg(newest).select(
        *spec.key, period, *[F.col(f"_v.{c}").alias(c) for c in columns]
    )


def runs(rows: DataFrame, key: Sequence[str], period: str, state: Sequence[str], start: str, end: str,
         *others: Column) -> DataFrame:
    """Longest runs of successive periods with equal ``state`` (NULL equals only NULL).

    ``others`` are further aggregates over the rows of a run.
    """
    w = Window.partitionBy(*key).orderBy(period)
    breaks = F.lag(period).over(w).isNull() | (F.col(period) != F.lag(period).over(w) + 1) | any_differs(
        [(F.col(c), F.lag(c).over(w)) for c in state]
    )
    numbered = rows.withColumn("_break", breaks.cast("int")).withColumn(
        "_run", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*key, "_run").agg(
        F.min(period).cast("int").alias(start), F.max(period).cast("int").alias(end),
        *[F.min_by(c, period).alias(c) for c in state], *others,
    ).drop("_run")


def clean_label(label: Column) -> Column:
    """A class label in lower case without spaces at either end."""
    return F.lower(F.trim(label))


def split_repairable(scd: DataFrame, spec: DimensionSpec, label: str) -> tuple[DataFrame, DataFrame]:
    """Versions that can be repaired, and those that can't: an unknown label, or an end before the start."""
    sound = clean_label(F.col(label)).isin(list(CLASS_LABELS)) & (F.col(spec.start) <= F.col(spec.end))
    sound = F.coalesce(sound, F.lit(False))
    return scd.filter(sound), scd.filter(~sound)


def repair_versions(scd: DataFrame, spec: DimensionSpec, label: str) -> DataFrame:
    """Versions with clean labels that never overlap and differ from their neighbours.

    Periods that a version covers stay covered and no others are filled. Other
    labels come from the version that gives a run its first period, the stamp
    from the one that gives its last. Repairing the result changes nothing.
    """
    cleaned = scd.withColumn(label, clean_label(F.col(label)))
    yearly = newest_per_period(cleaned, spec, "_at", [*spec.labels, *spec.tracked, spec.stamp])
    others = [F.min_by(c, "_at").alias(c) for c in spec.labels] + [F.max_by(spec.stamp, "_at").alias(spec.stamp)]
    return runs(yearly, spec.key, "_at", spec.tracked, spec.start, spec.end, *others).select(*spec.version_columns)


def drift(scd: DataFrame, snapshots: DataFrame, spec: DimensionSpec, through: int) -> DataFrame:
    """Where stored versions and rebuilt ``snapshots`` disagree, up to period ``through``.

    A side without a version or snapshot is absent, which differs from a state
    of NULLs. One row per key and longest run of disagreeing periods in which
    neither side changes: ``_from``, ``_to``, and ``stored_`` and ``rebuilt_``
    columns for each tracked one.
    """
    state = list(spec.tracked)
    stored = newest_per_period(scd, spec, "_at", state, through)
    stored = stored.select(*spec.key, "_at", F.struct(*state).alias("_stored"))
    rebuilt = snapshots.filter(F.col(spec.period) <= through)
    rebuilt = rebuilt.select(*spec.key, F.col(spec.period).alias("_at"), F.struct(*state).alias("_rebuilt"))
    apart = stored.join(rebuilt, [*spec.key, "_at"], "full").filter(~F.col("_stored").eqNullSafe(F.col("_rebuilt")))
    return runs(apart, spec.key, "_at", ["_stored", "_rebuilt"], "_from", "_to").select(
        *spec.key, "_from", "_to",
        *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in ("stored", "rebuilt") for c in state],
    )
