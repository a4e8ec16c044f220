"""Fact feed hygiene: picking the current row per key, labelling rows for
quarantine, and finding rows that arrived after their period was closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _descending(c: Column, dtype: T.DataType) -> list[Column]:
    """Sort fields that put the greatest value first and NULL last, ascending."""
    value = F.unix_micros(c) if isinstance(dtype, T.TimestampType) else c
    return [c.isNull(), -value]


def _winner_key(df: DataFrame, key: Sequence[str], arrival: str, tiebreak: str,
                extra: Sequence[Column] = ()) -> Column:
    """A struct whose minimum per key is the winning row: latest arrival, then
    the greatest ``tiebreak`` (NULL lowest), then the remaining columns in
    ascending order (NULL first) so true ties resolve the same way every time.
    The raw arrival and tiebreak values ride at the end."""
    rest = [c for c in df.columns if c not in (*key, arrival, tiebreak)]
    fields = [
        *_descending(F.col(arrival), df.schema[arrival].dataType),
        *_descending(F.col(tiebreak), df.schema[tiebreak].dataType),
        *[F.col(c) for c in rest],
        *extra,
        F.col(arrival),
        F.col(tiebreak),
    ]
    names = ["_a0", "_a1", "_t0", "_t1", *rest, *[f"_x{i}" for i in range(len(extra))], arrival, tiebreak]
    return F.struct(*[f.alias(n) for f, n in zip(fields, names)])


def _key_present(key: Sequence[str]) -> Column:
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return present


def latest_per_key(df: DataFrame, key: Sequence[str], arrival: str = "loaded_at",
                   tiebreak: str = "pts") -> DataFrame:
    """One row per key: the latest arrival, then the greatest ``tiebreak``.

    Rows with a NULL key part are dropped. The choice is a grouped minimum of
    a sort struct, so it combines map-side: a key re-sent any number of times
    reaches the shuffle as one candidate per map task.
    """
    best = (
        df.filter(_key_present(key))
        .groupBy(*key)
        .agg(F.min(_winner_key(df, key, arrival, tiebreak)).alias("_w"))
    )
    return best.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in df.columns])


def fact_status(df: DataFrame, key: Sequence[str], arrival: str = "loaded_at",
                tiebreak: str = "pts") -> DataFrame:
    """Every input row with a ``status``: kept, duplicate, superseded or invalid.

    Per key the winning row is chosen as in ``latest_per_key``; exactly one
    copy of it is kept, other identical copies are duplicates and every other
    row of the key is superseded. Rows with a NULL key part are invalid.

    Each row gets an id, and the numbered rows are written once to the
    checkpoint folder, so that both uses below see the same ids whatever
    ``df`` is made of. The winner per key is a map-side-combined grouped
    minimum carrying the id, and rows meet their key's single winner in a
    join, so neither a hot key nor a pile of identical copies is ever gathered
    in one window.
    """
    rows = df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    valid = rows.filter(_key_present(key))
    winners = valid.groupBy(*key).agg(
        F.min(_winner_key(df, key, arrival, tiebreak, extra=[F.col("_rid")])).alias("_w")
    )
    joined = valid.join(winners, list(key), "left")
    same = F.lit(True)
    for c in df.columns:
        if c not in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_w.{c}"))
    status = (
        F.when(F.col("_rid") == F.col("_w._x0"), "kept").when(same, "duplicate").otherwise("superseded")
    )
    labelled = joined.select(*df.columns, status.alias("status"))
    invalid = rows.filter(~_key_present(key)).select(*df.columns, F.lit("invalid").alias("status"))
    return labelled.unionByName(invalid)


def span_status(df: DataFrame, key: str, period: str, lo: int, hi: int) -> DataFrame:
    """Every row with ``status``: no_id without a key, out_of_span outside
    ``lo..hi``, else kept. Repeated rows keep one status each."""
    status = (
        F.when(F.col(key).isNull(), "no_id")
        .when((F.col(period) < lo) | (F.col(period) > hi), "out_of_span")
        .otherwise("kept")
    )
    return df.withColumn("status", status)


def period_close_times(df: DataFrame, period: str, arrival: str, bound: int = 1) -> DataFrame:
    """Per period present, except NULL: ``opened_at`` = first arrival of any
    period at least ``bound`` greater (NULL if there is none).

    The facts are read once and reduced to a row per period. The ordered pass
    sees only those rows, so a stray period far from the others costs nothing.
    """
    firsts = df.filter(F.col(period).isNotNull()).groupBy(period).agg(F.min(arrival).alias("_first"))
    later = Window.orderBy(F.col(period).cast("long")).rangeBetween(bound, Window.unboundedFollowing)
    return firsts.select(period, F.min("_first").over(later).alias("opened_at"))


def late_rows(df: DataFrame, period: str, arrival: str) -> DataFrame:
    """Rows that arrived after a later period's rows had started to arrive.

    ``opened_at`` is the earliest arrival among rows of a greater period; a
    row is late when it arrived after that.
    """
    closes = period_close_times(df, period, arrival)
    return df.join(closes, period, "inner").filter(F.col(arrival) > F.col("opened_at"))


def revisions(df: DataFrame, key: Sequence[str], values: Sequence[str], arrival: str = "loaded_at") -> DataFrame:
    """Every delivered version of a fact with the time it was the current one.

    Rows of a key that arrived together are one delivery, which counts with its
    greatest ``values`` (compared in order, NULL lowest). Successive deliveries
    of equal values are one row, ``known_from`` its first arrival and
    ``known_to`` that of the next row, NULL for the last. A value that returns
    after another one is a new row.
    """
    delivered = df.groupBy(*key, F.col(arrival).alias("known_from")).agg(F.max(F.struct(*values)).alias("_v"))
    w = Window.partitionBy(*key).orderBy("known_from")
    changed = F.lag("known_from").over(w).isNull() | ~F.col("_v").eqNullSafe(F.lag("_v").over(w))
    starts = delivered.withColumn("_changed", changed).filter("_changed")
    return starts.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values], "known_from",
                         F.lead("known_from").over(w).alias("known_to"))
