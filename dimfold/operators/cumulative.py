"""Cumulative snapshot tables: one row per entity per period carrying the whole
history so far as an array of structs, plus carried attributes, a class band
from the latest played period, recency and an activity flag.

Two forms compute the same rows:

* ``cumulate_step`` adds one period to the previous snapshot with one full
  outer join, the incremental load.
* ``cumulate_replay`` builds every period after a stored snapshot in one pass:
  one window over the facts (one row per entity and played period), then
  ``explode(sequence(...))`` fills idle periods. No loop, one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions import POINTS_BANDS, classify, last_item
from dimfold.schemas import PLAYER_ATTRIBUTES, SEASON_STATS

PLAYER_COLUMNS = (
    "player_name",
    *PLAYER_ATTRIBUTES,
    "season_stats",
    "scoring_class",
    "years_since_last_season",
    "is_active",
    "current_season",
)


def season_item(prefix: str = "") -> Column:
    """The history item of a season fact: struct(season, gp, pts, reb, ast)."""
    return F.struct(
        *[F.col(f"{prefix}{f.name}").cast(f.dataType).alias(f.name) for f in SEASON_STATS.fields]
    )


def scoring_class(pts: Column) -> Column:
    return classify(pts, POINTS_BANDS)


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate expression to a Python value (a single row)."""
    return df.agg(expr.alias("v")).first()["v"]


def next_period(snapshots: DataFrame, facts: DataFrame, period: str = "current_season",
                fact_period: str = "season") -> int | None:
    """Period to load next: latest snapshot period + 1, or the earliest fact
    period when there are no snapshots."""
    latest = scalar(snapshots, F.max(period))
    if latest is not None:
        return int(latest) + 1
    first = scalar(facts, F.min(fact_period))
    return None if first is None else int(first)


def cumulate_step(previous: DataFrame, incoming: DataFrame, period_value: int,
                  key: str = "player_name") -> DataFrame:
    """Next snapshot from the previous one and the facts of ``period_value``.

    ``incoming`` holds at most one fact per entity. A new entity starts its
    history, a present one appends to it, an absent one is carried forward
    with recency raised by one. Attributes keep the old value when the new
    one is NULL. Activity is ``years_since_last_season = 0``.
    """
    y = previous.select(
        F.col(key).alias("_k"),
        *[F.col(a).alias(f"y_{a}") for a in PLAYER_ATTRIBUTES],
        F.col("season_stats").alias("y_stats"),
        F.col("scoring_class").alias("y_class"),
        F.col("years_since_last_season").alias("y_since"),
        F.lit(True).alias("y_present"),
    )
    t = incoming.select(
        F.col(key).alias("_k"),
        *[F.col(a).alias(f"t_{a}") for a in PLAYER_ATTRIBUTES],
        season_item().alias("t_item"),
        F.col("pts").alias("t_pts"),
        F.lit(True).alias("t_present"),
    )
    j = t.join(y, "_k", "full")
    played = F.col("t_present").isNotNull()
    stats = (
        F.when(F.col("y_present").isNull(), F.array(F.col("t_item")))
        .when(played, F.concat(F.col("y_stats"), F.array(F.col("t_item"))))
        .otherwise(F.col("y_stats"))
    )
    since = F.when(played, F.lit(0)).otherwise(F.coalesce(F.col("y_since"), F.lit(0)) + 1)
    return j.select(
        F.col("_k").alias(key),
        *[F.coalesce(F.col(f"t_{a}"), F.col(f"y_{a}")).alias(a) for a in PLAYER_ATTRIBUTES],
        stats.cast(T.ArrayType(SEASON_STATS)).alias("season_stats"),
        F.when(played, scoring_class(F.col("t_item.pts"))).otherwise(F.col("y_class")).alias("scoring_class"),
        since.cast("int").alias("years_since_last_season"),
        (since == 0).alias("is_active"),
        F.lit(period_value).cast("int").alias("current_season"),
    )


def cumulate_replay(start: DataFrame, facts: DataFrame, start_period: int | None,
                    last_period: int, key: str = "player_name", parts: int | None = None) -> DataFrame:
    """Every snapshot from ``start_period + 1`` through ``last_period``.

    ``start`` holds the stored snapshot rows of ``start_period`` (possibly
    none); ``facts`` one fact per entity and period, all after
    ``start_period``. The rows equal repeating ``cumulate_step`` once per
    period, including periods without any facts. With ``parts`` the entities
    are dealt to that many tasks.
    """
    if start_period is None:
        first = scalar(facts, F.min("season"))
        if first is None:
            return start.limit(0).select(*PLAYER_COLUMNS)
        start_period = int(first) - 1
    history_type = T.ArrayType(SEASON_STATS)
    base = start.select(
        F.col(key),
        *[F.col(a) for a in PLAYER_ATTRIBUTES],
        F.lit(start_period).cast("int").alias("_period"),
        F.col("season_stats").cast(history_type).alias("_base"),
        F.lit(None).cast(SEASON_STATS).alias("_item"),
        F.col("scoring_class").alias("_class"),
        F.col("years_since_last_season").alias("_base_since"),
        F.lit(False).alias("_played"),
    )
    played = facts.filter(
        (F.col("season") > start_period) & (F.col("season") <= last_period)
    ).select(
        F.col(key),
        *[F.col(a) for a in PLAYER_ATTRIBUTES],
        F.col("season").cast("int").alias("_period"),
        F.lit(None).cast(history_type).alias("_base"),
        season_item().alias("_item"),
        scoring_class(F.col("pts")).alias("_class"),
        F.lit(None).cast("int").alias("_base_since"),
        F.lit(True).alias("_played"),
    )
    events = base.unionByName(played)
    if parts:
        events = events.repartition(parts, key)
    w = Window.partitionBy(key).orderBy("_period")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = events.select(
        F.col(key),
        F.col("_period"),
        F.col("_played"),
        *[F.last(a, ignorenulls=True).over(upto).alias(a) for a in PLAYER_ATTRIBUTES],
        F.concat(
            F.coalesce(F.first("_base", ignorenulls=True).over(upto), F.array().cast(history_type)),
            F.collect_list("_item").over(upto),
        ).alias("season_stats"),
        F.last("_class", ignorenulls=True).over(upto).alias("scoring_class"),
        F.max(F.when(F.col("_played"), F.col("_period"))).over(upto).alias("_last_played"),
        F.first("_base_since", ignorenulls=True).over(upto).alias("_base_since"),
        F.lead("_period").over(w).alias("_next"),
    )
    lo = F.when(F.col("_played"), F.col("_period")).otherwise(F.col("_period") + 1)
    hi = F.coalesce(F.col("_next"), F.lit(last_period + 1)) - 1
    expanded = folded.filter(lo <= hi).withColumn("current_season", F.explode(F.sequence(lo, hi)))
    since = F.when(
        F.col("_last_played").isNotNull(), F.col("current_season") - F.col("_last_played")
    ).otherwise(F.col("_base_since") + (F.col("current_season") - F.lit(start_period)))
    return expanded.select(
        F.col(key),
        *PLAYER_ATTRIBUTES,
        "season_stats",
        "scoring_class",
        since.cast("int").alias("years_since_last_season"),
        (since == 0).alias("is_active"),
        F.col("current_season").cast("int"),
    )


def carry_forward(dense: DataFrame, key: Sequence[str], period: str, columns: Sequence[str]) -> DataFrame:
    """Replace each NULL in ``columns`` with the entity's latest earlier non-NULL value."""
    upto = Window.partitionBy(*key).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        *[F.last(c, ignorenulls=True).over(upto).alias(c) if c in columns else F.col(c) for c in dense.columns]
    )


def activity_flags(snapshots: DataFrame, key: str = "player_name", period: str = "current_season") -> DataFrame:
    """Three readings of "active" for every snapshot row.

    ``is_active``: played this period (recency 0). ``is_active_history``: the
    last history item is from this period (NULL for an empty history).
    ``is_active_lagged``: the previous snapshot had recency 0, or there is no
    previous snapshot; true in the first idle period, false on a comeback.
    """
    w = Window.partitionBy(key).orderBy(period)
    prev_since = F.lag("years_since_last_season").over(w)
    prev_period = F.lag(period).over(w)
    lagged = F.when(prev_period.isNull(), F.lit(True)).otherwise(
        F.coalesce(prev_since == 0, F.lit(False))
    )
    return snapshots.select(
        key,
        period,
        (F.col("years_since_last_season") == 0).alias("is_active"),
        (last_item(F.col("season_stats"))["season"] == F.col(period)).alias("is_active_history"),
        lagged.alias("is_active_lagged"),
    )


def seasons_since(snapshots: DataFrame, key: str = "player_name", period: str = "current_season") -> DataFrame:
    """Last played season read from the history, and the recency it implies."""
    last_played = F.array_max(F.transform("season_stats", lambda x: x["season"]))
    return snapshots.select(
        key,
        period,
        last_played.alias("last_played"),
        (F.col(period) - last_played).cast("int").alias("years_since_last_season"),
    )
