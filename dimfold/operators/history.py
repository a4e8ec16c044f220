"""Queries over history arrays, answered from the snapshots alone without
going back to the facts. All of them are row-local array expressions (no
shuffle) except where a grouping is asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import POINTS_BANDS, classify, first_item, last_item


def explode_history(snapshots: DataFrame, key: str = "player_name", period: str = "current_season",
                    history: str = "season_stats") -> DataFrame:
    """One row per history item per snapshot; an item repeats in every snapshot holding it."""
    return snapshots.select(key, period, F.inline(history))


def latest_snapshot(snapshots: DataFrame, key: str = "player_name", period: str = "current_season") -> DataFrame:
    """Each entity's row with the greatest period.

    Done as a grouped ``max`` of a (period, row) struct so that partial
    aggregation keeps only one candidate per entity per map task.
    """
    others = [c for c in snapshots.columns if c not in (key, period)]
    best = snapshots.groupBy(key).agg(F.max(F.struct(period, *others)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in (period, *others)])


def history_latest(snapshots: DataFrame, key: str = "player_name", period: str = "current_season",
                   history: str = "season_stats") -> DataFrame:
    """Each entity's played periods once, from its latest snapshot."""
    best = snapshots.groupBy(key).agg(F.max_by(history, period).alias(history))
    return best.select(key, F.inline(history))


def endpoint_ratio(first: F.Column, last: F.Column) -> F.Column:
    """last / first as float; 0 when first is 0; NULL when the division has a NULL."""
    return F.when(first == 0, F.lit(0.0)).otherwise(last / first).cast("float")


def history_endpoints(snapshots: DataFrame, key: str = "player_name", period: str = "current_season",
                      history: str = "season_stats", field: str = "pts") -> DataFrame:
    first = first_item(F.col(history))[field]
    last = last_item(F.col(history))[field]
    return snapshots.select(
        key,
        period,
        first.alias(f"first_season_{field}"),
        last.alias(f"last_season_{field}"),
        endpoint_ratio(first, last).alias("diff"),
    )


def top_improvers(snapshots: DataFrame, at: int, k: int = 5, key: str = "player_name",
                  period: str = "current_season", history: str = "season_stats",
                  field: str = "pts") -> DataFrame:
    """The ``k`` rows of period ``at`` with the largest last/first ratio, NULL ratios first,
    ties by key. Planned as a per-partition top-k and a final merge."""
    ends = history_endpoints(snapshots.filter(F.col(period) == at), key, period, history, field)
    return (
        ends.orderBy(F.col("diff").desc_nulls_first(), F.col(key).asc())
        .limit(k)
        .select(key, f"first_season_{field}", f"last_season_{field}", "diff")
    )


def career_summary(latest: DataFrame, key: str = "player_name", history: str = "season_stats") -> DataFrame:
    """Career totals per entity from its full history array."""
    h = F.col(history)
    seasons = F.transform(h, lambda x: x["season"])
    gps = F.filter(F.transform(h, lambda x: x["gp"].cast("bigint")), lambda g: g.isNotNull())
    pts = F.filter(F.transform(h, lambda x: x["pts"].cast("double")), lambda p: p.isNotNull())
    total_gp = F.when(F.size(gps) > 0, F.aggregate(gps, F.lit(0).cast("bigint"), lambda a, g: a + g))
    mean_pts = F.when(
        F.size(pts) > 0, F.aggregate(pts, F.lit(0.0).cast("double"), lambda a, p: a + p) / F.size(pts)
    )
    return latest.select(
        key,
        F.array_min(seasons).alias("first_season"),
        F.array_max(seasons).alias("last_season"),
        F.size(h).cast("bigint").alias("seasons_played"),
        total_gp.alias("total_gp"),
        mean_pts.alias("career_pts"),
    )


def comebacks(latest: DataFrame, key: str = "player_name", history: str = "season_stats") -> DataFrame:
    """Entities whose played seasons have holes: number of gaps, the longest
    (in seasons missed) and the season of the first return."""
    seasons = F.array_sort(F.transform(F.col(history), lambda x: x["season"]))
    staged = latest.select(key, seasons.alias("_s"))
    pairs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size("_s"), F.lit(2))),
        lambda i: F.struct(
            F.element_at("_s", i - 1).alias("prev"),
            F.element_at("_s", i).alias("next"),
        ),
    )
    gaps = F.filter(
        F.when(F.size("_s") >= 2, pairs), lambda p: (p["next"] - p["prev"]) > 1
    )
    out = staged.select(key, gaps.alias("_g")).filter(F.size("_g") > 0)
    return out.select(
        key,
        F.size("_g").cast("int").alias("n_gaps"),
        F.array_max(F.transform("_g", lambda p: p["next"] - p["prev"] - 1)).cast("int").alias("longest_gap"),
        F.array_min(F.transform("_g", lambda p: p["next"])).cast("int").alias("first_comeback_season"),
    )


def class_transitions(latest: DataFrame, history: str = "season_stats", field: str = "pts") -> DataFrame:
    """Counts of (from_class, to_class) over consecutive history items."""
    items = F.array_sort(
        F.transform(F.col(history), lambda x: F.struct(x["season"].alias("s"), x[field].alias("m")))
    )
    staged = latest.select(items.alias("_i")).filter(F.size("_i") >= 2)
    pairs = staged.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(2), F.size("_i")),
                lambda i: F.struct(
                    F.element_at("_i", i - 1)["m"].alias("a"), F.element_at("_i", i)["m"].alias("b")
                ),
            )
        ).alias("p")
    )
    return pairs.groupBy(
        classify(F.col("p.a"), POINTS_BANDS).alias("from_class"),
        classify(F.col("p.b"), POINTS_BANDS).alias("to_class"),
    ).agg(F.count(F.lit(1)).alias("n_transitions"))


def ranked_top(df: DataFrame, group: str, measure: str, key: str, k: int) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``measure`` descending, ties by ``key``."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int"), key, measure)
    )
