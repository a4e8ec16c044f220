"""How a population changes from season to season, from each member's own history.

A member is a row with ``played``, the sorted distinct seasons it took part in.
Everything is counted from the changes in those lists, so no table of members
by seasons is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def played_seasons(history: Column) -> Column:
    """Distinct non-NULL seasons of a history array, in order."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(history, lambda x: x["season"]), lambda s: s.isNotNull())))


def retention(members: DataFrame, last: int) -> DataFrame:
    """Share of each debut season's members who take part 0, 1, 2 ... seasons later, through ``last``.

    Empty cells count as 0. Members who never took part are left out.
    """
    played = members.filter(F.size("played") > 0).select(F.get("played", F.lit(0)).alias("debut_season"), "played")
    sizes = played.groupBy("debut_season").agg(F.count(F.lit(1)).alias("n_players"))
    cells = sizes.withColumn("seasons_after", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("debut_season"))))
    seen = played.select("debut_season", F.explode("played").alias("season"))
    seen = seen.groupBy("debut_season", (F.col("season") - F.col("debut_season")).alias("seasons_after"))
    seen = seen.agg(F.count(F.lit(1)).alias("n_playing"))
    playing = F.coalesce("n_playing", F.lit(0))
    return cells.join(seen, ["debut_season", "seasons_after"], "left").select(
        "debut_season", "seasons_after", "n_players", playing.alias("n_playing"),
        (playing / F.col("n_players")).alias("retention"),
    )


_MOVES = ("n_new", "n_stayed", "n_returned", "n_dropped", "idle_change")


def movements(members: DataFrame, last: int) -> DataFrame:
    """Members who are new, stayed, returned, dropped out or stay idle, per season through ``last``.

    Each stretch between two seasons of a member gives the seasons at which a
    count changes; the idle ones follow from a running sum over the seasons.
    """

    def event(season: Column, kind: str, by: int = 1) -> Column:
        return F.struct(season.cast("int").alias("season"), *[F.lit(by if k == kind else 0).alias(k) for k in _MOVES])

    def after(season: Column, place: Column) -> Column:
        following = F.get("played", place + 1)
        away = F.array(event(season + 1, "n_dropped"), event(season + 2, "idle_change"))
        back = F.array(event(following, "n_returned"), event(following, "idle_change", -1))
        return F.when(following.isNull(), away).when(following == season + 1, F.array(event(following, "n_stayed"))).otherwise(
            F.concat(away, back)
        )

    played = members.filter(F.size("played") > 0)
    first = F.array(event(F.get("played", F.lit(0)), "n_new"))
    events = played.select(F.inline(F.concat(first, F.flatten(F.transform("played", after)))))
    totals = events.filter(F.col("season") <= last).groupBy("season").agg(*[F.sum(k).alias(k) for k in _MOVES])
    spine = totals.agg(F.min("season").alias("first")).filter("first IS NOT NULL")
    spine = spine.select(F.explode(F.sequence("first", F.lit(last))).alias("season"))
    so_far = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spine.join(totals, "season", "left").fillna(0, list(_MOVES)).select(
        "season", *_MOVES[:4], F.sum("idle_change").over(so_far).alias("n_idle")
    )
