"""Per-snapshot features of a player's history, for the season models.

All features are read from one snapshot row (its history array, recency and
class), so a snapshot can be scored on its own; labels come from the same
player's next snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import first_item, last_item
from dimfold.schemas import CLASS_LABELS

FEATURES = (
    "last_pts",
    "prev_pts",
    "mean_pts",
    "max_pts",
    "last_gp",
    "seasons_played",
    "career_span",
    "years_since_last_season",
    "class_rank",
)


def _mean(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.size(values))


def history_features(snapshots: DataFrame) -> DataFrame:
    """Snapshot key, tracked state and numeric features (NULLs as 0). Rows of features pass as they are."""
    if {f"f_{k}" for k in FEATURES} <= set(snapshots.columns):
        return snapshots
    h = F.col("season_stats")
    pts = F.filter(F.transform(h, lambda x: x["pts"].cast("double")), lambda p: p.isNotNull())
    prev = F.try_element_at(h, F.lit(-2))
    rank = F.array_position(F.array(*[F.lit(c) for c in CLASS_LABELS]), F.col("scoring_class"))
    feats = {
        "last_pts": last_item(h)["pts"].cast("double"),
        "prev_pts": prev["pts"].cast("double"),
        "mean_pts": _mean(pts),
        "max_pts": F.array_max(pts),
        "last_gp": last_item(h)["gp"].cast("double"),
        "seasons_played": F.size(h).cast("double"),
        "career_span": (F.col("current_season") - first_item(h)["season"]).cast("double"),
        "years_since_last_season": F.col("years_since_last_season").cast("double"),
        "class_rank": rank.cast("double"),
    }
    return snapshots.select(
        "player_name",
        "current_season",
        "scoring_class",
        "years_since_last_season",
        *[F.coalesce(v, F.lit(0.0)).alias(f"f_{k}") for k, v in feats.items()],
    )


def with_next(snapshots: DataFrame) -> DataFrame:
    """Add the player's next snapshot class and recency (NULL for the last)."""
    w = Window.partitionBy("player_name").orderBy("current_season")
    nxt = F.lead("current_season").over(w)
    return snapshots.select(
        "*",
        F.when(nxt == F.col("current_season") + 1, F.lead("scoring_class").over(w)).alias("next_class"),
        F.when(nxt == F.col("current_season") + 1, F.lead("years_since_last_season").over(w)).alias("next_since"),
    )
