"""Streaming jobs over the project tables, each run until caught up with its
feed; the feed here is the table's file, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.plans import inputs
from dimfold.schemas import ACTOR_FILMS, PLAYER_SEASONS
from dimfold.sources import VersionedTable, new_location, table_path
from dimfold.streaming.lateness import late_aware_counts
from dimfold.streaming.latest import latest_per_key_stream, profile_stream
from dimfold.streaming.dimension import stream_dimension
from dimfold.streaming.snapshots import stream_snapshot_table

LATENESS_BOUND = 2


def stream_season_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per season among rows that were not too late."""
    out = late_aware_counts(
        spark, table_path(root, "player_seasons"), PLAYER_SEASONS, "season", "loaded_at", LATENESS_BOUND,
        "player_name", "n_players", None,
    )
    return out.select("season", "n_players", "n_late")


def stream_actor_year_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits and distinct films per film year among rows that were not too late."""
    out = late_aware_counts(
        spark, table_path(root, "actor_films"), ACTOR_FILMS, "year", "loaded_at", LATENESS_BOUND,
        "filmid", "n_films", "n_credits",
    )
    return out.select("year", "n_credits", "n_films", "n_late")


def stream_credit_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every (actorid, filmid) credit, merged batch by batch."""
    out = latest_per_key_stream(
        spark, table_path(root, "actor_films"), ACTOR_FILMS, ["actorid", "filmid"],
        ["loaded_at", "votes", "rating", "year", "actor", "film"], keep=F.col("actorid").isNotNull(),
    )
    return out.select(*[f.name for f in ACTOR_FILMS.fields])


def stream_player_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_stream(
        spark, table_path(root, "player_seasons"), PLAYER_SEASONS, "player_name", "season", "loaded_at",
        ["height", "college", "country"],
    )


def stream_player_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Seasons after the stored ones, each written when the feed closes it."""
    work = new_location(spark, "players_stream")
    return stream_snapshot_table(
        spark, table_path(root, "player_seasons"), inputs.stored_players(spark, root), f"{work}/table", work
    )


def stream_actor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The stored actor dimension carried forward year by year as the credit feed closes years."""
    work = new_location(spark, "actors_scd_stream")
    dim = VersionedTable(spark, f"{work}/dimension")
    dim.adopt(table_path(root, "actors_scd"))
    return stream_dimension(spark, table_path(root, "actor_films"), dim, work)
