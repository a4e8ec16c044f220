"""The four project tables and the derived inputs most jobs start from.

Every function takes the folder holding the tables; nothing here writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators.cumulative import PLAYER_COLUMNS, cumulate_replay, scalar
from dimfold.operators.dealing import parts_for
from dimfold.operators.facts import latest_per_key
from dimfold.operators.films import actor_snapshots
from dimfold.sources import read_table

PLAYER_KEY = ("player_name", "season")


def player_facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_seasons")


def stored_players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players")


def actor_credits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actor_films")


def stored_actor_dimension(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actors_scd")


def clean_player_facts(facts: DataFrame) -> DataFrame:
    """One fact per (player_name, season): latest arrival, then greatest pts."""
    return latest_per_key(facts, PLAYER_KEY, "loaded_at", "pts")


@dataclass
class PlayerReplay:
    """Stored snapshots, the replayed seasons after them and their bounds."""

    stored: DataFrame
    replay: DataFrame
    start_period: int | None
    last_period: int | None

    @property
    def snapshots(self) -> DataFrame:
        """Stored rows followed by replayed rows: every snapshot of every season."""
        return self.stored.select(*PLAYER_COLUMNS).unionByName(self.replay.select(*PLAYER_COLUMNS))

    @property
    def latest(self) -> int | None:
        """The greatest snapshot season."""
        return max((p for p in (self.start_period, self.last_period) if p is not None), default=None)

    @property
    def last_season(self) -> DataFrame:
        """Rows of the greatest snapshot season (replayed if any, else stored)."""
        if self.last_period is not None and (self.start_period is None or self.last_period > self.start_period):
            return self.replay.filter(F.col("current_season") == self.last_period)
        return self.stored.filter(F.col("current_season") == self.start_period)


def player_replay(spark: SparkSession, root: str, through: int | None = None, parts: int | None = None) -> PlayerReplay:
    """Replay every season after the latest stored one through the last fact
    season, or ``through`` if that is earlier; later facts are not read. With
    ``parts`` facts and players are dealt to that many tasks."""
    stored = stored_players(spark, root)
    facts = player_facts(spark, root)
    if through is not None:
        facts = facts.filter(F.col("season") <= through)
    start_period = scalar(stored, F.max("current_season"))
    last_period = scalar(facts, F.max("season"))
    start_period = None if start_period is None else int(start_period)
    last_period = None if last_period is None else int(last_period)
    start = (
        stored.filter(F.col("current_season") == start_period) if start_period is not None else stored.limit(0)
    )
    later = facts if start_period is None else facts.filter(F.col("season") > start_period)
    if last_period is None:
        replay = stored.limit(0).select(*PLAYER_COLUMNS)
    else:
        # Deduplication combines map-side per (player, season) before its
        # shuffle, so heavily re-sent keys cost one candidate per map task.
        # Dealt facts meet in their task instead, which holds one row a key.
        if parts:
            later = later.repartition(parts, *PLAYER_KEY)
        replay = cumulate_replay(start, clean_player_facts(later), start_period, last_period, parts=parts)
    return PlayerReplay(stored, replay, start_period, last_period)


def actor_table(spark: SparkSession, root: str, with_films: bool = True) -> DataFrame:
    """The actors cumulative table, 1970 to 2022, from the credits."""
    credits = actor_credits(spark, root)
    return actor_snapshots(credits, with_films=with_films, parts=None if with_films else parts_for(credits))
