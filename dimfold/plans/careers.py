"""Jobs that follow players over seasons: their names, their figures as reported, and who stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.functions.names import name_form
from dimfold.operators import population
from dimfold.operators.facts import revisions
from dimfold.plans import inputs


def player_season_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of a player's season with the time it was the current one."""
    return revisions(inputs.player_facts(spark, root), ["player_name", "season"], ["pts", "gp", "reb", "ast"]).select(
        "player_name", "season", "gp", "pts", "reb", "ast", "known_from", "known_to"
    )


def canonical_names(names: DataFrame) -> DataFrame:
    """Map each spelling in ``names`` (``player_name``, one row per use) to its player's most used one.

    Of equally frequent spellings the smallest by code point is taken.
    """
    spelled = names.groupBy("player_name").agg(F.count(F.lit(1)).alias("n_rows"))
    spelled = spelled.withColumn("form", name_form("player_name")).checkpoint()
    best = spelled.groupBy("form").agg(F.min(F.struct(-F.col("n_rows"), "player_name")).alias("best"))
    return spelled.join(best, "form").select("player_name", F.col("best.player_name").alias("canonical_name"), "n_rows")


def player_name_map(spark: SparkSession, root: str) -> DataFrame:
    """One spelling for every player, over the facts and the stored snapshots."""
    tables = inputs.player_facts(spark, root), inputs.stored_players(spark, root)
    return canonical_names(tables[0].select("player_name").union(tables[1].select("player_name")))


def _members(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Each player's played seasons at the last season, and that season."""
    replay = inputs.player_replay(spark, root)
    last = max((p for p in (replay.start_period, replay.last_period) if p is not None), default=0)
    return replay.last_season.select(population.played_seasons(F.col("season_stats")).alias("played")), last


def player_retention_by_debut(spark: SparkSession, root: str) -> DataFrame:
    """Share of each season's newcomers who still play one, two and more seasons later."""
    return population.retention(*_members(spark, root))


def player_season_movements(spark: SparkSession, root: str) -> DataFrame:
    """Players who are new, stayed, returned, dropped out or stay idle, per season."""
    return population.movements(*_members(spark, root))
