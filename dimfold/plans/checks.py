"""Checks across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators.integrity import domain_violations, table_summary
from dimfold.plans import inputs


def class_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Class values outside the four labels in the players table and the actor dimension."""
    players = domain_violations(inputs.stored_players(spark, root), "scoring_class").select(
        F.lit("players").alias("table_name"), F.lit("scoring_class").alias("column_name"), "value", "n_rows"
    )
    actors = domain_violations(inputs.stored_actor_dimension(spark, root), "quality_class").select(
        F.lit("actors_scd").alias("table_name"), F.lit("quality_class").alias("column_name"), "value", "n_rows"
    )
    return players.unionByName(actors)


def table_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Row count and period range of each of the four tables."""
    parts = [
        table_summary(inputs.player_facts(spark, root), "player_seasons", "season"),
        table_summary(inputs.stored_players(spark, root), "players", "current_season"),
        table_summary(inputs.actor_credits(spark, root), "actor_films", "year"),
        table_summary(inputs.stored_actor_dimension(spark, root), "actors_scd", "current_year"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
