"""The players cumulative table maintained from a feed of season rows.

Season ``t`` closes when the first row of any later season arrives; a fact of
``t`` counts only if it arrived before that moment, later ones are set aside
and counted. Each closed season is written as one partition by the same
one-season step as the batch load, from the previous partition and that
season's counted facts. Seasons still open when the feed is caught up are
closed at the end. The table's committed partitions are the resume point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.cumulative import PLAYER_COLUMNS, cumulate_step, scalar
from dimfold.operators.facts import latest_per_key
from dimfold.operators.integrity import write_checked
from dimfold.schemas import PLAYER_SEASONS, PLAYERS
from dimfold.sources import list_partition_values, read_partition, seed_partitions, write_partitions
from dimfold.streaming.lateness import _first_arrivals_schema, flag_late
from dimfold.streaming.runner import BatchState, read_feed, run_until_caught_up

KEY = ("player_name", "current_season")


def stream_snapshot_table(spark: SparkSession, feed_path: str, stored: DataFrame, table: str, work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the feed into the players table at ``table``; return the seasons it added."""
    state = BatchState(spark, f"{work}/state")
    firsts_schema = _first_arrivals_schema(T.IntegerType())
    ignored_schema = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("n_ignored", T.LongType())])
    stored_last = None if stored is None else scalar(stored, F.max("current_season"))
    stored_last = None if stored_last is None else int(stored_last)
    if stored is not None:
        seed_partitions(stored.select(*PLAYER_COLUMNS), table, "current_season")

    def counted_facts() -> DataFrame:
        return state.read("counted", PLAYER_SEASONS).select(*[f.name for f in PLAYER_SEASONS.fields])

    def close_through(upto: int) -> None:
        done = list_partition_values(spark, table, "current_season")
        if done:
            t = done[-1] + 1
        else:
            first = scalar(state.read("first_arrivals", firsts_schema), F.min("period"))
            if first is None:
                return
            t = int(first)
        facts = counted_facts()
        while t <= upto:
            if done:
                previous = read_partition(spark, table, "current_season", done[-1])
            else:
                previous = spark.createDataFrame([], PLAYERS)
            incoming = latest_per_key(facts.filter(F.col("season") == t), ("player_name", "season"))
            step = cumulate_step(previous, incoming, t).select(*PLAYER_COLUMNS)
            write_checked(step, KEY, lambda d: write_partitions(d, table, "current_season"), f"players season {t}")
            done = [*done, t]
            t += 1

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.groupBy(F.col("season").alias("period")).agg(F.min("loaded_at").alias("first_at"))
        state.write("first_arrivals", mine, batch_id)
        firsts = state.read("first_arrivals", firsts_schema).select("period", "first_at")
        flagged = flag_late(batch, firsts, "season", "loaded_at", 1, inclusive=True)
        too_old = F.lit(False) if stored_last is None else F.col("season") <= stored_last
        state.write("counted", flagged.filter(~F.col("is_late") & ~too_old).drop("is_late"), batch_id)
        state.write(
            "ignored",
            flagged.filter(F.col("is_late") | too_old).groupBy("season").agg(F.count(F.lit(1)).alias("n_ignored")),
            batch_id,
        )
        latest_seen = scalar(firsts, F.max("period"))
        if latest_seen is not None:
            close_through(int(latest_seen) - 1)

    run_until_caught_up(read_feed(spark, feed_path, PLAYER_SEASONS, files_per_batch), handle, f"{work}/checkpoint")
    last = scalar(state.read("first_arrivals", firsts_schema), F.max("period"))
    if last is not None:
        close_through(int(last))
    out = spark.read.schema(PLAYERS).parquet(table).select(*PLAYER_COLUMNS)
    return out if stored_last is None else out.filter(F.col("current_season") > stored_last)


def ignored_counts(spark: SparkSession, work: str) -> DataFrame:
    """Rows set aside per season (late, or for a season already stored)."""
    schema = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("n_ignored", T.LongType())])
    return BatchState(spark, f"{work}/state").read("ignored", schema).groupBy("season").agg(
        F.sum("n_ignored").alias("n_ignored")
    )
