"""Keeping a "latest version per key" table current from a feed.

Each batch is reduced to one candidate per key and merged into the stored
table, of which only the buckets that hold these keys are rewritten. The merge
keeps the greater of the stored and arriving rows under a fixed ordering, so
replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.dealing import parts_for
from dimfold.sources import new_location
from dimfold.sources.buckets import BucketedTable
from dimfold.streaming.runner import read_feed, run_until_caught_up

#: A table that starts with very many rows gets a bucket for every so many tasks.
PARTS_PER_BUCKET = 5


def keep_greatest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), then by the
    remaining columns, so the choice is deterministic; identical rows collapse."""
    rest = [c for c in df.columns if c not in (*key, *order)]
    best = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(*df.columns)


def _merge_batch(table: BucketedTable, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a batch of one row per key into ``table``; ``merge`` reduces stored and new rows to one per key."""
    if table.read() is None:
        table.create(rows)
    else:
        table.rewrite(rows, lambda stored: merge(stored.unionByName(rows)))


def latest_per_key_stream(spark: SparkSession, feed_path: str, schema: T.StructType, key: Sequence[str],
                          order: Sequence[str], keep: Column | None = None, work: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Upsert every batch into a table of the latest row per ``key``."""
    work = work or new_location(spark, "latest_per_key")
    table = BucketedTable(spark, f"{work}/table", schema, key, by=key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = parts_for(batch)
        table.buckets = max(table.buckets, parts // PARTS_PER_BUCKET)  # counts for a new table only
        rows = (batch if keep is None else batch.filter(keep)).repartition(parts, *key)
        _merge_batch(table, keep_greatest(rows, key, order), lambda both: keep_greatest(both, key, order))

    run_until_caught_up(read_feed(spark, feed_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    out = table.read()
    return out if out is not None else spark.createDataFrame([], schema)


def profile_stream(spark: SparkSession, feed_path: str, schema: T.StructType, key: str, period: str,
                   arrival: str, attributes: Sequence[str], work: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Per key: greatest period, number of distinct periods, and each attribute
    from the latest arrival where it is not NULL (ties: greater period, then
    greater value)."""
    work = work or new_location(spark, "profile")

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            F.max(period).alias("last_season"),
            F.collect_set(period).alias("_periods"),
            *[
                F.max(F.when(F.col(a).isNotNull(), F.struct(arrival, period, a))).alias(f"_{a}")
                for a in attributes
            ],
        )

    def merge(both: DataFrame) -> DataFrame:
        return both.groupBy(key).agg(
            F.max("last_season").alias("last_season"),
            F.array_distinct(F.flatten(F.collect_list("_periods"))).alias("_periods"),
            *[F.max(f"_{a}").alias(f"_{a}") for a in attributes],
        )

    empty = summarize(spark.createDataFrame([], schema))
    table = BucketedTable(spark, f"{work}/table", empty.schema, [key], by=[key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(table, summarize(batch), merge)

    run_until_caught_up(read_feed(spark, feed_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    state = table.read()
    if state is None:
        state = empty
    return state.select(
        key,
        F.col("last_season").cast("int").alias("last_season"),
        F.size("_periods").cast("long").alias("n_seasons"),
        *[F.col(f"_{a}.{a}").alias(a) for a in attributes],
    )
