"""The actor type-2 dimension kept current from a feed of film credits.

Year ``y`` closes when the first credit of a later year arrives. A credit of
``y`` that arrives after that counts from the latest year open by then: closed
years stay as they were applied, later totals include it, and for activity it
keeps its film year. Each batch adds the per-actor, per-year aggregates of its
credits to the job state; when years
close, their snapshot states are derived from those aggregates (running
exact rating totals, class and activity) and applied to the dimension with
the multi-year catch-up, as a new version of the dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import films as fm
from dimfold.operators import scd
from dimfold.operators.cumulative import scalar
from dimfold.operators.integrity import assert_unique_key
from dimfold.schemas import ACTOR_FILMS
from dimfold.sources import VersionedTable
from dimfold.spec import ACTOR_DIMENSION
from dimfold.streaming.lateness import _first_arrivals_schema
from dimfold.streaming.runner import BatchState, read_feed, run_until_caught_up

YEARLY = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("actor", T.StringType()),
    T.StructField("n_credits", T.LongType()),
    T.StructField("rating_sum", T.DecimalType(30, 10)),
    T.StructField("rating_count", T.LongType()),
    T.StructField("active_year", T.IntegerType()),
])


def counted_from(credits: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``counted_in``: the film year, or the latest year open when the credit arrived if that is later.

    ``firsts`` has the first arrivals of each year, a few rows per year.
    """
    opened = firsts.groupBy("period").agg(F.min("first_at").alias("first_at"))
    opened = opened.agg(F.collect_list(F.struct("period", "first_at")).alias("opened")).scalar()
    by_then = F.filter(F.col("_opened"), lambda o: o["first_at"] <= F.col("loaded_at"))
    latest = F.array_max(F.transform(by_then, lambda o: o["period"]))
    return credits.withColumn("_opened", opened).withColumn("counted_in", F.greatest("year", latest)).drop("_opened")


def stream_dimension(spark: SparkSession, feed_path: str, dimension: VersionedTable, work: str,
                     lo: int = fm.FIRST_YEAR, hi: int = fm.LAST_YEAR,
                     files_per_batch: int | None = None) -> DataFrame:
    """Run the credit feed into ``dimension``; return the live version afterwards."""
    state = BatchState(spark, f"{work}/state")
    firsts_schema = _first_arrivals_schema(T.IntegerType())

    def apply_closed(upto: int) -> None:
        current = dimension.read()
        latest = scd.latest_stamp(current, ACTOR_DIMENSION)
        first = lo if latest is None else latest + 1
        upto = min(upto, hi)
        if first > upto:
            return
        yearly = fm.merge_yearly(state.read("yearly", YEARLY)).filter(F.col("year") <= upto)
        states = fm.snapshots_from_yearly(yearly, upto, since=first).select(
            "actor", "actorid", "quality_class", "is_active", "current_year"
        )
        updated = scd.scd2_catch_up(current, states, ACTOR_DIMENSION, first, upto)
        dimension.publish(updated, lambda d: assert_unique_key(d, ["actorid", "start_year"], "actors_scd"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.filter(F.col("year") <= hi).groupBy(F.col("year").alias("period")).agg(F.min("loaded_at").alias("first_at"))
        state.write("first_arrivals", mine, batch_id)
        firsts = state.read("first_arrivals", firsts_schema).select("period", "first_at")
        counted = counted_from(batch, firsts)
        yearly = fm.yearly_credits(counted, lo, hi, counted_in="counted_in")
        state.write("yearly", yearly.select(*YEARLY.fieldNames()), batch_id)
        latest_seen = scalar(firsts, F.max("period"))
        if latest_seen is not None:
            apply_closed(int(latest_seen) - 1)

    run_until_caught_up(read_feed(spark, feed_path, ACTOR_FILMS, files_per_batch), handle, f"{work}/checkpoint")
    last = scalar(state.read("first_arrivals", firsts_schema), F.max("period"))
    if last is not None:
        apply_closed(int(last))
    return dimension.read()
