"""Per-period counts from a feed, with rows that arrive too late set aside.

A row is late when a row with a strictly earlier arrival has a period at
least ``bound`` greater. Each batch keeps its per-period first arrivals; a
row's threshold is the first arrival among periods ``>= period + bound`` over
everything seen so far, which in an arrival-ordered feed is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators.facts import period_close_times
from dimfold.sources import new_location
from dimfold.streaming.runner import BatchState, read_feed, run_until_caught_up


def _first_arrivals_schema(period_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("period", period_type), T.StructField("first_at", T.TimestampType())])


def flag_late(batch: DataFrame, firsts: DataFrame, period: str, arrival: str, bound: int,
              inclusive: bool = False) -> DataFrame:
    """Add ``is_late`` to a batch given first arrivals per period (state and batch).

    A row is late when it arrived after (``inclusive``: at or after) the first
    arrival of any period ``>= own period + bound``.
    """
    opens = period_close_times(firsts, "period", "first_at", bound)
    thresholds = opens.select(F.col("period").alias(period), F.col("opened_at").alias("_threshold"))
    return (
        batch.join(thresholds, period, "left")
        .withColumn("is_late", F.coalesce(
            (F.col(arrival) >= F.col("_threshold")) if inclusive else (F.col(arrival) > F.col("_threshold")),
            F.lit(False),
        ))
        .drop("_threshold")
    )


def late_aware_counts(spark: SparkSession, feed_path: str, schema: T.StructType, period: str, arrival: str,
                      bound: int, distinct_col: str, distinct_name: str, count_rows: str | None,
                      work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the feed and return, per period present: optional row count of
    on-time rows, distinct ``distinct_col`` among on-time rows, and late rows."""
    work = work or new_location(spark, "late_aware_counts")
    state = BatchState(spark, f"{work}/state")
    ptype = schema[period].dataType
    firsts_schema = _first_arrivals_schema(ptype)
    pairs_schema = T.StructType([T.StructField(period, ptype), T.StructField(distinct_col, schema[distinct_col].dataType)])
    counts_schema = T.StructType([
        T.StructField(period, ptype), T.StructField("n_rows", T.LongType()), T.StructField("n_late", T.LongType())
    ])

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.groupBy(F.col(period).alias("period")).agg(F.min(arrival).alias("first_at"))
        state.write("first_arrivals", mine, batch_id)
        firsts = state.read("first_arrivals", firsts_schema).select("period", "first_at")
        flagged = flag_late(batch, firsts, period, arrival, bound)
        on_time = flagged.filter(~F.col("is_late"))
        state.write("pairs", on_time.select(period, distinct_col).filter(F.col(distinct_col).isNotNull()).distinct(),
                    batch_id)
        state.write(
            "counts",
            flagged.groupBy(period).agg(
                F.count(F.when(~F.col("is_late"), F.lit(1))).alias("n_rows"),
                F.count(F.when(F.col("is_late"), F.lit(1))).alias("n_late"),
            ),
            batch_id,
        )

    run_until_caught_up(read_feed(spark, feed_path, schema, files_per_batch), handle, f"{work}/checkpoint")
    periods = state.read("first_arrivals", firsts_schema).select(F.col("period").alias(period)).distinct()
    counts = state.read("counts", counts_schema).groupBy(period).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late")
    )
    distinct = state.read("pairs", pairs_schema).groupBy(period).agg(
        F.countDistinct(distinct_col).alias(distinct_name)
    )
    out = periods.join(counts, period, "left").join(distinct, period, "left")
    cols = [F.col(period)]
    if count_rows:
        cols.append(F.coalesce("n_rows", F.lit(0)).cast("long").alias(count_rows))
    cols += [
        F.coalesce(distinct_name, F.lit(0)).cast("long").alias(distinct_name),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
    ]
    return out.select(*cols)
