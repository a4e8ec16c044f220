"""Mergeable summaries per period: distinct counts, quantiles, heavy hitters.

Each is a grouped aggregate with map-side partial aggregation, so the shuffle
carries one small sketch per group per map task rather than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative error; small sets are
# held as exact coupon lists, so low counts come out exact.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_per(df: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per ``group``."""
    return df.groupBy(group).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double"), F.lit(0.0)
        ).alias(name)
    )


def approx_quantiles(df: DataFrame, group: str, column: str, probabilities=(0.5, 0.9),
                     names=("p50", "p90")) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles
    that are values of the group."""
    values = df.filter(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)
    agg = values.groupBy(group).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    dtype = df.schema[column].dataType
    return agg.select(
        group,
        "n_values",
        *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)],
    )


def heavy_hitters(df: DataFrame, column: str, share: float, name: str = "est_credits") -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-NULL rows.

    Counts come from a grouped count with map-side combining, which is exact
    and needs one partial count per value per map task; the total is one
    global count, evaluated first as a single number.
    """
    rows = df.filter(F.col(column).isNotNull())
    total = rows.count()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(share * total)).select(
        column, F.col("_n").cast("double").alias(name)
    )
