"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until only stars are left. Paths shorten
    by half or more in a round, and the driver sees two numbers of each.
    """
    links = staged(_pairs(links), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        links = _pairs(_hang(both, F.col("b") > F.col("a")))
        small = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = staged(_pairs(_hang(small, F.lit(True))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _pairs(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()


def _hang(links: DataFrame, which) -> DataFrame:
    """Link the neighbours chosen by ``which`` to the smallest of each node and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = links.join(least, "a").filter(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select("a", F.col("least").alias("b")))
