"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a shuffled order. A document's virtual
finish time is the number of words its source has served once it is done,
divided by the source's target, so all sources advance towards their targets
at the same pace. Sorting by that time gives the mix, and the word budget ends
it for all sources at one moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of each source's shuffled order that are summed before its running total.
_SLICES = 4096


def source_targets(sizes: DataFrame, weights: list[float], budget: float, rounds: int) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    ``budget`` times the total size. A target stops at ``rounds`` times its
    source's size and the rest is shared again. With the sources sorted by the
    pace at which they stop, the common pace follows from running sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    queue = sizes.select("source", "source_size", weight.alias("weight")).withColumn("most", F.col("source_size") * rounds)
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0))
    pace = left / F.sum("weight").over(after)
    # Stopping a source that would go beyond its limit raises the pace of the rest, any other stop lowers it.
    common = F.max("pace").over(everything)
    return queue.withColumn("pace", pace).select(
        "source", "source_size", F.least(F.col("most").cast("double"), common * F.col("weight")).alias("target")
    )


def fair_mix(docs: DataFrame, weights: list[float], budget: float = 1.5, rounds: int = 2, seed: int = 7, keys: tuple[str, ...] = ()) -> DataFrame:
    """Serve documents (``doc_id``, ``source``, ``size``) until the budget is spent.

    Returns one row per document and round that is served, sorted by
    ``finish``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``round`` (from 0) and ``taken`` words. Documents being served at the end
    are cut, so each source meets its target to the word. The order depends on
    ids and ``seed`` alone. NULL sources form one source, empty documents take
    nothing and are never served, and no rows give no rows. Columns named in
    ``keys`` tell rows of one id apart and are returned as well.
    """
    ids = ["doc_id", *keys]
    cut = F.xxhash64(F.lit(seed), "doc_id")
    queue = docs.select(*ids, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), cut.alias("turn"))
    queue = queue.withColumn("slice", F.pmod(F.shiftrightunsigned("turn", 52), F.lit(_SLICES)).cast("int"))
    slices = queue.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, budget, rounds)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("before"))
    starts = starts.join(targets, same(starts, targets)).select(starts["source"], "slice", "before", "source_size", "target")
    in_slice = Window.partitionBy("source", "slice").orderBy("turn", *ids).rowsBetween(Window.unboundedPreceding, -1)
    queue = queue.withColumn("within", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    served = (
        queue.join(starts, same(queue, starts) & (queue["slice"] == starts["slice"]))
        .select(*ids, queue["source"], "size", "source_size", "target", (F.col("before") + F.col("within")).alias("start"))
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
        .withColumn("start", F.col("start") + F.col("round") * F.col("source_size"))
        .withColumn("taken", F.greatest(F.lit(0), F.least("size", F.floor("target") - F.col("start"))).cast("long"))
        .filter("taken > 0")
        .withColumn("finish", (F.col("start") + F.col("size")) / F.col("target"))
    )
    return (
        served.repartitionByRange("finish", *ids)
        .sortWithinPartitions("finish", *ids)
        .select(*ids, "source", "size", "source_size", "target", "round", "taken", "finish")
    )


def word_count(text: Column) -> Column:
    """Words of a text; zero for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``, white space as it is."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), count.cast("int")), "")
