"""Each row beside the next one in id order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_rows(docs: DataFrame, parts: int) -> tuple[DataFrame, Window]:
    """Rows (``doc_id`` and others) dealt to ranges of ids, and the window that puts the following row behind each.

    The first row of each range is repeated at the end of the range before it,
    and the very first one after the last, marked ``extra``. NULL ids come
    first and are followed by the smallest id.
    """
    cuts = [i / parts for i in range(parts)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, 10 * parts).alias("cuts"), F.min("doc_id").alias("least")).first()
    cuts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if not cuts:
        return docs.select(F.lit(0).alias("part"), F.lit(False).alias("extra"), "*"), Window.partitionBy("part").orderBy("extra", "doc_id")
    own = F.coalesce(F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("doc_id"))), F.lit(0))
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(own)
    before = F.when(F.col("doc_id") == cuts[0], F.array(F.lit(0), F.lit(len(cuts)))).when(F.col("doc_id").isin(cuts), F.array(own - 1))
    dealt = docs.withColumn("part", own).withColumn(
        "place", F.explode(F.concat(F.array(F.struct("part", F.lit(False).alias("extra"))), F.coalesce(F.transform(before, lambda p: F.struct(p.alias("part"), F.lit(True).alias("extra"))), F.array())))
    )
    return dealt.drop("part").select("place.*", *docs.columns), Window.partitionBy("part").orderBy("extra", "doc_id")
