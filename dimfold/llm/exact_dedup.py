"""Exact duplicates by a tree merge of digest runs.

Each input partition reduces its rows to a run of digests with the largest id
and a count. Runs then meet in rounds: in each one, the runs whose numbers
differ in one hexadecimal digit exchange rows so that each keeps a share of the
digests, and equal digests merge. After the last round a digest lies in one
run. The way back down hands the result to the rows of each run, so a text that
a third of all rows share is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import staged, texts

#: Equal texts agree in all of these; the last two verify the digest.
_SAME = ["digest", "bytes", "check"]


def _merge(runs: DataFrame, run) -> DataFrame:
    """Merge runs that get the same number: one row per text, with the id to keep."""
    return runs.groupBy(run.alias("run"), *_SAME).agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))


def _next_run(level: int):
    """The run number with its hexadecimal digit ``level`` taken from the digest."""
    digit = F.conv(F.substring(F.hex("digest"), level + 1, 1), 16, 10).cast("int")
    return F.col("run").bitwiseAND(~(15 << 4 * level)).bitwiseOR(F.shiftleft(digit, 4 * level))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the row that stays of all with an identical text.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. NULL texts equal empty ones. A NULL id never
    wins over another; rows that repeat an id are judged alike. No rows give no
    rows.
    """
    rows = staged(
        texts(docs, id_col, text_col).select(
            "doc_id",
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("bytes"),
            F.xxhash64("text").alias("check"),
        ),
        "digest-runs",
    )
    last = rows.agg(F.max("run")).first()[0] or 0
    levels = [_merge(rows.select("run", *_SAME, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("size")), F.col("run"))]
    rounds = max(1, -(-int(last).bit_length() // 4))
    for level in range(rounds):
        levels.append(staged(_merge(levels[-1], _next_run(level)), "merged-runs"))
    found = levels.pop()
    for level in reversed(range(1, rounds)):
        found = _hand_down(levels[level], found, _next_run(level)).select("run", *_SAME, "keep_id", "size")
    return _hand_down(rows, found, _next_run(0)).select(
        "doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _hand_down(rows: DataFrame, found: DataFrame, run) -> DataFrame:
    """Give the rows of a level what the next level found for their text."""
    above = found.withColumnRenamed("run", "above")
    return rows.drop("keep_id", "size").withColumn("above", run).join(above, ["above", *_SAME])
