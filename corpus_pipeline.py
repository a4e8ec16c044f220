"""From raw documents to packed training sequences.

Five stages run in turn. Each writes its result to the session's shared folder
and the next one reads it, so a lost executor never costs more than one stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import line_dedup, mixing, near_dedup, packing, toxicity
from dimfold.llm.frames import staged
from dimfold.llm.queries import SOURCE_WEIGHTS, TOXIC, tokenizer_file, toxicity_lexicon
from dimfold.sources import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity lexicon rejects."""
    return docs.filter(toxicity.score(F.col("text"), toxicity_lexicon(spark, root)) < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or nearly. Documents stay."""
    return _with_text(line_dedup.deduplicate_lines(docs), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all that have no id or no words."""
    groups = near_dedup.near_duplicates(docs, percent=80)
    return docs.join(groups.filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat, drop or cut documents so that sources meet their target weights."""
    # ids can be NULL or repeat; written once, a row's number stays the same in both reads
    rows = docs.withColumn("size", mixing.word_count(F.col("text"))).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "numbered-documents")
    turn = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id")
    served = mixing.fair_mix(rows.select(turn, "row", "source", "size"), SOURCE_WEIGHTS, keys=("row",))
    served = served.select("row", "taken", (F.col("taken") < F.col("size")).alias("cut"))
    mixed = rows.join(served, "row")
    return _with_text(mixed, F.when(F.col("cut"), mixing.first_words(F.col("text"), F.col("taken"))).otherwise(F.col("text"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and place it in sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
