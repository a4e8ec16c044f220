"""The corpus operators applied to the ``documents`` table with production settings.

Every function takes the session and the folder of the tables and returns one
row per document (or per piece), with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import exact_dedup, fingerprints, language, line_dedup, mixing, near_dedup, packing, pitman_yor, resampling, secrets, token_files, toxicity, whitening
from dimfold.llm.frames import staged, texts
from dimfold.llm.neighbours import next_rows
from dimfold.sources import new_location, read_table


SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Score from which a document counts as toxic.
TOXIC = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and return where
    each document lies with a checksum of its ids."""
    path = new_location(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2, vocabulary=50257
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of every group of identical texts."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of 150% of all words, with
    sources weighed 5, 2, 1 in turn and no document used more than twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = staged(docs, "document-sizes")
    served = mixing.fair_mix(docs, SOURCE_WEIGHTS)
    taken = served.groupBy("doc_id").agg(F.sum("taken").alias("taken"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = mixing.source_targets(sizes, SOURCE_WEIGHTS, budget=1.5, rounds=2)
    return (
        docs.join(taken, "doc_id", "left")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of
    those of the first three rules."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(F.filter("found", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document, of the document with its second half
    replaced by the start of the next one, and how alike they are."""
    docs = texts(read_table(spark, root, "documents"))
    rows, order = next_rows(docs, parts=4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.when(F.col("extra"), "").otherwise(edited)).drop("next")
    rows = fingerprints.with_fingerprint(rows, "text", "fingerprint")
    rows = fingerprints.with_fingerprint(rows, "edited", "edited_fingerprint")
    rows = rows.select("part", "extra", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint")
    rows = rows.withColumn("next", F.lead("fingerprint").over(order)).filter(~F.col("extra"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line, exactly or nearly."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return line_dedup.deduplicate_lines(docs)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def _fold(folds: int):
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_lexicon(spark: SparkSession, root: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, root, "labels").filter(_fold(3) != 1).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.learn_lexicon(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of all ids is held out from learning."""
    scores = toxicity.score_documents(read_table(spark, root, "documents"), toxicity_lexicon(spark, root))
    return scores.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of all ids is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = language.learn_languages(docs.select("doc_id", "text", "lang").filter(_fold(5) != 0))
    return language.label_documents(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whitened_components(read_table(spark, root, "embeddings"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model; a fifth of all ids is held out from learning."""
    scores = pitman_yor.score_texts(read_table(spark, root, "documents"), _fold(5) != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
