"""Removing lines that repeat an earlier one, exactly or nearly.

Lines are compared as sets of words by an exact similarity join. The words of a
line are ordered from rare to frequent; two lines can only be similar if they
share a word among the first few, at places that leave room for enough common
words. A bitmap with the parity of 64 cells never differs in more bits than two
lines do in words, which rules out most of the rest. The first words of a pair
then bound how many words it can share in all, and only the few pairs that can
still be similar need their texts.

A passage that many documents vary would make a pair for every two of its
lines. Words with more than ``group`` lines therefore first compare each line
with the earliest one only, and just the lines that this leaves undecided meet
all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import staged, texts

_FREQUENCY_CELLS = 1 << 18


def _plain(text: Column) -> Column:
    """``text`` in lower case with spaces for all white space but line feeds."""
    text = F.lower(text)
    for space in "\t\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def _plain_words(line: Column) -> Column:
    # a single space is split at without a regular expression
    return F.array_remove(F.split(line, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("pos", "line"))


def _cell(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_FREQUENCY_CELLS - 1)).cast("int")


def _frequencies(docs: DataFrame) -> DataFrame:
    """One row: how often words of each hash cell occur, in half powers of two placed in the
    highest byte of a long; a table of fixed size."""
    counts = (
        docs.select(F.explode(_plain_words(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")))).alias("word"))
        .groupBy(_cell(F.xxhash64("word")).alias("cell"))
        .count()
    )
    every = docs.sparkSession.range(_FREQUENCY_CELLS).select(F.col("id").cast("int").alias("cell"))
    cells = every.join(counts, "cell", "left").select(F.struct("cell", F.coalesce("count", F.lit(0)).alias("n")).alias("x"))
    level = lambda x: F.shiftleft(F.floor(2 * F.log2(x["n"] + 1)).cast("long"), 56)
    return cells.agg(F.transform(F.sort_array(F.collect_list("x")), level).alias("n"))


def _flip(bits: Column, word: Column) -> Column:
    """Turn the bit of a word's cell, one of 64."""
    return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))


def _distinct_lines(docs: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """All lines with the set they hold and its rare words, and the first line of each set.

    The second leaves out sets so small that one word more or less takes them
    below ``share``: only the same set is similar to them.
    """
    frequency = staged(_frequencies(docs), "word-frequencies").scalar()
    lines = _lines(docs).filter(F.trim("line") != "").select("doc_id", "pos", _plain_words(F.col("line")).alias("words"))
    # A word is its frequency and 56 bits of its hash. Its frequency is looked up in one place
    # only; used twice, the table would be copied into every row.
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    ranked = F.transform(hashes, lambda h: F.get(F.col("n"), _cell(h)) + F.shiftrightunsigned(h, 8))
    lines = lines.withColumn("n", frequency).select("doc_id", "pos", F.sort_array(F.array_distinct(ranked)).alias("ranked"))
    size = F.size("ranked")
    lines = lines.select(
        "doc_id",
        "pos",
        F.xxhash64("ranked").alias("set1"),
        F.xxhash64(F.lit(1), "ranked").alias("set2"),
        size.alias("n"),
        F.aggregate("ranked", F.lit(0).cast("long"), _flip).alias("parity"),
        F.slice("ranked", F.lit(1), size - F.ceil(size * share - 1e-9).cast("int") + 1).alias("rare"),
    )
    lines = staged(lines, "line-sets")
    varied = lines.filter(F.col("n") >= (F.col("n") + 1) * share - 1e-9)
    firsts = varied.groupBy("set1", "set2").agg(F.min(F.struct("doc_id", "pos", "n", "parity", "rare")).alias("first"))
    return lines, firsts.select(
        F.struct("first.doc_id", "first.pos").alias("line"), "first.n", "first.parity", "first.rare"
    )


def _room(a: dict[str, Column], b: dict[str, Column], share: float) -> Column:
    """Whether two lines that share a ranked word can still reach the similarity."""
    a_n, a_at, b_n, b_at = a["n"], a["at"], b["n"], b["at"]
    different = F.bit_count(a["parity"].bitwiseXOR(b["parity"])) <= (a_n + b_n) * ((1 - share) / (1 + share)) + 1e-9
    needed = F.ceil((a_n + b_n) * (share / (1 + share)) - 1e-9)
    return different & (F.least(a_n, b_n) >= F.greatest(a_n, b_n) * share - 1e-9) & (F.least(a_n - a_at, b_n - b_at) >= needed)


def _parts(prefix: str) -> dict[str, Column]:
    return {k: F.col(prefix + k) for k in ("n", "at", "parity")}


def _both(pairs: DataFrame, of_line: DataFrame) -> DataFrame:
    """Pairs with what ``of_line`` (``line``, ``own``) holds for either line, as ``a`` and ``b``."""
    return pairs.join(of_line.toDF("line", "a"), "line").join(of_line.toDF("earlier", "b"), "earlier")


def _members(pairs: DataFrame) -> DataFrame:
    # written, so that Spark knows the size before it chooses how to join the texts
    return staged(pairs.select("line").union(pairs.select("earlier")).distinct(), "paired-lines")


def _within_reach(lines: DataFrame, pairs: DataFrame, share: float) -> DataFrame:
    """Pairs whose rare words leave room for the similarity.

    Up to the place where the first of two lists of rare words ends, both lists
    show every word the lines share; beyond it that line has only so many left.
    """
    own = F.struct("n", "rare", (F.col("n") - F.size("rare")).alias("left"), F.element_at("rare", -1).alias("last"))
    rare = lines.select(F.struct("doc_id", "pos").alias("line"), own.alias("own")).join(_members(pairs), "line")
    left = F.when(F.col("a.last") <= F.col("b.last"), F.col("a.left")).otherwise(F.col("b.left"))
    needed = F.ceil((F.col("a.n") + F.col("b.n")) * (share / (1 + share)) - 1e-9)
    both = _both(pairs, staged(rare, "rare-words"))
    return both.filter(F.size(F.array_intersect("a.rare", "b.rare")) + left >= needed).select("line", "earlier")


def _similar(docs: DataFrame, lines: DataFrame, pairs: DataFrame, share: float) -> DataFrame:
    """Of candidate pairs (``line``, ``earlier``), the lines with a similar earlier one."""
    pairs = staged(_within_reach(lines, staged(pairs.distinct(), "line-pairs"), share), "close-pairs")
    places = _members(pairs).groupBy("line.doc_id").agg(F.collect_set("line.pos").alias("places"))
    words = staged(
        docs.join(places, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("places").alias("pos"))
        .select(F.struct("doc_id", "pos").alias("line"), F.array_distinct(_plain_words(_plain(F.get("lines", "pos")))).alias("own")),
        "line-words",
    )
    common = F.size(F.array_intersect("a", "b"))
    return _both(pairs, words).filter(common >= (F.size("a") + F.size("b") - common) * share - 1e-9).select("line").distinct()


def repeated_lines(docs: DataFrame, share: float = 0.8, group: int = 64) -> DataFrame:
    """Lines with an earlier line whose words are at least ``share`` the same (Jaccard).

    Earlier means a smaller id, or a smaller place in the same document. Takes
    ``doc_id`` and ``text`` and returns ``doc_id`` and ``pos`` (from 0). Lines
    without a word are left alone.
    """
    lines, distinct = _distinct_lines(docs, share)
    firsts = lines.groupBy("set1", "set2").agg(F.min(F.struct("doc_id", "pos")).alias("first"))
    # joined on the place as well, so that the copies of a common line are spread
    firsts = firsts.select("set1", "set2", "first.doc_id", "first.pos")
    copies = lines.join(firsts, ["set1", "set2", "doc_id", "pos"], "left_anti").select("doc_id", "pos")

    posted = distinct.select("line", "n", "parity", F.posexplode("rare").alias("at", "word"))
    shared = posted.groupBy("word").agg(F.count("*").alias("many")).filter("many > 1")
    # written before the next join on words, so that this one can split a common word
    posted = staged(posted.join(shared, "word"), "shared-words")
    few, crowded = posted.filter(F.col("many") <= group), posted.filter(F.col("many") > group)
    earliest = crowded.groupBy("word").agg(F.min(F.struct("line", "n", "at", "parity")).alias("first"))
    by_first = crowded.join(earliest, "word").filter((F.col("first.line") < F.col("line")) & _room(_parts(""), _parts("first."), share))
    pairs = _earlier(few, few, share).union(by_first.select("line", F.col("first.line").alias("earlier")))
    near = staged(_similar(docs, lines, pairs, share), "similar-lines")

    open_lines = crowded.join(near, "line", "left_anti")
    rest = _similar(docs, lines, _earlier(open_lines, crowded, share), share)
    return copies.union(near.union(rest).select("line.doc_id", "line.pos")).distinct()


def _earlier(lines: DataFrame, others: DataFrame, share: float) -> DataFrame:
    """Pairs of lines that share a ranked word and have room for enough others."""
    others = others.select("word", F.col("line").alias("earlier"), F.struct("n", "at", "parity").alias("other"))
    return (
        lines.join(others, "word")
        .filter((F.col("earlier") < F.col("line")) & _room(_parts(""), _parts("other."), share))
        .select("line", "earlier")
    )


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with repeated lines removed from the texts.

    All columns and rows stay; a text that loses no line stays as it is, and
    one that loses all becomes empty. NULL texts stay NULL. Rows with a NULL id
    are left alone, and rows that repeat an id lose the same lines. The
    settings are those of ``repeated_lines``.
    """
    gone = repeated_lines(texts(docs, id_col, text_col).filter("doc_id IS NOT NULL"), **settings)
    gone = gone.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_set("pos").alias("__gone"))
    text = F.col(f"`{text_col}`")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(F.col("__gone"), at)), "\n")
    return (
        docs.join(gone, F.col(f"`{id_col}`").cast("long") == F.col("__of"), "left")
        .withColumn(text_col, F.when(F.col("__gone").isNull(), text).otherwise(kept))
        .drop("__of", "__gone")
    )
