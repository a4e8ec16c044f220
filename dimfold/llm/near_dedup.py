"""Near duplicates by banded MinHash with odd sketches.

A document is the set of its five-word shingles. Its MinHash samples serve
twice: bands of them bring similar sets together, and all of them, folded into
a bitmap that keeps the parity of each cell, show how many samples two sets
differ in by the bits in which their bitmaps differ. What remains is confirmed
on the full sets.

Equal sets count as one. Every band first links its members with the smallest
one; only members that are still in different components are then compared
with each other, by the rarest shingles they share, so neither a group of copies
nor a crowd of loose variants makes a pair for every two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import components
from dimfold.llm.frames import lower_ascii, staged, texts, words

WORDS, BAND, BANDS, SAMPLES, BITS = 5, 5, 26, 260, 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = "doc_id long, n long, set1 long, set2 long, bands array<long>, sketch array<long>"


@lru_cache(maxsize=1)
def _factors() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(17)
    return random.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1), random.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX
    return x ^ x >> np.uint64(29)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of a sequence of word hashes; a short one is one shingle."""
    hashes = hashes.view(np.uint64)
    if not len(hashes):
        return hashes
    length = min(WORDS, len(hashes))
    joined = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        joined = _mixed(joined + hashes[k : len(hashes) - length + 1 + k])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a non-empty set."""
    times, plus = _factors()
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048, None] * times + plus
        least = np.minimum(least, (part ^ part >> np.uint64(32)).min(0))
    bands = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND):
        bands = _mixed(bands + least[: BAND * BANDS].reshape(BANDS, BAND)[:, k])
    cells = _mixed(least + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(BITS)
    odd = np.bincount(cells.astype(np.int64), minlength=BITS) & 1
    return bands.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_different_bits(share: float) -> int:
    """Differing bits that two sets of this similarity exceed about once in 30,000 times."""
    differ = SAMPLES * (1 - share)
    flips = 2 * (differ + 4 * np.sqrt(differ * share))
    return int(BITS / 2 * (1 - np.exp(-2 * flips / BITS)) + 8)


def _word_hashes(text: Column) -> Column:
    return F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w))


def _rows_of(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for hashes in _rows_of(batch.column("hashes")):
            found = shingle_set(hashes)
            if len(found):
                with np.errstate(over="ignore"):
                    sums = int(found.sum().view(np.int64)), int(_mixed(found).sum().view(np.int64))
                out.append((len(found), *sums, *signature(found)))
            else:
                out.append((0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)))
        columns = zip(*out) if out else [[]] * 5
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
            ["doc_id", "n", "set1", "set2", "bands", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(x).view(np.int64) for x in _rows_of(batch.column("hashes"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])


def _alike(a: Column, b: Column, share: float) -> Column:
    """Whether two sketches leave room for the similarity."""
    different = sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(BITS // 64)), F.lit(0))
    return different <= most_different_bits(share)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) whose full sets are similar enough."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent).select("a", "b")


def _sharing_rare(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can still be similar enough, with their sketches.

    Similar sets share one of their rarest shingles, with enough others after
    it. Many loose variants of one text differ from each other in just those.
    """
    shingles = rows.select("node", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").count().filter("count > 1")
    ordered = shingles.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
    # shingles of one set alone come first and match nothing
    alone = F.col("n") - F.size("shared")
    prefix = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    posted = rows.drop("shingles").join(ordered, "node").filter(prefix > 0).select(
        "node", "component", "n", "sketch", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), prefix)).alias("at", "word")
    )
    posted = posted.select("word.shingle", "node", "component", "n", "sketch", (F.col("alone") + F.col("at")).alias("at"))
    others = posted.toDF("shingle", "b", "other", "m", "y", "by")
    room = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("by")) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    size_fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    pairs = posted.join(others, "shingle").filter((F.col("node") < F.col("b")) & (F.col("component") != F.col("other")) & size_fits & room)
    return pairs.select(F.col("node").alias("a"), "b", F.col("sketch").alias("x"), "y")


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (whether the row is that one). Texts without words are
    linked with nothing. Rows with a NULL id are left out, and rows that repeat
    an id give equal results. No rows give no rows.
    """
    share = percent / 100
    docs = texts(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    hashed = docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
    signed = staged(hashed.mapInArrow(_sign, _SIGNED), "signatures")
    filled = signed.filter("n > 0")
    nodes = staged(filled.groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("node")), "sets")
    first = filled.join(nodes.select("node"), F.col("doc_id") == F.col("node")).dropDuplicates(["node"])
    first = staged(first.select("node", "n", "bands", "sketch"), "distinct-signatures")

    members = first.select("node", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("many")).filter("many > 1")
    members = staged(members.join(groups, "band").select("band", "node", "least"), "band-members")
    size_fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent

    def likely(pairs: DataFrame) -> DataFrame:
        left = first.select(F.col("node").alias("a"), "n", F.col("sketch").alias("x"))
        right = first.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y"))
        close = pairs.join(left, "a").join(right, "b").filter(size_fits & _alike(F.col("x"), F.col("y"), share))
        return staged(close.select("a", "b"), "likely-pairs")

    by_least = likely(members.filter("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct())
    contested = members.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(
        docs.join(contested, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
        .mapInArrow(_sets, "node long, shingles array<long>"),
        "shingle-sets",
    )
    links = staged(_confirmed(by_least, sets, percent), "confirmed-links")
    known = components(links)

    placed = members.join(known, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other")).filter("one <> other")
    open_nodes = placed.join(parts, "band", "left_semi").select("node", "component").distinct()
    open_sets = staged(open_nodes.join(first.select("node", "n", "sketch"), "node").join(sets, "node"), "open-sets")
    rest = staged(_sharing_rare(open_sets, percent).filter(_alike(F.col("x"), F.col("y"), share)).select("a", "b").distinct(), "likely-pairs")
    found = components(links.union(_confirmed(rest, sets, percent)))

    grouped = nodes.join(found, "node", "left").select("set1", "set2", "n", F.coalesce("component", "node").alias("component_id"))
    return (
        signed.select("doc_id", "n", "set1", "set2")
        .join(grouped, ["set1", "set2", "n"], "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
