"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once; the top bits of the hash choose a bin, which
keeps its smallest value. An empty bin tries other bins in an order drawn from
its own number and borrows from the first filled one, so equal sets borrow alike
and the estimate stays unbiased. Only the low eight bits of each bin are stored, as two hexadecimal
digits, and the likeness is corrected for chance matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import lower_ascii, words

BIN_BITS, WORDS = 7, 5
BINS = 1 << BIN_BITS
#: Bins an empty one tries before it ranks all filled ones; only short texts get that far.
TRIES = 12


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text_col`` as column ``name``.

    Shingles are five words in a row, letters A-Z in either case alike; a
    shorter text is one shingle. NULL and empty texts, and texts of white
    space, share the fingerprint of the empty set.
    """
    hashes = F.transform(words(lower_ascii(F.coalesce(F.col(text_col), F.lit("")))), lambda w: F.xxhash64(w))
    shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(F.col("__words"), i + k) for k in range(WORDS))), 1)
    which = lambda x: F.shiftright(x, 63 - BIN_BITS).cast("int")
    df = df.withColumn("__words", hashes)
    df = df.withColumn(
        "__sorted", F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size("__words") - WORDS, F.lit(0))), shingle))
    )
    first = lambda x, i: (i == 0) | (which(x) != which(F.get(F.col("__sorted"), i - 1)))
    df = df.withColumn("__least", F.filter("__sorted", first))
    df = df.withColumn("__filled", F.map_from_arrays(F.transform("__least", which), F.col("__least")))

    def value(i: Column) -> Column:
        filled = F.col("__filled")
        tried = [filled[F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")] for k in range(TRIES)]
        ranked = F.array_min(F.transform("__least", lambda x: F.struct(F.xxhash64(i, which(x)), x.alias("lent"))))["lent"]
        return F.lpad(F.hex(F.coalesce(filled[i], *tried, ranked).bitwiseAND(F.lit(255))), 2, "0")

    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value), "")
    return df.withColumn(name, F.lower(joined)).drop("__words", "__sorted", "__least", "__filled")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))))
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
