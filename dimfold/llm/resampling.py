"""Importance resampling of documents towards a target distribution.

Texts are bags of hashed features, runs of one and two words. How much more
frequent each bucket is in the target than in the documents gives its gain,
and a document's weight is the mean gain of its features. Adding Gumbel noise
to the weights turns "take the highest" into sampling without replacement in
proportion to the exponential of the weight.

The cutoff for the wanted number of documents is found by halving the range of
possible scores and counting the documents above the middle each time, so no
task sorts them all. Only the selected ones are then sorted, for their ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.frames import lower_ascii, staged, texts

BUCKETS, UNIT = 10_000, 1000
#: Everything but digits, letters and characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return F.filter(F.split(lower_ascii(text), _BETWEEN), lambda w: w != "")


def feature_buckets(words: Column) -> Column:
    """Bucket of every word and of every two neighbours joined by a space."""
    bucket = lambda feature: (F.crc32(feature) % BUCKETS).cast("int")
    pairs = F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w, i: bucket(F.concat_ws(" ", F.get(words, i), w)))
    return F.concat(F.transform(words, bucket), pairs)


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of words and the buckets of ``text`` in its place."""
    rows = rows.withColumn("words", feature_words(F.col("text")))
    return rows.withColumn("n_words", F.size("words")).withColumn("buckets", feature_buckets(F.col("words"))).drop("text", "words")


def _bucket_counts(features: DataFrame) -> DataFrame:
    return features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()


def bucket_gains(features: DataFrame, target: DataFrame) -> DataFrame:
    """One row with the gains of all buckets: 1000 times the logarithm of a bucket's share in
    ``target`` over that in ``features``, one added to every count, rounded down."""
    s, t = _bucket_counts(features).withColumnRenamed("count", "s"), _bucket_counts(target).withColumnRenamed("count", "t")
    every = features.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(s, "bucket", "left").join(t, "bucket", "left").fillna(0)
    total = Window.partitionBy()
    share = ((F.col("t") + 1) * (F.sum("s").over(total) + BUCKETS)).cast("double") / ((F.col("s") + 1) * (F.sum("t").over(total) + BUCKETS)).cast("double")
    gains = counts.select(F.struct("bucket", F.floor(UNIT * F.log(share)).cast("int").alias("gain")).alias("x"))
    return gains.agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["gain"]).alias("gains"))


def _floor_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded down, in whole numbers; 0 where ``count`` is 0."""
    whole = F.call_function("div", total - F.pmod(total, count), count)
    return F.when(count > 0, whole).otherwise(F.lit(0)).cast("long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a digest of the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def _cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """Largest value that at least ``wanted`` rows reach, and how many rows lie above it.

    Each step counts all rows at or above the middle of the remaining range.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        middle = (low + high + 1) // 2
        found = rows.filter(F.col(column) >= middle).count()
        if found >= wanted:
            low = middle
        else:
            high, above = middle - 1, found
    return low, above


def highest(rows: DataFrame, order: list[str], wanted: int) -> DataFrame:
    """The ``wanted`` rows with the highest ``order`` columns, which together are unique long values."""
    chosen, open_rows = F.lit(False), F.lit(True)
    for column in order:
        if wanted <= 0:
            break
        least, above = _cutoff(rows.filter(open_rows), column, wanted)
        chosen = chosen | open_rows & (F.col(column) > least)
        open_rows = open_rows & (F.col(column) == least)
        wanted -= above
    else:
        chosen = chosen | open_rows
    return rows.filter(chosen)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` from 1 by falling ``order``: ranges are sorted apart and counted."""
    down = [F.desc(c) for c in order]
    placed = rows.repartitionByRange(*down).withColumn("range", F.spark_partition_id())
    placed = staged(placed, "selected-rows")
    sizes = placed.groupBy("range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*down))
    return placed.withColumn("rank", within).join(sizes.select("range", before.alias("before")), "range").withColumn("rank", F.col("before") + F.col("rank")).drop("range", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, to resemble ``target``.

    ``target`` has a column ``text``. Returns every row's ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (NULL if not drawn).
    Ties in score go to the smaller id. A NULL text has no features, a NULL id
    gets its noise from an empty key and comes after all others, and rows that
    repeat an id take part one by one. No rows give no rows.
    """
    features = staged(_features(texts(docs, id_col, text_col)), "document-features")
    aimed = _features(target.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    gains = staged(bucket_gains(features, aimed), "bucket-gains").scalar()
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get("gains", b))
    count = F.size("buckets").cast("long")
    scored = features.withColumn("gains", gains).select("doc_id", "n_words", count.alias("n_features"), _floor_mean(total, count).alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    # smaller ids first, then those without one; copies of an id are told apart by their row
    scored = scored.withColumn("named", F.col("doc_id").isNotNull().cast("int")).withColumn("first", F.coalesce(-F.col("doc_id"), F.lit(0)))
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "document-scores")
    able, order = scored.filter(F.col("n_words") >= least_words), ["score", "named", "first", "row"]
    drawn = ranked(highest(able, order, able.count() * percent // 100), order)
    return scored.join(drawn.select("row", "rank"), "row", "left").select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
