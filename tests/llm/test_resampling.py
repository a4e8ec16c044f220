"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from dimfold.llm import queries, resampling
from dimfold.sources import read_table
from llm_cases import data_dir


def features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(docs, target, percent=25, least_words=20):
    """Rows as (doc_id, n_features, weight, score, rank)."""
    bags = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for x in bags for b in x[2]), Counter(b for x in target for b in features(x)[1])
    big_s, big_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for at, (i, n, buckets) in enumerate(bags):
        gains = [math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n, at])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = {r[5]: k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(r[5])) for r in rows)


def test_odd_texts_ties_and_repeated_ids(spark, odd):
    long = "Über 2 words, more_words and So on " * 5
    extra = [(7, long, "a", "b", 1, "c")] * 4 + [(None, long, None, None, None, None)] * 3
    docs = odd.union(spark.createDataFrame(extra, odd.schema))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    target = spark.createDataFrame([("more words, so on",), (None,)], "text string")
    for percent in (0, 25, 70, 100):
        got = resampling.resample(docs, target, percent=percent)
        assert Counter(map(tuple, got.collect())) == expected(rows, ["more words, so on", None], percent)


def test_no_documents(spark, odd):
    assert resampling.resample(odd.limit(0), odd.select("text")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, scale):
    root = data_dir(scale)
    docs = [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]
    target = [r["text"] for r in read_table(spark, root, "benchmark").collect()]
    got = Counter(map(tuple, queries.resampled_documents(spark, root).collect()))
    assert got == expected(docs, target)
