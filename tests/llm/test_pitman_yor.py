"""The Pitman-Yor word model against exact seating, plain counts and held-out texts."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimfold.llm import pitman_yor, queries
from dimfold.sources import read_table
from llm_cases import data_dir


@pytest.mark.parametrize("chance", [0.02, 0.5])
def test_seating_follows_the_exact_posterior(chance):
    d, s = 0.8, 5.0
    weights = np.array([s * chance * (1 - d) * (2 - d), 3 * s * (s + d) * chance**2 * (1 - d), s * (s + d) * (s + 2 * d) * chance**3])
    n = 20_000
    last, mean = pitman_yor.seat(np.full(n, 3), np.arange(n), (d, s), lambda _: np.full(n, chance), np.random.default_rng(1))
    assert np.bincount(last, minlength=4)[1:] / n == pytest.approx(weights / weights.sum(), abs=0.015)
    assert mean.mean() == pytest.approx(weights @ [1, 2, 3] / weights.sum(), abs=0.02)


def test_rules_follow_the_exact_posterior():
    """Discount and strength for a fixed seating, against the posterior summed over a grid."""
    sizes = [[9, 4, 2, 1, 1, 1], [5, 1, 1], [3, 3, 1, 1], [12, 1]]
    d, s = np.meshgrid(np.linspace(0.0025, 0.9975, 200), np.linspace(0.025, 24.975, 500), indexing="ij")
    log = -s
    for tables in sizes:
        log = log + sum(np.log(s + d * i) for i in range(1, len(tables))) - sum(np.log(s + i) for i in range(1, sum(tables)))
        log = log + sum(np.log(j - d) for n in tables for j in range(1, n))
    weight = np.exp(log - log.max())
    guests, opened, size = np.array([sum(t) for t in sizes]), np.array([len(t) for t in sizes]), np.array(sum(sizes, []))
    rule, drawn, random = (0.5, 1.0), [], np.random.default_rng(1)
    for _ in range(20_000):
        rule = pitman_yor.draw_rule(rule, guests, opened, size, random)
        drawn.append(rule)
    assert np.mean(drawn, 0) == pytest.approx([(weight * x).sum() / weight.sum() for x in (d, s)], rel=0.05)


def test_both_levels_and_their_rules_are_sampled():
    """Words that follow every other word once need a strong parent, words with one follower do not."""
    def rule_of(restaurant, dish, customers):
        level = pitman_yor.Restaurants(restaurant, dish, pitman_yor.CHILD, np.random.default_rng(1), above=True)
        tables, _ = level.seat(customers)
        assert (tables >= 1).all() and (tables <= customers).all()
        assert level.above.rule != pitman_yor.PARENT
        return level.rule[0]

    every = np.arange(60)
    varied = rule_of(np.repeat(every, 60), np.tile(every, 60), np.ones(3600, np.int64))
    fixed = rule_of(every, every % 20, np.full(60, 50))
    assert fixed < 0.5 < varied


def plain(rows):
    """Counts and the score of single words, per row of (id, text, learned)."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    bags = [(i, re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [""], k) for i, t, k in rows]
    c = Counter(w for _, b, k in bags if k for w in b)
    n, v = sum(c.values()), len(c)
    base = lambda w: math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1)))
    return sorted(((i is not None, i or 0), k, len(b), sum(w in c for w in b), n, round(sum(map(base, b)), 6)) for i, b, k in bags)


def found(scores):
    return sorted(((r["doc_id"] is not None, r["doc_id"] or 0), r["learned"], *r[2:5], round(r["base_score"], 6)) for r in scores)


@pytest.mark.parametrize("tokens", [50, 1 << 21])
def test_counts_of_odd_texts(spark, odd, tokens, monkeypatch):
    """Also when they fall into many chunks and shards, and one word begins most pairs."""
    monkeypatch.setattr(pitman_yor, "CHUNK_TOKENS", tokens)
    monkeypatch.setattr(pitman_yor, "SHARD_TOKENS", tokens * 20)
    more = [(8, "the a the b the c the d " * 40, None, "x", 1, "y"), (None, "the end", "s", "x", 1, "y"), (8, "The a", "s", None, 1, "y")]
    docs = odd.union(spark.createDataFrame(more, odd.schema))
    learn = F.col("doc_id") % 2 == 0
    scores = pitman_yor.score_texts(docs, learn).collect()
    rows = [(r["doc_id"], r["text"], r["doc_id"] is not None and r["doc_id"] % 2 == 0) for r in docs.collect()]
    assert found(scores) == plain(rows)
    assert all(r["score"] < 0 for r in scores)


def test_probabilities_add_up(spark):
    """All texts over the known words and one unseen word share the whole probability; hardly any are longer than five words."""
    corpus = [(i, t, True) for i, t in enumerate(["a", "b", "a", "c a", "", "a"] * 5)]
    every = [" ".join(t) for n in range(6) for t in itertools.product(["a", "b", "c", "unseen"], repeat=n)]
    docs = spark.createDataFrame(corpus + [(100 + i, t, False) for i, t in enumerate(every)], "doc_id long, text string, ok boolean")
    scores = pitman_yor.score_texts(docs, F.col("ok")).filter("NOT learned").collect()
    assert 0.98 < sum(10 ** r["score"] for r in scores) < 1


def test_nothing_learned_and_no_rows(spark, odd):
    assert {r["score"] for r in pitman_yor.score_texts(odd, F.lit(False)).collect()} == {0.0}
    assert pitman_yor.score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_single_words(spark):
    root = data_dir("sf0.01")
    got = queries.text_probabilities(spark, root).collect()
    rows = read_table(spark, root, "documents").select("doc_id", "text").collect()
    want = plain([(r["doc_id"], r["text"], zlib.crc32(str(r["doc_id"]).encode()) % 5 != 1) for r in rows])
    assert sorted(((True, r["doc_id"]), not r["held_out"], *r[2:5], round(r["base_score"], 6)) for r in got) == want
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
