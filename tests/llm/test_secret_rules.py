"""The trigram index never rules out a text that a rule matches."""

import random
import re

from dimfold.llm import secrets


def may_match(query, text):
    return all(any(all(t in text.lower() for t in triples) for triples in clause) for clause in query)


def test_queries_admit_every_match():
    pieces = ["abc", "XYZ", "k", "(abc|de)", "(?:abcd|abce)", "(?:x|yz[)a])", "[a-c]+?", "b*?", "(cde)?", "(cde)??", "f{2,3}?", r"\d+", r"\x41",
              "|", "(?=a)", "(?P<n>abc)", r"(a(bcd|xyz)\)e)", "(abc|[xyz]+q)", r"\.", "(abcd)+", "."]
    texts = ["abcdeXYZabcd", "kabcabceyz)", "xyzxyzqffa1A", "abcdabcdeff22A.", "cdeabcabcXYZk", "a(bcd)e", "axyz)e abc", "x", "abcXYZ.k11Ayz"]
    draw, matches = random.Random(2), 0
    for _ in range(6000):
        pattern = "".join(draw.choices(pieces, k=draw.randint(1, 4)))
        try:
            rule = re.compile(pattern)
        except re.error:  # one group name twice
            continue
        query = secrets.trigram_query(pattern)
        for text in texts:
            if rule.search(text):
                matches += 1
                assert may_match(query, text), (pattern, text)
    assert matches > 2000


def test_rule_with_top_level_alternatives(spark):
    """The keys are made up for this test."""
    docs = spark.createDataFrame([(1, "key ghp_abcdef"), (2, "xoxb-123 there"), (3, "none")], "doc_id long, text string")
    found = secrets.find_secrets(docs, [secrets.Rule("chat", "ghp_abc|xoxb-123")]).collect()
    assert {r["doc_id"]: len(r["found"]) for r in found} == {1: 1, 2: 1, 3: 0}
