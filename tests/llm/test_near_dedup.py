"""Near duplicates of one large, loose family against a comparison of all pairs."""

import random

from dimfold.llm import near_dedup


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_family_of_variants_at_all_distances(spark):
    draw = random.Random(4)
    original = [f"w{i}" for i in range(300)]
    texts = []
    for k in range(160):
        words = original[:]
        for _ in range(draw.choice([1, 2, 4, 5, 6, 7, 20])):
            words[draw.randrange(300)] = f"x{k}y{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) * 100 >= len(a | sets[j]) * 85:
                x, y = sorted((root(i), root(j)))
                component[y] = x
    want = {i: root(i) for i in range(len(texts))}
    got = near_dedup.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert len(set(want.values())) > 20
    assert {r["doc_id"]: r["component_id"] for r in got} == want
