"""Whitening against plain integer arithmetic."""

import math

import numpy as np
import pytest

from dimfold.llm import whitening


@pytest.mark.parametrize("spread", [1, 300, 1 << 39])
def test_scatter_is_exact(spread):
    x = np.random.default_rng(3).integers(-spread, spread + 1, (130, 5))
    x[:, 2] = 7  # a dimension without variance has no planes
    sums, products = whitening.scatter(x)
    rows = [[int(v) for v in r] for r in x]
    assert list(sums) == [sum(r[i] for r in rows) for i in range(5)]
    assert products.tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]


def test_whitened_components_of_odd_rows(spark):
    random = np.random.default_rng(5)
    mixed = random.normal(size=(300, 4)) @ random.normal(size=(4, 4)) * 0.2 + 3
    vectors = [v.tolist() for v in mixed.astype(np.float32)]
    bad = [None, [], [1.0, None, 2.0, 3.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + vectors[:3] + bad)] + [(None, vectors[0], None, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, n int").repartition(5)
    got = whitening.whitened_components(frame, components=3).collect()

    kept = vectors + vectors[:3] + [vectors[0]]
    x = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert len(got) == 3 * n and {r["n"] for r in got} == {n}
    ids = [*range(303), None]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in zip(ids, x)}
    assert {r["vec_id"]: r["deviation"] for r in got} == deviation
    centred = np.array(x) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    by_component = {k: {r["vec_id"]: r for r in got if r["component"] == k} for k in (1, 2, 3)}
    for k in (1, 2, 3):
        want = centred @ directions[:, -k] / math.sqrt(values[-k])
        found = np.array([by_component[k][i]["whitened"] for i in ids])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-9
        assert by_component[k][0]["explained"] == pytest.approx(values[-k] / values.sum())
        assert by_component[k][0]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_nothing_to_whiten(spark, vectors):
    frame = spark.createDataFrame([(1, v) for v in vectors], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(frame).count() == 0
