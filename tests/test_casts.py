"""Links between actors against a plain walk over small casts."""

import pytest

from dimfold.operators.casts import collaborations, separation

CASTS = {"f1": "abc", "f2": "cd", "f3": "de", "f4": "ae", "f5": "xy", "f6": "z", "f7": "fgh", "f8": "he", "f9": "gi"}


@pytest.fixture(scope="module")
def credits(spark):
    rows = [(film, actor, 1990 + int(film[1])) for film, cast in CASTS.items() for actor in cast]
    rows += [*rows[:4], ("f1", None, 1980), ("f6", None, 2000)]
    return spark.createDataFrame(rows, "filmid string, actorid string, year int")


def plain_steps(start):
    steps, latest = {start: 0}, {start}
    while latest:
        latest = {b for cast in CASTS.values() for a in cast if a in latest for b in cast if b not in steps}
        steps |= dict.fromkeys(latest, max(steps.values()) + 1)
    return steps


@pytest.mark.parametrize("start", [None, "i", "x", "z"])
def test_shortest_chains(credits, start):
    want = plain_steps(start or "a")
    rows = {r["actorid"]: r for r in separation(credits, start).collect()}
    assert {a: r["steps"] for a, r in rows.items()} == {a: want.get(a) for a in set("".join(CASTS.values()))}
    for actor, row in rows.items():
        if row["steps"]:
            assert want[row["via_actorid"]] == row["steps"] - 1 and {actor, row["via_actorid"]} <= set(CASTS[row["via_filmid"]])
        else:
            assert row["via_actorid"] is None and row["via_filmid"] is None


def test_unknown_start_and_no_credits(credits):
    assert {r["steps"] for r in separation(credits, "nobody").collect()} == {None}
    assert separation(credits.limit(0)).count() == 0 and collaborations(credits.limit(0)).count() == 0


def test_pairs_of_all_films(credits):
    rows = collaborations(credits).collect()
    assert sum(r["n_films"] for r in rows) == sum(len(c) * (len(c) - 1) // 2 for c in CASTS.values())
    assert ("a", "b", 1, 1980, 1980) in [tuple(r) for r in rows]
