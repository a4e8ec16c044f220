"""Names, revisions and population flows on hand-made players."""

from collections import Counter
from unicodedata import normalize

import pytest
from pyspark.sql import functions as F

from dimfold.operators import population
from dimfold.operators.facts import revisions
from dimfold.plans import careers, inputs
from tables import data_dir


def test_spellings_of_one_name(spark):
    composed, apart = (normalize(form, "Zo\u00eb M\u00fcller") for form in ("NFC", "NFD"))
    names = [composed] * 2 + [apart] * 3 + [" ZOË  MÜLLER "] + ["Zoe Muller", "A\tB", "A B", "A\x1fB", "A-B"]
    rows = careers.canonical_names(spark.createDataFrame([(n,) for n in names], "player_name string")).collect()
    got = {r["player_name"]: (r["canonical_name"], r["n_rows"]) for r in rows}
    assert len(rows) == len(set(names))
    assert got[composed] == (apart, 2) and got[apart] == (apart, 3) and got[names[5]] == (apart, 1)
    assert got["Zoe Muller"] == ("Zoe Muller", 1)
    assert got["A B"] == ("A\tB", 1)  # a tie goes to the smaller code point
    assert got["A\x1fB"] == ("A\x1fB", 1)  # a control character, not white space
    assert got["A-B"] == ("A-B", 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_map_covers_both_tables(spark, scale):
    root = data_dir(scale)
    rows = careers.player_name_map(spark, root).collect()
    canonical = {r["player_name"]: r["canonical_name"] for r in rows}
    assert len(canonical) == len(rows) and all(canonical[c] == c for c in canonical.values())
    assert sum(r["n_rows"] for r in rows) == inputs.player_facts(spark, root).count() + inputs.stored_players(spark, root).count()
    assert any(k != v for k, v in canonical.items())


def test_value_that_returns_is_a_new_revision(spark):
    rows = [("A", 1, 10.0, None), ("A", 1, 9.0, 5), ("A", 2, 10.0, None), ("A", 3, 11.0, 1), ("A", 4, 10.0, None), ("B", 1, None, None)]
    facts = spark.createDataFrame(rows * 2, "name string, at int, pts double, gp int")
    got = sorted(map(tuple, revisions(facts, ["name"], ["pts", "gp"], arrival="at").collect()))
    assert got == [("A", 10.0, None, 1, 3), ("A", 10.0, None, 4, None), ("A", 11.0, 1, 3, 4), ("B", None, None, 1, None)]


def test_population_laws(spark):
    careers_played = [[2000, 2001, 2002], [2000, 2002], [2001, 2006], [2000], [2003, 2007], [], [2000, 2003, 2004]]
    members = spark.createDataFrame([(p,) for p in careers_played], "played array<int>")
    flows = {r["season"]: r for r in population.movements(members, 2007).collect()}
    assert sorted(flows) == list(range(2000, 2008))
    for s, r in flows.items():
        plays, before = (sum(y in p for p in careers_played) for y in (s, s - 1))
        assert r["n_new"] + r["n_stayed"] + r["n_returned"] == plays
        assert r["n_dropped"] + r["n_stayed"] == before
        assert sum(r[k] for k in ("n_new", "n_stayed", "n_returned", "n_dropped", "n_idle")) == sum(bool(p) and p[0] <= s for p in careers_played)
    cells = population.retention(members, 2007).collect()
    assert Counter(r["debut_season"] for r in cells) == {2000: 8, 2001: 7, 2003: 5}
    assert all(r["retention"] == 1 for r in cells if r["seasons_after"] == 0)
    playing = Counter()
    for r in cells:
        playing[r["debut_season"] + r["seasons_after"]] += r["n_playing"]
    assert +playing == Counter(y for p in careers_played for y in p)
    assert population.movements(members.filter(F.size("played") == 0), 2007).count() == 0
