"""Approximate summaries checked against exact answers computed by DuckDB."""

import math

import pytest

from compare import duck
from tables import data_dir
from dimfold.plans import actors, players


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("job,column,out", [
    (actors.approx_distinct_actors_per_year, "actorid", "n_actors"),
    (actors.approx_distinct_films_per_year, "filmid", "n_films"),
])
def test_distinct_counts_within_bounds(spark, root, job, column, out):
    exact = dict(duck(root).execute(
        f"SELECT year, count(DISTINCT {column}) FROM actor_films GROUP BY year").fetchall())
    got = {r["year"]: r[out] for r in job(spark, root).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n, year
        else:
            assert abs(got[year] - n) <= 0.05 * n, year


def test_quantiles_have_close_ranks(spark, root):
    sql = """
        WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season
                   ORDER BY loaded_at DESC, pts DESC NULLS LAST) rn FROM player_seasons) WHERE rn = 1)
        SELECT season, list(pts ORDER BY pts) FROM f WHERE pts IS NOT NULL GROUP BY season"""
    values = dict(duck(root).execute(sql).fetchall())
    got = {r["season"]: r for r in players.approx_pts_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for season, vals in values.items():
        n = len(vals)
        row = got[season]
        assert row["n_values"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (season, q)


def test_heavy_hitters(spark, root):
    con = duck(root)
    total = con.execute("SELECT count(*) FROM actor_films WHERE actorid IS NOT NULL").fetchone()[0]
    counts = dict(con.execute(
        "SELECT actorid, count(*) FROM actor_films WHERE actorid IS NOT NULL GROUP BY actorid").fetchall())
    got = {r["actorid"]: r["est_credits"] for r in actors.heavy_hitter_actors(spark, root).collect()}
    for a, n in counts.items():
        if n >= 0.01 * total:
            assert a in got
        if n < 0.009 * total:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * total
