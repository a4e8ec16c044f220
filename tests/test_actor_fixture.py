"""Hand-worked actor fixture: made-up credits through the cumulative table,
the backfilled dimension and the multi-year catch-up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimfold.operators import films as fm
from dimfold.operators import scd
from dimfold.plans import actors
from dimfold.schemas import ACTOR_FILMS
from dimfold.spec import ACTOR_DIMENSION

T0 = dt.datetime(2024, 1, 1)
# Made-up credits: (actorid, actor, year, filmid, rating)
CREDITS = [
    ("a1", "Eve", 2017, "f1", 7.9), ("a1", "Eve", 2017, "f2", 8.1), ("a1", "Eve", 2019, "f3", 9.5),
    ("a1", "Eve", 2020, "f4", 8.5), ("a2", "Fay", 2017, "f5", 7.0), ("a3", "Gus", 2019, "f6", None),
    ("a3", "Gus", 2020, "f7", 6.0),
]


def credits_df(spark, rows):
    return spark.createDataFrame(
        [(n, i, y, f"title {f}", f, 10, r, T0) for i, n, y, f, r in rows], ACTOR_FILMS
    )


@pytest.fixture(scope="module")
def snaps(spark):
    return fm.actor_snapshots(credits_df(spark, CREDITS))


def by_year(df):
    return {(r.actorid, r.current_year): r for r in df.collect()}


def test_cumulative_actor_rows(snaps):
    rows = by_year(snaps)
    assert len(rows) == 16
    eve17 = rows[("a1", 2017)]
    assert [f.filmid for f in eve17.films] == ["f1", "f2"]
    assert eve17.quality_class == "good" and eve17.is_active is True
    assert abs(eve17.avg_rating - 8.0) < 1e-6
    assert rows[("a1", 2018)].is_active is False and rows[("a1", 2018)].quality_class == "good"
    assert rows[("a1", 2019)].quality_class == "star"
    assert [f.filmid for f in rows[("a1", 2022)].films] == ["f1", "f2", "f3", "f4"]
    assert rows[("a2", 2017)].quality_class == "average"
    gus = rows[("a3", 2019)]
    assert gus.avg_rating is None and gus.quality_class == "bad" and gus.is_active is True
    assert rows[("a3", 2020)].quality_class == "bad"
    assert rows[("a3", 2022)].is_active is False


def test_long_lists_are_written_alike(spark, snaps, tmp_path):
    """Lists written one year at a time hold the same films as those written together."""
    credits = credits_df(spark, CREDITS)
    states = fm.actor_snapshots(credits, with_films=False)
    fm.write_yearly_lists(states, credits, "current_year", f"{tmp_path}/table", f"{tmp_path}/stage", long_list=2)
    written = spark.read.parquet(f"{tmp_path}/table").select(*snaps.columns)
    assert by_year(written) == by_year(snaps)
    # a long list shares its file with no other year's
    files = written.filter("actorid = 'a1'").select("_metadata.file_path").distinct()
    assert files.count() == 6 and spark.read.parquet(f"{tmp_path}/stage/lists").count() == 1


def test_backfill_then_catch_up(spark, snaps):
    states = snaps.select("actor", "actorid", "quality_class", "is_active", "current_year")
    stored = scd.scd2_backfill(states, ACTOR_DIMENSION, 2018)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    caught = scd.scd2_catch_up(stored, states, ACTOR_DIMENSION, 2019, 2022)
    got = sorted(tuple(r) for r in caught.collect())
    assert got == sorted([
        ("Eve", "a1", "good", True, 2017, 2017, 2018), ("Eve", "a1", "good", False, 2018, 2018, 2018),
        ("Eve", "a1", "star", True, 2019, 2020, 2020), ("Eve", "a1", "star", False, 2021, 2022, 2022),
        ("Fay", "a2", "average", True, 2017, 2017, 2018), ("Fay", "a2", "average", False, 2018, 2022, 2022),
        ("Gus", "a3", "bad", True, 2019, 2020, 2020), ("Gus", "a3", "bad", False, 2021, 2022, 2022),
    ])
    again = scd.scd2_catch_up(spark.createDataFrame(caught.collect(), caught.schema), states,
                              ACTOR_DIMENSION, 2019, 2022)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_edge_credits(spark):
    rows = [
        ("b1", "Old", 1965, "g1", 7.5),      # only film before the span
        ("b2", "Late", 2023, "g2", 7.5),     # only film after the span
        ("b3", "Same", 2000, "g3", 9.0),     # two ids sharing one name
        ("b4", "Same", 2000, "g4", 5.0),
        ("b5", "Twice", 2000, "g5", 9.0),    # the same credit twice
        ("b5", "Twice", 2000, "g5", 9.0),
    ]
    rows = by_year(fm.actor_snapshots(credits_df(spark, rows)))
    old = [rows[("b1", y)] for y in range(1970, 2023)]
    assert all(r.films == [] and r.avg_rating is None and r.quality_class == "bad" and r.is_active is None
               for r in old)
    assert not any(k[0] == "b2" for k in rows)
    assert rows[("b3", 2000)].quality_class == "star" and rows[("b4", 2000)].quality_class == "bad"
    assert len(rows[("b5", 2000)].films) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_state_at_equals_snapshot_rows(spark, scale):
    from compare import spark_rows
    from tables import data_dir
    from dimfold.plans.inputs import actor_credits

    credits = actor_credits(spark, data_dir(scale))
    full = fm.actor_snapshots(credits, with_films=False)
    for year in (1970, 1999, 2019, 2022):
        want = full.filter(F.col("current_year") == year)
        got = fm.actor_state_at(credits, year).select(*want.columns)
        assert spark_rows(got) == spark_rows(want), year


def test_validation_writes_every_status(spark, tmp_path):
    """Each status has its own folder, also when no credit has it."""
    rows = [("c1", "In", 2000, "h1", 7.0), ("c1", "In", 2000, "h1", 7.0), (None, "Nobody", 2000, "h2", 7.0), ("c2", "Out", 1960, "h3", 7.0)]
    for name, made_up in (("some", rows), ("none", [])):
        credits_df(spark, made_up).write.parquet(f"{tmp_path}/{name}/actor_films.parquet")
        checked = actors.actor_films_validation(spark, f"{tmp_path}/{name}")
        got = sorted((r.actor, r.status) for r in checked.collect())
        assert got == ([("In", "kept"), ("In", "kept"), ("Nobody", "no_id"), ("Out", "out_of_span")] if made_up else [])
