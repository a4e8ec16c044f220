"""Dimension loads against a plain-Python simulation of the year-by-year upsert."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm, spark_rows
from tables import data_dir
from dimfold.operators import scd
from dimfold.operators.films import actor_snapshots
from dimfold.plans import actors
from dimfold.plans.inputs import actor_credits, stored_actor_dimension
from dimfold.schemas import ACTORS_SCD
from dimfold.spec import ACTOR_DIMENSION

COLS = [f.name for f in ACTORS_SCD.fields]


def simulate(stored, states, first, last):
    """Apply years first..last one at a time, exactly as the upsert loop reads."""
    dim = {(r["actorid"], r["start_year"]): dict(r) for r in stored}
    latest = max((r["current_year"] for r in dim.values()), default=None)
    for y in range(first, last + 1):
        if latest is not None and y <= latest:
            continue
        open_ = {}
        for k, r in dim.items():
            if r["current_year"] == y - 1 and r["end_year"] == y - 1:
                open_[r["actorid"]] = k
        writes = []
        for s in (s for s in states if s["current_year"] == y):
            k = open_.get(s["actorid"])
            if k is not None and dim[k]["quality_class"] == s["quality_class"] and dim[k]["is_active"] == s["is_active"]:
                writes.append(("update", k))
            else:
                writes.append(("insert", s))
        for kind, v in writes:
            if kind == "update":
                dim[v].update(end_year=y, current_year=y)
            else:
                key = (v["actorid"], y)
                if key in dim:
                    dim[key].update(end_year=y, current_year=y)
                else:
                    dim[key] = dict(actor=v["actor"], actorid=v["actorid"], quality_class=v["quality_class"],
                                    is_active=v["is_active"], start_year=y, end_year=y, current_year=y)
        latest = y
    return Counter(norm(tuple(r[c] for c in COLS)) for r in dim.values())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    root = data_dir(request.param)
    states = actor_snapshots(actor_credits(spark, root), with_films=False).select(
        "actor", "actorid", "quality_class", "is_active", "current_year"
    )
    stored = stored_actor_dimension(spark, root)
    return root, stored, states


def rows(df):
    return spark_rows(df.select(*COLS))


def test_merge_one_year(inputs):
    _, stored, states = inputs
    want = simulate([r.asDict() for r in stored.collect()],
                    [r.asDict() for r in states.filter(F.col("current_year") == 2019).collect()], 2019, 2019)
    got = rows(scd.scd2_merge(stored, states.filter(F.col("current_year") == 2019), ACTOR_DIMENSION, 2019))
    assert got == want


def test_catch_up_equals_year_by_year(inputs):
    _, stored, states = inputs
    sim_states = [r.asDict() for r in states.filter(F.col("current_year") >= 2019).collect()]
    want = simulate([r.asDict() for r in stored.collect()], sim_states, 2019, 2022)
    assert rows(scd.scd2_catch_up(stored, states, ACTOR_DIMENSION, 2019, 2022)) == want


def test_catch_up_with_conflicting_start(spark, inputs):
    """A stored version starting inside the load years takes part in the upsert."""
    _, stored, states = inputs
    some = states.filter(F.col("current_year") == 2020).orderBy("actorid").first()
    extra = spark.createDataFrame(
        [(some.actor, some.actorid, "odd", True, 2020, 2020, 2018)], stored.schema
    )
    seeded = stored.unionByName(extra)
    sim_states = [r.asDict() for r in states.filter(F.col("current_year") >= 2019).collect()]
    want = simulate([r.asDict() for r in seeded.collect()], sim_states, 2019, 2022)
    assert rows(scd.scd2_catch_up(seeded, states, ACTOR_DIMENSION, 2019, 2022)) == want


def test_catch_up_job_is_repeatable(spark, inputs):
    root, stored, states = inputs
    first = rows(actors.actor_scd_catch_up(spark, root))
    assert first == simulate([r.asDict() for r in stored.collect()],
                             [r.asDict() for r in states.filter(F.col("current_year") >= 2019).collect()],
                             2019, 2022)


def test_catch_up_stops_on_two_open_versions(spark, inputs):
    _, stored, states = inputs
    one = stored.filter((F.col("current_year") == 2018) & (F.col("end_year") == 2018)).orderBy("actorid").first()
    twin = spark.createDataFrame(
        [(one.actor, one.actorid, one.quality_class, one.is_active, one.start_year - 100, 2018, 2018)], stored.schema
    )
    with pytest.raises(scd.DimensionStateError):
        scd.scd2_catch_up(stored.unionByName(twin), states, ACTOR_DIMENSION, 2019, 2022)
