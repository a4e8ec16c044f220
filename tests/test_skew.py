"""Hot keys: one id holding a third of the rows and a pile of identical copies
give the same answers as a plain-Python computation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dimfold.operators.facts import fact_status, late_rows, latest_per_key, period_close_times
from dimfold.operators.films import actor_snapshots
from dimfold.schemas import ACTOR_FILMS, PLAYER_SEASONS

T0 = dt.datetime(2024, 1, 1)


def made_up_seasons():
    """Made-up season rows: player "Hot" is a third of them, with many exact copies."""
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        name = f"P{i % 40}"
        rows.append((name, None, None, None, None, None, None, 2000 + i % 3, 1, float(i % 25), 1.0, 1.0,
                     T0 + dt.timedelta(hours=i)))
    hot = ("Hot", None, None, None, None, None, None, 2001, 1, 12.5, 1.0, 1.0, T0 + dt.timedelta(days=9))
    rows += [hot] * 120
    rows += [("Hot", None, None, None, None, None, None, 2001, 1, float(rnd.randint(0, 30)), 1.0, 1.0,
              T0 + dt.timedelta(hours=rnd.randint(0, 200))) for _ in range(40)]
    return rows


def test_status_with_hot_key_and_copies(spark):
    rows = made_up_seasons()
    df = spark.createDataFrame(rows, PLAYER_SEASONS)
    got = df.transform(lambda d: fact_status(d, ["player_name", "season"]))
    counts = {r["status"]: r["count"] for r in got.groupBy("status").count().collect()}
    keys = {(r[0], r[7]) for r in rows}
    assert counts["kept"] == len(keys)
    hot = got.filter((F.col("player_name") == "Hot") & (F.col("season") == 2001))
    hot_counts = {r["status"]: r["count"] for r in hot.groupBy("status").count().collect()}
    assert hot_counts == {"kept": 1, "duplicate": 119, "superseded": 40}
    best = {r["player_name"] + str(r["season"]): r["pts"] for r in latest_per_key(df, ["player_name", "season"]).collect()}
    assert best["Hot2001"] == 12.5


def test_actor_snapshots_with_hot_actor(spark):
    rows = [("Crowd", "a0", 1990 + i % 5, f"t{i}", f"f{i}", 1, 7.5, T0) for i in range(600)]
    rows += [(f"N{i}", f"a{i + 1}", 1992, "x", f"g{i}", 1, 9.0, T0) for i in range(300)]
    snaps = actor_snapshots(spark.createDataFrame(rows, ACTOR_FILMS), with_films=False)
    last = snaps.filter((F.col("actorid") == "a0") & (F.col("current_year") == 2022)).first()
    assert last["n_films"] == 600 and last["quality_class"] == "good" and last["is_active"] is False
    assert snaps.filter(F.col("actorid") == "a0").count() == 2022 - 1990 + 1


def test_status_of_shuffled_rows(spark):
    """Ids given after a shuffle still leave exactly one kept row per key."""
    rows = made_up_seasons()
    df = spark.createDataFrame(rows, PLAYER_SEASONS).repartition(7)
    got = fact_status(df, ["player_name", "season"])
    kept = got.filter("status = 'kept'").groupBy("player_name", "season").count().collect()
    assert len(kept) == len({(r[0], r[7]) for r in rows}) and {r["count"] for r in kept} == {1}


def test_late_rows_with_a_stray_period(spark):
    """A mistyped period far from the others closes them, but costs no row per year between."""
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [(2000, day(0)), (2000, day(3)), (2001, day(2)), (2001, day(9)), (2_000_000_000, day(5)), (None, day(1))]
    df = spark.createDataFrame(rows, "season int, loaded_at timestamp")
    closes = {r["season"]: r["opened_at"] for r in period_close_times(df, "season", "loaded_at").collect()}
    assert closes == {2000: day(2), 2001: day(5), 2_000_000_000: None}
    late = late_rows(df, "season", "loaded_at").collect()
    assert sorted((r["season"], r["loaded_at"]) for r in late) == [(2000, day(3)), (2001, day(9))]
