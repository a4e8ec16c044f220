"""Hand-worked player fixture: four seasons of made-up players, replayed,
stepped season by season, and compressed into a type-2 dimension."""

import datetime as dt

import pytest

from compare import spark_rows
from pyspark.sql import functions as F

from dimfold.operators import cumulative as cum
from dimfold.operators import history as hist
from dimfold.operators import scd
from dimfold.plans.inputs import clean_player_facts
from dimfold.schemas import PLAYER_SEASONS, PLAYERS
from dimfold.spec import PLAYER_DIMENSION

# Made-up players: (name, season, pts, college)
FACTS = [
    ("Ada", 2000, 10.0, "North"), ("Ada", 2001, 20.0, None), ("Ada", 2002, 25.0, "South"),
    ("Ada", 2003, 30.0, None), ("Bo", 2000, 16.0, "East"), ("Bo", 2003, 8.0, None),
    ("Cy", 2000, 0.0, None), ("Cy", 2001, 5.0, "West"), ("Cy", 2002, 6.0, None), ("Di", 2003, None, None),
]
T0 = dt.datetime(2024, 1, 1)

# (player, season, college, history size, class, years since, active, lagged active)
EXPECTED = [
    ("Ada", 2000, "North", 1, "bad", 0, True, True), ("Ada", 2001, "North", 2, "good", 0, True, True),
    ("Ada", 2002, "South", 3, "star", 0, True, True), ("Ada", 2003, "South", 4, "star", 0, True, True),
    ("Bo", 2000, "East", 1, "good", 0, True, True), ("Bo", 2001, "East", 1, "good", 1, False, True),
    ("Bo", 2002, "East", 1, "good", 2, False, False), ("Bo", 2003, "East", 2, "bad", 0, True, False),
    ("Cy", 2000, None, 1, "bad", 0, True, True), ("Cy", 2001, "West", 2, "bad", 0, True, True),
    ("Cy", 2002, "West", 3, "bad", 0, True, True), ("Cy", 2003, "West", 3, "bad", 1, False, True),
    ("Di", 2003, None, 1, "bad", 0, True, True),
]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(n, "6-1", c, "X", None, None, None, s, 10, p, 1.0, 1.0, T0) for n, s, p, c in FACTS]
    return spark.createDataFrame(rows, PLAYER_SEASONS)


@pytest.fixture(scope="module")
def replayed(spark, facts):
    empty = spark.createDataFrame([], PLAYERS)
    return cum.cumulate_replay(empty, facts, None, 2003)


def summarize(df):
    flags = cum.activity_flags(df).select("player_name", "current_season", "is_active_lagged")
    out = df.join(flags, ["player_name", "current_season"]).select(
        "player_name", "current_season", "college", F.size("season_stats"), "scoring_class",
        "years_since_last_season", "is_active", "is_active_lagged",
    )
    return sorted(tuple(r) for r in out.collect())


def test_replay_matches_hand_results(replayed):
    assert summarize(replayed) == sorted(EXPECTED)


def test_steps_equal_replay(spark, facts, replayed):
    previous = spark.createDataFrame([], PLAYERS)
    steps = None
    for season in range(2000, 2004):
        nxt = cum.cumulate_step(previous, facts.filter(F.col("season") == season), season)
        nxt = spark.createDataFrame(nxt.collect(), nxt.schema)
        steps = nxt if steps is None else steps.unionByName(nxt)
        previous = nxt
    assert spark_rows(steps) == spark_rows(replayed)


def test_season_without_facts_carries_everyone(spark, facts, replayed):
    last = replayed.filter(F.col("current_season") == 2003)
    step = cum.cumulate_step(last, facts.limit(0), 2004)
    rows = {r.player_name: r for r in step.collect()}
    assert len(rows) == 4
    assert rows["Ada"].years_since_last_season == 1 and rows["Ada"].is_active is False
    assert rows["Bo"].years_since_last_season == 1
    assert rows["Cy"].years_since_last_season == 2


def test_history_items_and_top_improvers(replayed):
    assert hist.explode_history(replayed).count() == 25
    assert hist.explode_history(replayed.filter(F.col("current_season") == 2003)).count() == 10
    top = [(r.player_name, r.diff) for r in hist.top_improvers(replayed, 2003).collect()]
    assert top == [("Di", None), ("Ada", 3.0), ("Bo", 0.5), ("Cy", 0.0)]


def test_backfill_and_rebuild(replayed):
    versions = scd.scd2_backfill(replayed, PLAYER_DIMENSION, 2002)
    got = sorted((r.player_name, r.scoring_class, r.is_active, r.start_season, r.end_season)
                 for r in versions.collect())
    assert got == [
        ("Ada", "bad", True, 2000, 2000), ("Ada", "good", True, 2001, 2001), ("Ada", "star", True, 2002, 2002),
        ("Bo", "good", False, 2001, 2002), ("Bo", "good", True, 2000, 2000), ("Cy", "bad", True, 2000, 2002),
    ]
    season = replayed.filter(F.col("current_season") == 2003)
    rebuilt = sorted(tuple(r) for r in scd.scd2_rebuild(versions, season, PLAYER_DIMENSION, 2003).collect())
    assert rebuilt == sorted([
        ("Ada", "bad", True, 2000, 2000), ("Ada", "good", True, 2001, 2001), ("Ada", "star", True, 2002, 2003),
        ("Bo", "good", True, 2000, 2000), ("Bo", "good", False, 2001, 2002), ("Bo", "bad", True, 2003, 2003),
        ("Cy", "bad", True, 2000, 2002), ("Cy", "bad", False, 2003, 2003), ("Di", "bad", True, 2003, 2003),
    ])
    full = sorted(tuple(r)[:5] for r in scd.scd2_backfill(replayed, PLAYER_DIMENSION, 2003).collect())
    assert rebuilt == full
    literal = sorted(tuple(r) for r in scd.scd2_rebuild_as_written(versions, season, PLAYER_DIMENSION, 2003).collect())
    assert literal == sorted([
        ("Ada", "bad", True, 2000, 2000), ("Ada", "good", True, 2001, 2001), ("Ada", "star", True, 2002, 2002),
        ("Ada", "star", True, 2003, 2003), ("Bo", "good", True, 2000, 2000), ("Bo", "good", False, 2001, 2002),
        ("Bo", "bad", True, 2003, 2003), ("Di", "bad", True, 2003, 2003),
    ])


def test_dedup_keeps_latest_then_greatest_points(spark):
    rows = [
        ("Ed", None, None, None, None, None, None, 2000, 1, 5.0, 1.0, 1.0, T0),
        ("Ed", None, None, None, None, None, None, 2000, 1, 9.0, 1.0, 1.0, T0),
        ("Ed", None, None, None, None, None, None, 2000, 1, 7.0, 1.0, 1.0, T0 + dt.timedelta(days=1)),
        ("Ed", None, None, None, None, None, None, 2001, 1, None, 1.0, 1.0, T0),
        ("Ed", None, None, None, None, None, None, 2001, 1, 3.0, 1.0, 1.0, T0),
    ]
    df = spark.createDataFrame(rows, PLAYER_SEASONS)
    got = sorted((r.season, r.pts) for r in clean_player_facts(df).collect())
    assert got == [(2000, 7.0), (2001, 3.0)]


def test_backfill_column_adds_fills_and_repeats(spark):
    from pyspark.sql import types as T

    from dimfold.operators.maintenance import backfill_column

    df = spark.createDataFrame([(0,), (2,), (None,)], "since int")
    rules = [(F.col("since") == 0, F.lit(True)), (F.col("since") != 0, F.lit(False))]
    once = backfill_column(df, "active", T.BooleanType(), rules)
    twice = backfill_column(once, "active", T.BooleanType(), rules)
    want = [(0, True), (2, False), (None, None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(want, key=str)
    kept = backfill_column(spark.createDataFrame([(None, True)], "since int, active boolean"), "active",
                           T.BooleanType(), rules)
    assert kept.first()["active"] is True
