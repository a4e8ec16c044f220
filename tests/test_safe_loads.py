"""Loads that stop half way, run twice, or meet bad input."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dimfold.operators import scd
from dimfold.operators.integrity import write_checked
from dimfold.plans import players
from dimfold.plans.inputs import player_facts, stored_players
from dimfold.schemas import PLAYER_SEASONS, PLAYERS
from dimfold.sources import conform, path_exists, write_partitions
from dimfold.spec import ACTOR_DIMENSION

from tables import data_dir


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_load_completes_a_half_copied_table_and_reruns(spark):
    root = data_dir("sf0.001")
    facts = player_facts(spark, root).filter("season <= 1998")
    stored = stored_players(spark, root)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_partitions(stored.filter("current_season = 1995").select(*players.cum.PLAYER_COLUMNS), table, "current_season")
    first = rows_of(players.load_all_seasons(spark, facts, table, stored))
    assert {r["current_season"] for r in players.read_snapshots(spark, table).select("current_season").distinct().collect()} == set(range(1991, 1999))
    assert rows_of(players.load_all_seasons(spark, facts, table, stored)) == first


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column, value", [("season", "1996.7D"), ("pts", "1e300D"), ("pts", "'1e300'"), ("gp", "'many'")])
def test_unfit_values_stop_the_load(spark, ansi, column, value):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        facts = player_facts(spark, data_dir("sf0.001")).limit(5).withColumn(column, F.expr(value))
        with pytest.raises(Exception, match="does not fit"):
            conform(facts, PLAYER_SEASONS).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_written_infinity_is_a_value(spark):
    facts = player_facts(spark, data_dir("sf0.001")).limit(1).withColumn("pts", F.lit("-Infinity"))
    assert conform(facts, PLAYER_SEASONS).first()["pts"] == float("-inf")


@pytest.mark.parametrize("names", [["A", "A"], ["A", None]])
def test_bad_keys_stop_a_write(spark, names):
    rows = spark.createDataFrame([(n, 1996) for n in names], "player_name string, current_season int")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    with pytest.raises(Exception):
        write_checked(rows, players.SNAPSHOT_KEY, lambda d: d.write.parquet(out), "players")
    assert not path_exists(spark, out)


def test_rebuild_leaves_out_versions_that_end_after_the_load(spark):
    kind = "actor string, actorid string, quality_class string, is_active boolean, start_year int, end_year int, current_year int"
    stored = spark.createDataFrame([("A", "a", "good", True, 2010, 2012, 2018), ("A", "a", "bad", True, 2019, 2020, 2018)], kind)
    snapshot = stored.limit(0).select("actor", "actorid", "quality_class", "is_active")
    got = scd.scd2_rebuild(stored, snapshot, ACTOR_DIMENSION, 2019)
    assert [(r["start_year"], r["end_year"]) for r in got.collect()] == [(2010, 2012)]


def test_reading_a_table_without_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    write_partitions(spark.createDataFrame([], PLAYERS), out, "current_season")
    assert players.read_snapshots(spark, out).count() == 0
