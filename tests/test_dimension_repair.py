"""Repair, drift and restatement of the actor dimension."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from dimfold.operators import timelines
from dimfold.plans import actors, inputs
from dimfold.schemas import ACTORS_SCD
from dimfold.spec import ACTOR_DIMENSION
from tables import data_dir


def repaired(df):
    return timelines.repair_versions(df, ACTOR_DIMENSION, "quality_class")


def test_overlaps_labels_and_neighbours(spark):
    rows = [
        ("A", "a", "good", True, 2000, 2009, 2018), ("B", "a", " GOOD ", None, 2004, 2004, 2017),  # one year inside
        ("C", "a", "good", True, 2010, 2012, 2016),  # joins the version before it
        ("D", "a", "bad", True, 2015, 2018, 2018),  # after a gap
        ("E", "b", "great", True, 2000, 2001, 2018), ("F", "b", "bad", True, 2005, 2004, 2018),  # can't be mended
    ]
    stored = spark.createDataFrame(rows, ACTORS_SCD)
    good, bad = timelines.split_repairable(stored, ACTOR_DIMENSION, "quality_class")
    assert sorted(r["actor"] for r in bad.collect()) == ["E", "F"]
    got = sorted(map(tuple, repaired(good).collect()), key=lambda r: r[4])
    assert got == [
        ("A", "a", "good", True, 2000, 2003, 2018), ("B", "a", "good", None, 2004, 2004, 2017),
        ("A", "a", "good", True, 2005, 2012, 2016), ("D", "a", "bad", True, 2015, 2018, 2018),
    ]


def test_drift_of_a_fresh_dimension(spark):
    root = data_dir("sf0.001")
    states = inputs.actor_table(spark, root, with_films=False).checkpoint()
    fresh = actors.actor_scd_backfill(spark, root)
    assert timelines.drift(fresh, states, ACTOR_DIMENSION, 2018).count() == 0
    one = fresh.filter("start_year + 2 <= end_year AND is_active IS NOT NULL").orderBy("actorid", "start_year").first()
    hit = (F.col("actorid") == one["actorid"]) & (F.col("start_year") == one["start_year"])
    planted = fresh.withColumn("is_active", F.when(hit, F.lit(None)).otherwise(F.col("is_active")))
    found = timelines.drift(planted, states, ACTOR_DIMENSION, 2018).collect()
    assert [(r["actorid"], r["_from"], r["_to"], r["stored_is_active"], r["rebuilt_is_active"]) for r in found] == [
        (one["actorid"], one["start_year"], one["end_year"], None, one["is_active"])
    ]
