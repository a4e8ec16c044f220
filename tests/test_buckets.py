"""A bucketed table rewrites only the buckets that a load changes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from dimfold.operators.integrity import KeyViolation
from dimfold.plans import actors, inputs
from tables import data_dir


@pytest.fixture
def dimension(spark):
    home = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = actors.actor_dimension_table(spark, home)
    table.create(inputs.stored_actor_dimension(spark, data_dir("sf0.001")))
    return table


def files(table):
    return {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}


def test_small_update_leaves_other_buckets_alone(spark, dimension):
    before, old = files(dimension), spark_rows(dimension.read())
    one = dimension.read().filter("end_year = 2018").orderBy("actorid", "start_year").limit(1).toPandas()
    update = dimension.read().filter((F.col("actorid") == one.actorid[0]) & (F.col("start_year") == int(one.start_year[0])))
    update = update.withColumn("end_year", F.lit(2019)).withColumn("current_year", F.lit(2019)).withColumn("actor", F.lit("other"))
    new = spark.createDataFrame([("New", "a-new", "good", True, 2019, 2019, 2019)], dimension.schema)
    updates = update.union(new)
    touched = dimension.upsert(updates, ["end_year", "current_year"])
    after = files(dimension)
    assert 1 <= len(touched) <= 2 and len(before - after) <= 2 and len(before & after) >= len(before) - 2
    gained, lost = spark_rows(dimension.read()) - old, old - spark_rows(dimension.read())
    assert len(gained) == 2 and len(lost) == 1
    assert {r[0] for r in gained} == {one.actor[0], "New"}  # the label of an existing row stays
    assert dimension.upsert(updates, ["end_year", "current_year"]) == []
    assert files(dimension) == after


def test_repeated_keys_and_late_writers_change_nothing(spark, dimension):
    before = files(dimension)
    twice = spark.createDataFrame([("N", "n", "good", True, 2019, 2019, 2019)] * 2, dimension.schema)
    with pytest.raises(KeyViolation):
        dimension.upsert(twice, ["end_year"])

    def slow(rows):
        dimension.upsert(twice.limit(1), ["end_year"])
        return rows

    with pytest.raises(Exception):
        dimension.rewrite(twice, slow)
    assert len(before - files(dimension)) <= 1


def test_catch_up_can_be_run_again(spark):
    root, home = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = actors.actor_dimension_table(spark, home)
    stored, states = inputs.stored_actor_dimension(spark, root), inputs.actor_table(spark, root, with_films=False)
    table.create(stored)  # as left by a load that stopped after copying
    first = spark_rows(actors.catch_up_dimension(table, states, 2019, 2022, stored))
    written = files(table)
    assert first == spark_rows(actors.actor_scd_catch_up(spark, root))
    assert first == spark_rows(actors.catch_up_dimension(table, states, 2019, 2022, stored)) and files(table) == written
