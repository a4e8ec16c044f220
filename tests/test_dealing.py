"""Jobs over large groups deal their rows to more tasks as the tables grow."""

import re

import pytest

from tables import data_dir
from dimfold.operators import dealing
from dimfold.plans import actors, inputs, players


def dealt_to(df) -> set[int]:
    """Numbers of partitions that the plan of ``df`` fixes."""
    return {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())}


@pytest.mark.parametrize("job, table", [
    (players.player_scd_increment_as_written, "player_seasons"),
    (players.player_scd_increment, "player_seasons"),
    (actors.film_cast_summary, "actor_films"),
    (actors.actor_year_stats, "actor_films"),
    (actors.actor_collaborations, "actor_films"),
])
def test_tasks_follow_the_rows(spark, monkeypatch, job, table):
    monkeypatch.setattr(dealing, "TASK_ROWS", 50)
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/{table}.parquet").count()
    assert dealt_to(job(spark, root)) == {-(-rows // 50)} and rows > 500


def test_replay_deals_facts_and_players(spark):
    root = data_dir("sf0.001")
    dealt = inputs.player_replay(spark, root, parts=7).snapshots
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r", 7\), REPARTITION_BY_NUM", plan)) == 2
    assert dealt.exceptAll(inputs.player_replay(spark, root).snapshots).count() == 0
