"""Physical plans: no Python evaluation, no nested-loop joins over the facts,
and the dimension backfill shuffles once."""

from tables import data_dir
from dimfold.operators import films, scd
from dimfold.plans import actors, inputs, players
from dimfold.spec import PLAYER_DIMENSION


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_has_one_exchange(spark):
    snaps = inputs.stored_players(spark, data_dir("sf0.01"))
    p = plan(scd.scd2_backfill(snaps, PLAYER_DIMENSION, 1994))
    assert p.count("Exchange hashpartitioning") == 1


def test_no_python_or_nested_loops(spark):
    root = data_dir("sf0.01")
    for job in (players.player_scd_increment, players.player_class_as_of, actors.actor_class_at_credit,
                actors.actor_running_rating, actors.actor_state_2022, players.late_player_facts):
        p = plan(job(spark, root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__
        assert "CartesianProduct" not in p, job.__name__
        assert "BroadcastNestedLoopJoin" not in p, job.__name__


def test_film_lists_pruned_for_states(spark):
    root = data_dir("sf0.01")
    p = plan(actors.actor_state_2022(spark, root))
    assert "collect_list" not in p


def test_scan_reads_only_needed_columns(spark):
    root = data_dir("sf0.01")
    df = actors.actor_year_grid(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<actorid:string,year:int>" in text


def test_year_step_adds_up_each_film_list_once(spark):
    credits = inputs.actor_credits(spark, data_dir("sf0.01"))
    step = films.actor_year_step(films.film_lists(credits, hi=2021), credits, 2022)
    assert step._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
