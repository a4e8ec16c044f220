"""Season models: held-out players score better than naive rules."""

import pytest

from tables import data_dir
from dimfold.models.seasons import _held_out, fit_next_class, fit_return, next_class_examples, return_examples
from dimfold.plans import inputs, players
from dimfold.schemas import PLAYERS


@pytest.fixture(scope="module")
def snaps(spark):
    return inputs.player_replay(spark, data_dir("sf0.01")).snapshots.persist()


def test_next_class_beats_keeping_the_class(snaps):
    fitted = fit_next_class(snaps)
    assert fitted.holdout_accuracy >= fitted.baseline_accuracy


def test_return_model_ranks_returners_first(snaps):
    fitted = fit_return(snaps)
    assert fitted.holdout_auc > 0.7


def test_scores_cover_last_season(spark):
    root = data_dir("sf0.01")
    scored = players.player_return_model(spark, root)
    r = inputs.player_replay(spark, root)
    idle = r.last_season.filter("years_since_last_season > 0").count()
    assert scored.count() == idle
    assert scored.filter("p_return < 0 or p_return > 1").count() == 0


def test_examples_need_no_join(spark):
    """Features and labels come from the same pass over the snapshots."""
    snapshots = spark.createDataFrame([], PLAYERS)
    for examples in (next_class_examples(snapshots), return_examples(snapshots)):
        assert "Join" not in examples._jdf.queryExecution().analyzed().toString()


def test_model_query_replays_seasons_once(spark, monkeypatch):
    replays, replay = [], inputs.cumulate_replay
    monkeypatch.setattr(inputs, "cumulate_replay", lambda *a, **k: replays.append(1) or replay(*a, **k))
    scored = players.player_next_class_model(spark, data_dir("sf0.001"))
    plan = scored._jdf.queryExecution().analyzed().toString()
    assert len(replays) == 1 and "Window" not in plan and "Join" not in plan


def test_training_keeps_nothing_cached_and_holds_out_whole_players(spark, snaps):
    examples = _held_out(next_class_examples(snaps))
    assert not examples.is_cached
    again = _held_out(next_class_examples(snaps.repartition(3)))
    assert 0 < examples.filter("held_out").count() == again.filter("held_out").count() < examples.count() / 2
