"""Jobs over the player tables: season facts and cumulative player snapshots.

Each public function takes the Spark session and the folder holding the
tables and returns a DataFrame. Jobs that write (loads, clean facts,
dimensions) write under the session's checkpoint directory and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions import POINTS_BANDS, classify
from dimfold.operators import cumulative as cum
from dimfold.operators import history as hist
from dimfold.operators import scd
from dimfold.operators.dealing import parts_for
from dimfold.operators.maintenance import backfill_column
from dimfold.operators.facts import fact_status, late_rows, period_close_times
from dimfold.operators.integrity import assert_unique_key, key_violations, version_problems, write_checked
from dimfold.operators.sketches import approx_quantiles
from dimfold.plans import inputs
from dimfold.schemas import PLAYER_ATTRIBUTES, PLAYER_SEASONS, PLAYERS
from dimfold.sources import conform, list_partition_values, new_location, read_partition, seed_partitions, staged, write_partitions
from dimfold.spec import PLAYER_DIMENSION

SNAPSHOT_KEY = ("player_name", "current_season")
BACKFILL_THROUGH = 2021
INCREMENT_SEASON = 2022
IMPROVERS_SEASON = 2001
STATE_SEASON = 2022


# --- raw facts -------------------------------------------------------------

def conform_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Raw season rows in the declared fact schema, by exact column name."""
    return conform(inputs.player_facts(spark, root), PLAYER_SEASONS)


def player_seasons_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(inputs.player_facts(spark, root), ["player_name", "season"])


def players_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(inputs.stored_players(spark, root), list(SNAPSHOT_KEY))


def player_facts_validation(spark: SparkSession, root: str) -> DataFrame:
    """Label every raw row kept, duplicate, superseded or invalid, and write them.

    One write partitioned by status: ``status=kept`` is the clean fact table
    (one row per player and season), the other partitions are the quarantine.
    """
    labelled = fact_status(inputs.player_facts(spark, root), ["player_name", "season"])
    out = new_location(spark, "player_facts")
    labelled.write.partitionBy("status").parquet(out)
    cols = [f.name for f in PLAYER_SEASONS.fields]
    return spark.read.parquet(out).select(*cols, "status")


def player_scoring_class(spark: SparkSession, root: str) -> DataFrame:
    facts = inputs.clean_player_facts(inputs.player_facts(spark, root))
    return facts.select("player_name", "season", "pts", classify(F.col("pts"), POINTS_BANDS).alias("scoring_class"))


def top_scorers_per_season(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    facts = inputs.clean_player_facts(inputs.player_facts(spark, root)).filter(F.col("pts").isNotNull())
    return hist.ranked_top(facts, "season", "pts", "player_name", k).select("season", "rank", "player_name", "pts")


def late_player_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived after a later season had started arriving."""
    return late_rows(inputs.player_facts(spark, root), "season", "loaded_at").select(
        "player_name", "season", "loaded_at", "opened_at"
    )


def approx_pts_quantiles(spark: SparkSession, root: str) -> DataFrame:
    facts = inputs.clean_player_facts(inputs.player_facts(spark, root))
    return approx_quantiles(facts, "season", "pts")


def next_season_slice(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the next season to load, one per player."""
    stored = inputs.stored_players(spark, root)
    facts = inputs.player_facts(spark, root)
    t = cum.next_period(stored, facts)
    if t is None:
        return facts.limit(0)
    return inputs.clean_player_facts(facts.filter(F.col("season") == t)).select(
        *[f.name for f in PLAYER_SEASONS.fields]
    )


# --- cumulative snapshots --------------------------------------------------

def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The players table at ``table``, in its declared columns; no rows when nothing was written."""
    return spark.read.schema(PLAYERS).parquet(table).select(*cum.PLAYER_COLUMNS)


def _checked_write(df: DataFrame, path: str) -> DataFrame:
    write_checked(df, SNAPSHOT_KEY, lambda d: write_partitions(d, path, "current_season"), "players")
    return read_snapshots(df.sparkSession, path)


def player_snapshot_replay(spark: SparkSession, root: str) -> DataFrame:
    """All seasons after the stored ones, in one pass, written one partition per season."""
    replay = inputs.player_replay(spark, root).replay
    out = new_location(spark, "players_replay")
    return _checked_write(replay, out).select(*cum.PLAYER_COLUMNS)


def load_next_season(spark: SparkSession, facts: DataFrame, table: str, last_period: int | None = None,
                     initial: DataFrame | None = None, facts_are_clean: bool = False) -> int | None:
    """Add the next season to the players table at ``table``; return it, or None.

    The next season is the latest committed partition + 1 (or the earliest fact
    season when the table is empty). Only that partition and that season's
    facts are read. The new partition is key-checked, then written with
    dynamic overwrite, so a rerun after a stop replaces a partial attempt.
    ``initial`` seeds an empty table.
    """
    if initial is not None:
        seed_partitions(initial.select(*cum.PLAYER_COLUMNS), table, "current_season")
    done = list_partition_values(spark, table, "current_season")
    if done:
        latest = done[-1]
        t = latest + 1
        previous = read_partition(spark, table, "current_season", latest)
    else:
        first = cum.scalar(facts, F.min("season"))
        if first is None:
            return None
        t = int(first)
        previous = spark.createDataFrame([], PLAYERS)
    if last_period is not None and t > last_period:
        return None
    incoming = conform(facts, PLAYER_SEASONS).filter(F.col("season") == t)
    if not facts_are_clean:
        incoming = inputs.clean_player_facts(incoming)
    step = cum.cumulate_step(previous, incoming, t).select(*cum.PLAYER_COLUMNS)
    write_checked(step, SNAPSHOT_KEY, lambda d: write_partitions(d, table, "current_season"), f"players season {t}")
    return t


def player_season_load(spark: SparkSession, root: str) -> DataFrame:
    """One incremental season load on top of the stored table."""
    stored = inputs.stored_players(spark, root)
    latest = cum.scalar(stored, F.max("current_season"))
    table = new_location(spark, "players_table")
    # the stored table stays where it is: a step reads only its latest season
    t = load_next_season(spark, inputs.player_facts(spark, root), table,
                         initial=stored.filter(F.col("current_season") == latest))
    return read_snapshots(spark, table).filter(F.col("current_season") == t)


def load_all_seasons(spark: SparkSession, facts: DataFrame, table: str, initial: DataFrame | None = None) -> DataFrame:
    """Repeat the season load until the last fact season; resumable.

    The facts still to load are deduplicated once and staged partitioned by
    season, so each round reads one season partition of facts and the one
    snapshot partition the previous round committed: the plan stays one step
    deep, and a restart resumes at the first season not completely written.
    """
    facts = conform(facts, PLAYER_SEASONS)
    if initial is not None:
        seed_partitions(initial.select(*cum.PLAYER_COLUMNS), table, "current_season")
    done = list_partition_values(spark, table, "current_season")
    last = cum.scalar(facts, F.max("season"))
    if last is None or done and int(last) <= done[-1]:
        return read_snapshots(spark, table)
    pending = facts if not done else facts.filter(F.col("season") > done[-1])
    staged = new_location(spark, "players_facts_by_season")
    write_partitions(inputs.clean_player_facts(pending), staged, "season")
    clean = spark.read.schema(PLAYER_SEASONS).parquet(staged)
    while load_next_season(spark, clean, table, int(last), facts_are_clean=True) is not None:
        pass
    return read_snapshots(spark, table)


def player_season_load_all(spark: SparkSession, root: str) -> DataFrame:
    table = new_location(spark, "players_table")
    return load_all_seasons(spark, inputs.player_facts(spark, root), table, inputs.stored_players(spark, root))


def on_time_facts(facts: DataFrame) -> DataFrame:
    """Facts that arrived before their season closed (before the first row of
    any later season), the ones a season-closing load counts."""
    closes = period_close_times(facts, "season", "loaded_at")
    return (
        facts.join(closes, "season", "left")
        .filter(F.col("opened_at").isNull() | (F.col("loaded_at") < F.col("opened_at")))
        .drop("opened_at")
    )


def restate_snapshots(spark: SparkSession, facts: DataFrame, table: str, stored_last: int | None) -> int | None:
    """Rebuild the players table at ``table`` from the earliest season touched
    by facts that arrived after their season had closed.

    Such facts (late rows and late corrections) were missed by the load that
    built the table. Seasons before the earliest touched one are kept; from it
    on, snapshots are replayed in one pass from the kept snapshot before it
    and all facts, and the affected partitions are replaced. Returns the
    first restated season, or None when no fact was missed.
    """
    closes = period_close_times(facts, "season", "loaded_at")
    missed = facts.join(closes, "season").filter(F.col("loaded_at") >= F.col("opened_at"))
    if stored_last is not None:
        missed = missed.filter(F.col("season") > stored_last)
    first = cum.scalar(missed, F.min("season"))
    if first is None:
        return None
    first = int(first)
    last = int(cum.scalar(facts, F.max("season")))
    start = read_partition(spark, table, "current_season", first - 1)
    later = inputs.clean_player_facts(facts.filter(F.col("season") >= first))
    restated = cum.cumulate_replay(start, later, first - 1, last)
    write_checked(restated, SNAPSHOT_KEY, lambda d: write_partitions(d, table, "current_season"), "players")
    return first


def player_snapshot_restatement(spark: SparkSession, root: str) -> DataFrame:
    """A table built from on-time facts only, then restated so history reflects
    the late and corrected facts; the seasons after the stored ones."""
    stored = inputs.stored_players(spark, root)
    facts = inputs.player_facts(spark, root)
    stored_last = cum.scalar(stored, F.max("current_season"))
    stored_last = None if stored_last is None else int(stored_last)
    last = cum.scalar(facts, F.max("season"))
    table = new_location(spark, "players_restated")
    write_partitions(stored.select(*cum.PLAYER_COLUMNS), table, "current_season")
    if last is None:
        return spark.read.parquet(table).limit(0).select(*cum.PLAYER_COLUMNS)
    pending = facts if stored_last is None else facts.filter(F.col("season") > stored_last)
    start = stored.filter(F.col("current_season") == stored_last) if stored_last is not None else stored.limit(0)
    built = cum.cumulate_replay(start, inputs.clean_player_facts(on_time_facts(pending)), stored_last, int(last))
    write_checked(built, SNAPSHOT_KEY, lambda d: write_partitions(d, table, "current_season"), "players")
    restate_snapshots(spark, facts, table, stored_last)
    out = spark.read.parquet(table).select(*cum.PLAYER_COLUMNS)
    return out if stored_last is None else out.filter(F.col("current_season") > stored_last)


def player_state_2022(spark: SparkSession, root: str) -> DataFrame:
    r = inputs.player_replay(spark, root).snapshots
    return r.filter(F.col("current_season") == STATE_SEASON).select(
        "player_name", "current_season", "scoring_class", "is_active"
    )


def player_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    return inputs.player_replay(spark, root).replay.select("player_name", "current_season", *PLAYER_ATTRIBUTES)


def player_seasons_since(spark: SparkSession, root: str) -> DataFrame:
    return cum.seasons_since(inputs.player_replay(spark, root).snapshots)


def player_activity_flags(spark: SparkSession, root: str) -> DataFrame:
    return cum.activity_flags(inputs.player_replay(spark, root).snapshots)


def season_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return (
        inputs.player_replay(spark, root).snapshots.groupBy("current_season", "scoring_class", "is_active")
        .agg(F.count(F.lit(1)).alias("n_players"))
    )


def retired_players(spark: SparkSession, root: str, idle: int = 3) -> DataFrame:
    last = inputs.player_replay(spark, root).last_season
    return last.filter(F.col("years_since_last_season") >= idle).select(
        "player_name",
        (F.col("current_season") - F.col("years_since_last_season")).cast("int").alias("last_played"),
        "years_since_last_season",
        "scoring_class",
    )


def players_is_active_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Add ``is_active`` if missing and set it from recency; rewrite the table."""
    since = F.col("years_since_last_season")
    updated = backfill_column(
        inputs.stored_players(spark, root), "is_active", T.BooleanType(),
        [(since == 0, F.lit(True)), (since != 0, F.lit(False))],
    ).select(*[f.name for f in PLAYERS.fields])
    out = new_location(spark, "players_active")
    write_partitions(updated, out, "current_season")
    return spark.read.schema(PLAYERS).parquet(out).select(*[f.name for f in PLAYERS.fields])


# --- history queries -------------------------------------------------------

def player_history_items(spark: SparkSession, root: str) -> DataFrame:
    return hist.explode_history(inputs.stored_players(spark, root))


def player_history_latest(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_latest(inputs.stored_players(spark, root))


def player_history_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_endpoints(inputs.stored_players(spark, root))


def player_top_improvers(spark: SparkSession, root: str) -> DataFrame:
    replay = inputs.player_replay(spark, root, through=IMPROVERS_SEASON).replay
    return hist.top_improvers(replay, IMPROVERS_SEASON)


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return hist.career_summary(inputs.player_replay(spark, root).last_season)


def player_comebacks(spark: SparkSession, root: str) -> DataFrame:
    return hist.comebacks(inputs.player_replay(spark, root).last_season)


def class_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return hist.class_transitions(inputs.player_replay(spark, root).last_season)


# --- type-2 dimension ------------------------------------------------------

def _states(spark: SparkSession, root: str, parts: int | None = None) -> DataFrame:
    """Tracked state of every snapshot; the history arrays are pruned away.

    Jobs that read it twice (versions and one season) plan the same subtree
    twice, and Spark reuses its shuffles.
    """
    return inputs.player_replay(spark, root, parts=parts).snapshots.select(
        "player_name", "scoring_class", "is_active", "current_season"
    )


def _backfill(spark: SparkSession, root: str, shared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Snapshot states and the versions backfilled from them.

    With ``shared`` the states are checkpointed first (written once under the
    checkpoint directory), so a job that reads them twice does not replay the
    snapshots twice. Both the replay and the states are dealt by player.
    """
    parts = parts_for(inputs.player_facts(spark, root)) if shared else None
    states = _states(spark, root, parts)
    if shared:
        states = states.checkpoint().repartition(parts, "player_name")
    return states, scd.scd2_backfill(states, PLAYER_DIMENSION, BACKFILL_THROUGH)


def player_change_flags(spark: SparkSession, root: str) -> DataFrame:
    s = inputs.player_replay(spark, root).snapshots.filter(F.col("current_season") <= BACKFILL_THROUGH)
    return scd.flag_changes(s.select(*SNAPSHOT_KEY, "scoring_class", "is_active"), PLAYER_DIMENSION)


def player_streak_ids(spark: SparkSession, root: str) -> DataFrame:
    flagged = player_change_flags(spark, root)
    return scd.number_streaks(flagged, PLAYER_DIMENSION).select(
        *SNAPSHOT_KEY, "change_indicator", "streak_identifier"
    )


def player_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Versions through 2021, key-checked and written to a new location."""
    _, versions = _backfill(spark, root)
    out = new_location(spark, "players_scd")
    write_checked(versions, ["player_name", "start_season"], lambda d: d.write.parquet(out), "players_scd")
    return spark.read.parquet(out)


def player_scd_increment(spark: SparkSession, root: str) -> DataFrame:
    states, versions = _backfill(spark, root, shared=True)
    season = states.filter(F.col("current_season") == INCREMENT_SEASON)
    return scd.scd2_rebuild(versions, season, PLAYER_DIMENSION, INCREMENT_SEASON)


def player_scd_increment_as_written(spark: SparkSession, root: str) -> DataFrame:
    states, versions = _backfill(spark, root, shared=True)
    season = states.filter(F.col("current_season") == INCREMENT_SEASON)
    return scd.scd2_rebuild_as_written(versions, season, PLAYER_DIMENSION, INCREMENT_SEASON)


def player_class_as_of(spark: SparkSession, root: str) -> DataFrame:
    _, versions = _backfill(spark, root)
    facts = inputs.clean_player_facts(inputs.player_facts(spark, root)).select("player_name", "season")
    return scd.version_as_of(facts, versions, PLAYER_DIMENSION, "season").select(
        "player_name", "season", "scoring_class", "is_active", "start_season"
    )


def player_season_entering_class(spark: SparkSession, root: str) -> DataFrame:
    """Each new-season fact with the class held entering it and the class earned."""
    r = inputs.player_replay(spark, root)
    facts = inputs.clean_player_facts(inputs.player_facts(spark, root))
    if r.start_period is not None:
        facts = facts.filter(F.col("season") > r.start_period)
    # One pass over the snapshots: each row carries the class of the row
    # for the season before it, when that row exists.
    w = Window.partitionBy("player_name").orderBy("current_season")
    prev_class = F.when(
        F.lag("current_season").over(w) == F.col("current_season") - 1, F.lag("scoring_class").over(w)
    )
    snaps = r.snapshots.select(
        "player_name",
        F.col("current_season").alias("season"),
        prev_class.alias("entering_class"),
        "scoring_class",
    )
    return (
        facts.select("player_name", "season", "pts")
        .join(snaps, ["player_name", "season"], "left")
        .select("player_name", "season", "pts", "entering_class", "scoring_class")
    )


# --- season models ---------------------------------------------------------

def _season_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Features of all snapshots, replayed and written once and dealt by player, and those of the last season."""
    from dimfold.models.features import history_features

    parts = parts_for(inputs.player_facts(spark, root))
    r = inputs.player_replay(spark, root, parts=parts)
    features = staged(history_features(r.snapshots), "season_features")
    return features.repartition(parts, "player_name"), features.filter(F.col("current_season") == F.lit(r.latest))


def player_next_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the next-class model on all snapshots; score the last season's players."""
    from dimfold.models.seasons import fit_next_class, score_next_class

    features, current = _season_features(spark, root)
    return score_next_class(fit_next_class(features), current)


def player_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the return model on idle snapshots; score every idle player at the last season."""
    from dimfold.models.seasons import fit_return, score_return

    features, current = _season_features(spark, root)
    return score_return(fit_return(features), current.filter(F.col("years_since_last_season") > 0))


# --- player dimension maintenance -------------------------------------------

CATCH_UP_FROM = 2018


def player_scd_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension backfilled through 2018, then caught up season by
    season to the last snapshot season as upserts, written as a new version.

    Only versions a season touches get its stamp, so the result is the
    backfill through the last season with each stamp equal to
    ``max(end_season, 2018)``.
    """
    from dimfold.sources import VersionedTable

    r = inputs.player_replay(spark, root)
    snaps = r.snapshots.select("player_name", "scoring_class", "is_active", "current_season").checkpoint()
    dim = VersionedTable(spark, new_location(spark, "players_scd_home"))
    dim.publish(scd.scd2_backfill(snaps, PLAYER_DIMENSION, CATCH_UP_FROM))
    current = dim.read()
    last = r.last_period if r.last_period is not None else CATCH_UP_FROM
    updated = scd.scd2_catch_up(current, snaps, PLAYER_DIMENSION, CATCH_UP_FROM + 1, last)
    published = dim.publish(updated, lambda d: assert_unique_key(d, ["player_name", "start_season"], "players_scd"))
    return published.select(*PLAYER_DIMENSION.version_columns)


def player_scd_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Version problems (inverted, overlap, gap, unsplit, bad_class) of the
    player dimension backfilled through 2021; empty when it is sound."""
    _, versions = _backfill(spark, root)
    return version_problems(
        versions, ["player_name"], ["scoring_class", "is_active"], "start_season", "end_season",
        class_column="scoring_class",
    )
