"""Jobs over the actor tables: raw film credits, the actors cumulative table
and the stored type-2 actor dimension.

Each public function takes the Spark session and the folder holding the
tables and returns a DataFrame; loads write under the session's checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.operators import casts
from dimfold.operators import films as fm
from dimfold.operators import scd
from dimfold.operators.dealing import parts_for
from dimfold.operators.facts import span_status
from dimfold.operators.integrity import key_violations, version_problems, write_checked
from dimfold.operators.sketches import approx_distinct_per, heavy_hitters
from dimfold.plans import inputs
from dimfold.schemas import ACTOR_FILMS, ACTORS, ACTORS_SCD
from dimfold.sources import new_location, write_partitions
from dimfold.sources.buckets import BucketedTable
from dimfold.spec import ACTOR_DIMENSION

ACTOR_KEY = ("actorid", "current_year")
BACKFILL_THROUGH = 2018
CATCH_UP_FIRST = 2019
CATCH_UP_LAST = 2022
MERGE_YEAR = 2019
LOAD_YEAR = 2022
HEAVY_SHARE = 0.01
DIM_COLUMNS = [f.name for f in ACTORS_SCD.fields]


# --- raw credits -----------------------------------------------------------

def actor_films_validation(spark: SparkSession, root: str) -> DataFrame:
    """Label credits kept, no_id or out_of_span; one write for each status, which sorts nothing
    (``status=kept`` is the load input, the rest the quarantine)."""
    labelled = span_status(inputs.actor_credits(spark, root), "actorid", "year", fm.FIRST_YEAR, fm.LAST_YEAR)
    out = new_location(spark, "actor_films")
    for status in ("kept", "no_id", "out_of_span"):
        labelled.filter(F.col("status") == status).drop("status").write.parquet(f"{out}/status={status}")
    return spark.read.parquet(out).select(*[f.name for f in ACTOR_FILMS.fields], "status")


def actor_credit_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(inputs.actor_credits(spark, root), ["actorid", "filmid"])


def actor_year_stats(spark: SparkSession, root: str) -> DataFrame:
    credits = inputs.actor_credits(spark, root)
    dealt = fm.credits_with_id(credits).repartition(parts_for(credits), "actorid", "year", "filmid")
    return dealt.groupBy("actorid", "year").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.countDistinct("filmid").alias("n_films"),
        F.avg("rating").alias("mean_rating"),
    )


def actor_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids with several names and names with several ids (exact text)."""
    credits = inputs.actor_credits(spark, root).select("actor", "actorid")
    pairs = credits.filter(F.col("actorid").isNotNull()).distinct()
    by_id = (
        pairs.groupBy("actorid").agg(F.count("actor").alias("n_distinct")).filter(F.col("n_distinct") > 1)
        .select(F.lit("id_many_names").alias("kind"), F.col("actorid").alias("value"), "n_distinct")
    )
    by_name = (
        pairs.groupBy("actor").agg(F.count(F.lit(1)).alias("n_distinct")).filter(F.col("n_distinct") > 1)
        .filter(F.col("actor").isNotNull())
        .select(F.lit("name_many_ids").alias("kind"), F.col("actor").alias("value"), "n_distinct")
    )
    return by_id.unionByName(by_name)


def film_cast_summary(spark: SparkSession, root: str) -> DataFrame:
    credits = inputs.actor_credits(spark, root)
    return credits.repartition(parts_for(credits), "filmid", "actorid").groupBy("filmid").agg(
        F.min("year").alias("year"),
        F.countDistinct("actorid").alias("n_actors"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("votes").alias("max_votes"),
    )


def film_cast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """What each film's cast had achieved before the film's year."""
    return fm.cast_track_records(inputs.actor_credits(spark, root)).select(
        "filmid", "year", "rating", "n_cast", "n_newcomers", "n_stars", "mean_record", "best_record"
    )


def actor_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of actors with a common film, to find lasting partnerships."""
    return casts.collaborations(inputs.actor_credits(spark, root))


def actor_separation(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """How many films apart every actor is from ``start``, the smallest id if none is given."""
    return casts.separation(inputs.actor_credits(spark, root), start)


def approx_distinct_actors_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_per(inputs.actor_credits(spark, root), "year", "actorid", "n_actors")


def approx_distinct_films_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_per(inputs.actor_credits(spark, root), "year", "filmid", "n_films")


def heavy_hitter_actors(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(inputs.actor_credits(spark, root), "actorid", HEAVY_SHARE)


# --- cumulative actors table -----------------------------------------------

def actor_year_grid(spark: SparkSession, root: str) -> DataFrame:
    return fm.actor_year_grid(inputs.actor_credits(spark, root))


def actor_running_films(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's credits up to every year, written one partition per year."""
    credits = inputs.actor_credits(spark, root)
    out = new_location(spark, "running_films")
    fm.write_yearly_lists(fm.film_counts(credits), credits, "year", out, new_location(spark, "film_lists"))
    return spark.read.parquet(out).select("actorid", "year", "films")


def actor_running_rating(spark: SparkSession, root: str) -> DataFrame:
    return fm.running_rating(inputs.actor_credits(spark, root))


def write_snapshots(credits: DataFrame, path: str, stage: str) -> None:
    """Write the actors table to ``path``, once its key has passed the check; whole film lists go to ``stage``."""
    rows = fm.actor_snapshots(credits, with_films=False)
    write_checked(rows, ACTOR_KEY, lambda d: fm.write_yearly_lists(d, credits, "current_year", path, stage), "actors", cache=False)


def actor_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The actors table 1970-2022, key-checked, written one partition per year."""
    credits = inputs.actor_credits(spark, root)
    out = new_location(spark, "actors")
    write_snapshots(credits, out, new_location(spark, "film_lists"))
    return spark.read.parquet(out).select(*[f.name for f in ACTORS.fields])


def actor_state_2022(spark: SparkSession, root: str) -> DataFrame:
    t = fm.actor_state_at(inputs.actor_credits(spark, root), fm.LAST_YEAR)
    return t.select(
        "actorid", "quality_class", "is_active", "avg_rating", "n_films"
    )


def actor_year_load(spark: SparkSession, root: str) -> DataFrame:
    """Add 2022 to the actors table from the 2021 rows and the 2022 credits."""
    credits = inputs.actor_credits(spark, root)
    previous = fm.film_lists(credits, hi=LOAD_YEAR - 1)
    step = fm.actor_year_step(previous, credits, LOAD_YEAR)
    out = new_location(spark, "actors_year")
    write_checked(step, ACTOR_KEY, lambda d: write_partitions(d, out, "current_year"), f"actors {LOAD_YEAR}", cache=False)
    return spark.read.parquet(out).select(*[f.name for f in ACTORS.fields])


# --- type-2 actor dimension ------------------------------------------------

def _states(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot state columns only: the film lists are pruned away."""
    return inputs.actor_table(spark, root, with_films=False).select(
        "actor", "actorid", "quality_class", "is_active", "current_year"
    )


def _states_at(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Snapshot state of one year, from one grouped aggregate over the credits."""
    return fm.actor_state_at(inputs.actor_credits(spark, root), year).select(
        "actor", "actorid", "quality_class", "is_active", "current_year"
    )


def actor_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    versions = scd.scd2_backfill(_states(spark, root), ACTOR_DIMENSION, BACKFILL_THROUGH)
    out = new_location(spark, "actors_scd")
    write_checked(versions, ["actorid", "start_year"], lambda d: d.write.parquet(out), "actors_scd")
    return spark.read.parquet(out).select(*DIM_COLUMNS)


def actor_dimension_table(spark: SparkSession, home: str) -> BucketedTable:
    """The actor dimension at ``home``; all versions of an actor lie in one bucket."""
    return BucketedTable(spark, home, ACTORS_SCD, ["actorid", "start_year"], by=["actorid"])


def catch_up_dimension(dimension: BucketedTable, states: DataFrame, first: int, last: int,
                       seed: DataFrame | None = None) -> DataFrame:
    """Bring an actor dimension up to ``last`` by upserting the versions that change.

    A table that does not exist yet starts as a copy of ``seed``, once that has
    passed the checks. Years at or below the latest stamp are skipped, so a
    rerun (or a restart after a stop) writes nothing new.
    """
    current = dimension.read()
    if current is None and seed is None:
        raise scd.DimensionStateError(f"no dimension under {dimension.home}")
    updates = scd.scd2_updates(seed if current is None else current, states, ACTOR_DIMENSION, first, last)
    if current is None:
        dimension.create(seed)
    dimension.upsert(updates, ["end_year", "current_year"])
    return dimension.read()


def actor_scd_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """The actor load: a copy of the stored dimension, brought up to date for 2019-2022."""
    dimension = actor_dimension_table(spark, new_location(spark, "actors_scd_home"))
    states = fm.snapshots_from_yearly(
        fm.yearly_credits(inputs.actor_credits(spark, root)), since=CATCH_UP_FIRST
    )
    return catch_up_dimension(dimension, states, CATCH_UP_FIRST, CATCH_UP_LAST, inputs.stored_actor_dimension(spark, root))


def actor_scd_merge_2019(spark: SparkSession, root: str) -> DataFrame:
    stored = inputs.stored_actor_dimension(spark, root)
    year = _states_at(spark, root, MERGE_YEAR)
    merged = scd.scd2_merge(stored, year, ACTOR_DIMENSION, MERGE_YEAR)
    out = new_location(spark, "actors_scd_merge")
    merged.write.parquet(out)
    return spark.read.parquet(out).select(*DIM_COLUMNS)


def actor_scd_rebuild_2019(spark: SparkSession, root: str) -> DataFrame:
    stored = inputs.stored_actor_dimension(spark, root)
    year = _states_at(spark, root, MERGE_YEAR)
    return scd.scd2_rebuild(stored, year, ACTOR_DIMENSION, MERGE_YEAR)


def actor_scd_diff_2019(spark: SparkSession, root: str) -> DataFrame:
    stored = inputs.stored_actor_dimension(spark, root)
    year = _states_at(spark, root, MERGE_YEAR)
    return scd.scd2_diff(scd.open_versions(stored, ACTOR_DIMENSION, MERGE_YEAR - 1), year, ACTOR_DIMENSION)


def actors_scd_split(spark: SparkSession, root: str) -> DataFrame:
    return scd.scd2_split(inputs.stored_actor_dimension(spark, root), ACTOR_DIMENSION, BACKFILL_THROUGH)


def actor_dimension_current(spark: SparkSession, root: str) -> DataFrame:
    stored = inputs.stored_actor_dimension(spark, root)
    latest = scd.latest_stamp(stored, ACTOR_DIMENSION)
    if latest is None:
        return stored.limit(0)
    return scd.open_versions(stored, ACTOR_DIMENSION, latest).select(*DIM_COLUMNS)


def actor_scd_expand(spark: SparkSession, root: str) -> DataFrame:
    return scd.expand_versions(inputs.stored_actor_dimension(spark, root), ACTOR_DIMENSION, "year")


def actors_scd_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(inputs.stored_actor_dimension(spark, root), ["actorid", "start_year"])


def scd_version_integrity(spark: SparkSession, root: str) -> DataFrame:
    return version_problems(
        inputs.stored_actor_dimension(spark, root), ["actorid"], ["quality_class", "is_active"],
        "start_year", "end_year", class_column="quality_class",
    )


def actor_class_at_credit(spark: SparkSession, root: str) -> DataFrame:
    credits = fm.credits_with_id(inputs.actor_credits(spark, root)).select("actorid", "filmid", "year")
    stored = inputs.stored_actor_dimension(spark, root)
    return scd.version_as_of(credits, stored, ACTOR_DIMENSION, "year").select(
        "actorid", "filmid", "year", "quality_class", "is_active"
    )
