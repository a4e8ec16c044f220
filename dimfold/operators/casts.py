"""Who worked with whom: links between the entities of one event, such as the actors of a film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.operators.dealing import parts_for


def _members(credits: DataFrame) -> DataFrame:
    return credits.filter("actorid IS NOT NULL").select("filmid", "actorid").distinct()


def collaborations(credits: DataFrame) -> DataFrame:
    """Pairs of actors with a common film: number of films, first and last year.

    ``actorid_a`` is the smaller id. A film's year is the smallest on any of its rows.
    """
    parts = parts_for(credits)  # for both sides, or the joins deal them again
    years = credits.groupBy("filmid").agg(F.min("year").alias("year")).repartition(parts, "filmid")
    members = _members(credits).repartition(parts, "filmid")
    first = members.withColumnRenamed("actorid", "actorid_a").join(years, "filmid")
    return (
        first.join(members.withColumnRenamed("actorid", "actorid_b"), "filmid")
        .filter("actorid_a < actorid_b")
        .groupBy("actorid_a", "actorid_b")
        .agg(F.count(F.lit(1)).alias("n_films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )


def separation(credits: DataFrame, start: str | None = None) -> DataFrame:
    """How many common films lead from ``start`` to each actor, and the last link of a shortest chain.

    Each round goes one link further: from the actors reached last, over films
    not seen so far, to actors not reached so far. Films that were passed leave
    the rest, so the rounds together read little more than one table.
    Without ``start`` the smallest id is taken. ``steps`` is NULL for actors
    that no chain reaches, and for all if ``start`` has no film.
    """
    rest = members = _members(credits).checkpoint()
    if start is None:
        start = members.agg(F.min("actorid")).first()[0]
    unlinked = F.lit(None).cast("string")
    latest = members.filter(F.col("actorid") == start).select("actorid").distinct()
    latest = latest.select("actorid", F.lit(0).alias("steps"), unlinked.alias("via_actorid"), unlinked.alias("via_filmid"))
    reached = latest = latest.checkpoint()
    steps = 0
    while not latest.isEmpty():
        steps += 1
        films = rest.join(latest.select("actorid"), "actorid").groupBy("filmid").agg(F.min("actorid").alias("via_actorid")).checkpoint()
        latest = (
            rest.join(films, "filmid")
            .join(reached.select("actorid"), "actorid", "left_anti")
            .groupBy("actorid")
            .agg(F.min(F.struct("via_actorid", "filmid")).alias("via"))
            .select("actorid", F.lit(steps).alias("steps"), "via.via_actorid", F.col("via.filmid").alias("via_filmid"))
            .checkpoint()
        )
        rest = rest.join(films, "filmid", "left_anti").checkpoint()
        reached = reached.union(latest).checkpoint()
    return members.select("actorid").distinct().join(reached, "actorid", "left")
