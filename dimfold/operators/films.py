"""Cumulative actor snapshots from many-per-year film credits.

Credits are first reduced to one row per actor and year (sum and count of the
exact ratings, credit count). That aggregation combines map-side, so an actor
holding a large share of all credits (an "uncredited ensemble" id, say) is
spread over its years before any shuffle. One window over the yearly rows then
computes running totals, and ``explode(sequence(...))`` fills the years without
credits.

An actor's films are sorted into one list, of which each year's running list is
the first part. Written out, those lists repeat every earlier credit in every
later year, so their size grows with the square of a career. Very long
ones are written year by year; jobs that only need the mean, class, activity or
film count use ``with_films=False`` and never build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions import RATING_BANDS, classify_mean, last_item, six_digit_decimal
from dimfold.schemas import ACTORS, FILM
from dimfold.sources import write_partitions

FIRST_YEAR = 1970
LAST_YEAR = 2022
FILMS_TYPE = T.ArrayType(FILM)
#: Credits from which an actor's running lists are written one year at a time.
LONG_LIST = 100_000


def film_item(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{f.name}").cast(f.dataType).alias(f.name) for f in FILM.fields])


def credits_with_id(credits: DataFrame) -> DataFrame:
    """Credits that name an actor id; an actor is an id, never a name."""
    return credits.filter(F.col("actorid").isNotNull())


def yearly_credits(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                   counted_in: str | None = None) -> DataFrame:
    """One row per actor id and year bucket from ``credits``.

    ``counted_in`` names a column with the year from which a credit counts, if
    that is not its film year; ``active_year`` then keeps the latest film year.

    Credits before ``lo`` fall into the ``lo`` bucket but contribute nothing
    except the actor's existence (an actor first seen before the span starts
    at ``lo`` with an empty history); credits after ``hi`` are ignored.
    """
    c = credits_with_id(credits).filter(F.col("year") <= hi)
    in_span = F.col("year") >= lo
    rating = six_digit_decimal(F.col("rating"))
    aggs = [
        F.min("actor").alias("actor"),
        F.count(F.when(in_span, F.lit(1))).alias("n_credits"),
        F.sum(F.when(in_span, rating)).alias("rating_sum"),
        F.count(F.when(in_span, F.col("rating"))).alias("rating_count"),
    ]
    if counted_in:
        aggs.append(F.max(F.when(in_span, F.col("year"))).alias("active_year"))
    return c.groupBy("actorid", F.greatest(F.col(counted_in or "year"), F.lit(lo)).alias("year")).agg(*aggs)


def film_lists(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Each actor id with the smallest name and the sorted list of all credits of ``lo..hi``.

    Actors whose credits all lie before ``lo`` have an empty list.
    """
    credits = credits_with_id(credits).filter(F.col("year") <= hi)
    films = F.sort_array(F.collect_list(F.when(F.col("year") >= lo, film_item())))
    return credits.groupBy("actorid").agg(F.min("actor").alias("actor"), films.alias("films"))


def with_running_films(rows: DataFrame, credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Add ``films``, the first ``n_films`` of the actor's list; both sides are dealt by actor alone."""
    lists = film_lists(credits, lo, hi).select("actorid", F.col("films").alias("_all"))
    films = F.slice("_all", F.lit(1), F.col("n_films").cast("int")).cast(FILMS_TYPE)
    return rows.join(lists, "actorid").withColumn("films", films).drop("_all")


def write_yearly_lists(rows: DataFrame, credits: DataFrame, period: str, path: str, stage: str,
                       lo: int = FIRST_YEAR, hi: int = LAST_YEAR, long_list: int = LONG_LIST) -> None:
    """Write ``rows`` (one per actor and year) with their running lists, partitioned by ``period``.

    Lists of more than ``long_list`` credits are too large to be sorted by year
    or buffered side by side. They are stored whole under ``stage``, and each
    year is then a scan that cuts them, so a task holds one year's list at a time.
    """
    last = rows.filter((F.col(period) == hi) & (F.col("n_films") > long_list))
    ids = [r[0] for r in last.select("actorid").collect()]
    long = F.col("actorid").isin(ids)
    usual = with_running_films(rows.filter(~long), credits.filter(~long), lo, hi)
    write_partitions(usual.drop("n_films"), path, period)
    if not ids:
        return
    film_lists(credits.filter(long), lo, hi).select("actorid", "films").write.parquet(f"{stage}/lists")
    rows.filter(long).write.parquet(f"{stage}/rows")
    lists, rows = (rows.sparkSession.read.parquet(f"{stage}/{part}") for part in ("lists", "rows"))
    for year in range(lo, hi + 1):
        films = F.slice("films", F.lit(1), F.col("n_films").cast("int"))
        of_year = lists.join(F.broadcast(rows.filter(F.col(period) == year)), "actorid").withColumn("films", films)
        of_year.drop("n_films", period).write.mode("append").parquet(f"{path}/{period}={year}")


def running_state(yearly: DataFrame, hi: int = LAST_YEAR, since: int | None = None) -> DataFrame:
    """Dense actor-year rows with rating totals and activity; only years from ``since`` if given.

    Columns: actor, actorid, year, rating_sum, rating_count, n_films, last_credit_year.
    """
    w = Window.partitionBy("actorid").orderBy("year")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("actorid")
    active = F.col("active_year") if "active_year" in yearly.columns else F.when(F.col("n_credits") > 0, F.col("year"))
    cols = [
        F.min("actor").over(whole).alias("actor"),
        F.col("actorid"),
        F.col("year").alias("_from"),
        F.coalesce(F.lead("year").over(w) - 1, F.lit(hi)).alias("_to"),
        F.sum("rating_sum").over(upto).alias("rating_sum"),
        F.sum("rating_count").over(upto).alias("rating_count"),
        F.sum("n_credits").over(upto).alias("n_films"),
        F.max(active).over(upto).alias("last_credit_year"),
    ]
    folded = yearly.select(*cols)
    if since is not None:
        folded = folded.filter(F.col("_to") >= since).withColumn("_from", F.greatest("_from", F.lit(since)))
    return folded.withColumn("year", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def _mean(total: F.Column, count: F.Column) -> F.Column:
    return F.when(count > 0, total / count)


def actor_snapshots(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                    with_films: bool = True, parts: int | None = None) -> DataFrame:
    """The actors cumulative table for ``lo..hi`` (one row per id and year).

    avg_rating is the exact mean of all in-span ratings so far (each rating
    taken to six significant digits), the class comes from that exact mean,
    and is_active says whether the latest credit is from this year (NULL while
    the history is empty). ``parts`` sets to how many partitions actors are
    dealt; otherwise Spark decides.
    """
    yearly = yearly_credits(credits, lo, hi)
    rows = snapshots_from_yearly(yearly.repartition(parts, "actorid") if parts else yearly, hi)
    if not with_films:
        return rows
    return with_running_films(rows, credits, lo, hi).select(*ACTORS.fieldNames())


def merge_yearly(parts: DataFrame) -> DataFrame:
    """Combine yearly rows of the same actor and year (from several batches)."""
    return parts.groupBy("actorid", "year").agg(
        F.min("actor").alias("actor"),
        F.sum("n_credits").alias("n_credits"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
        F.max("active_year").alias("active_year"),
    )


def snapshots_from_yearly(yearly: DataFrame, hi: int = LAST_YEAR, since: int | None = None) -> DataFrame:
    """Cumulative rows through ``hi``, without film lists, from per-actor, per-year aggregates."""
    state = running_state(yearly, hi, since)
    is_active = F.when(F.col("last_credit_year").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("last_credit_year") == F.col("year")
    )
    return state.select(
        F.col("actor"),
        F.col("actorid"),
        _mean(F.col("rating_sum"), F.col("rating_count")).cast("float").alias("avg_rating"),
        classify_mean(F.col("rating_sum"), F.col("rating_count"), RATING_BANDS).alias("quality_class"),
        is_active.alias("is_active"),
        F.col("year").cast("int").alias("current_year"),
        F.col("n_films").cast("int").alias("n_films"),
    )


def actor_state_at(credits: DataFrame, at: int, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """The rows of the actors table for one year ``at``, without the film list.

    Equal to ``actor_snapshots(...)`` filtered to ``current_year = at``, but
    computed with one grouped aggregate over the credits up to ``at`` (with
    map-side combining) instead of a running window over every year.
    """
    c = credits_with_id(credits).filter(F.col("year") <= hi)
    upto = (F.col("year") >= lo) & (F.col("year") <= at)
    rating = six_digit_decimal(F.col("rating"))
    agg = c.groupBy("actorid").agg(
        F.min("actor").alias("actor"),
        F.min("year").alias("_first"),
        F.sum(F.when(upto, rating)).alias("rating_sum"),
        F.count(F.when(upto, F.col("rating"))).alias("rating_count"),
        F.count(F.when(upto, F.lit(1))).alias("n_films"),
        F.max(F.when(upto, F.col("year"))).alias("last_credit_year"),
    )
    is_active = F.when(F.col("last_credit_year").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("last_credit_year") == at
    )
    return agg.filter((F.col("_first") <= at) & F.lit(lo <= at <= hi)).select(
        "actor",
        "actorid",
        _mean(F.col("rating_sum"), F.col("rating_count")).cast("float").alias("avg_rating"),
        classify_mean(F.col("rating_sum"), F.col("rating_count"), RATING_BANDS).alias("quality_class"),
        is_active.alias("is_active"),
        F.lit(at).cast("int").alias("current_year"),
        F.col("n_films").cast("int").alias("n_films"),
    )


def actor_year_grid(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One row per actor id and year from max(first credit year, lo) through hi."""
    firsts = credits_with_id(credits).groupBy("actorid").agg(F.min("year").alias("_first"))
    return firsts.filter(F.col("_first") <= hi).select(
        "actorid", F.explode(F.sequence(F.greatest("_first", F.lit(lo)), F.lit(hi))).alias("year")
    )


def film_counts(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """Number of in-span credits of every actor up to each year of the dense grid."""
    return running_state(yearly_credits(credits, lo, hi), hi).select("actorid", F.col("year").cast("int"), "n_films")


def running_rating(credits: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    state = running_state(yearly_credits(credits, lo, hi), hi)
    return state.select(
        "actorid",
        F.col("year").cast("int"),
        _mean(F.col("rating_sum"), F.col("rating_count")).cast("double").alias("avg_rating"),
        classify_mean(F.col("rating_sum"), F.col("rating_count"), RATING_BANDS).alias("quality_class"),
    )


def _film_totals(films: F.Column):
    """Exact decimal sum and count of the non-NULL ratings in a film list."""
    zero = F.lit(0).cast("decimal(38,10)")
    ratings = F.filter(F.transform(films, lambda x: x["rating"]), lambda r: r.isNotNull())
    total = F.aggregate(ratings, zero, lambda acc, r: (acc + six_digit_decimal(r)).cast("decimal(38,10)"))
    return total, F.size(ratings)


def actor_year_step(previous: DataFrame, credits: DataFrame, year: int) -> DataFrame:
    """Add ``year`` to the actors table from the previous year's rows.

    The new list is the previous list followed by the year's credits sorted by
    (film, filmid, votes, rating); mean, class and activity are recomputed
    over the whole list. The name is the smallest one recorded, as in the
    backfill, so a step and a backfill through the same year agree.
    """
    new = (
        credits_with_id(credits)
        .filter(F.col("year") == year)
        .groupBy("actorid")
        .agg(F.min("actor").alias("n_actor"), F.array_sort(F.collect_list(film_item())).alias("n_films"))
    )
    prev = previous.select(F.col("actor").alias("p_actor"), "actorid", F.col("films").alias("p_films"))
    j = prev.join(new, "actorid", "full")
    films = F.concat(
        F.coalesce(F.col("p_films"), F.array().cast(FILMS_TYPE)),
        F.coalesce(F.col("n_films"), F.array().cast(FILMS_TYPE)),
    ).cast(FILMS_TYPE)
    staged = j.select(
        F.least("p_actor", "n_actor").alias("actor"), "actorid", films.alias("films")
    )
    # columns of their own, so that mean and class do not each add up the list again
    rated = staged.select("*", *[x.alias(k) for x, k in zip(_film_totals(F.col("films")), ("_total", "_count"))])
    total, count = F.col("_total"), F.col("_count")
    last_year = last_item(F.col("films"))["year"]
    return rated.select(
        "actor",
        "actorid",
        "films",
        _mean(total, count).cast("float").alias("avg_rating"),
        classify_mean(total, count, RATING_BANDS).alias("quality_class"),
        F.when(last_year.isNull(), F.lit(None).cast("boolean")).otherwise(last_year == year).alias("is_active"),
        F.lit(year).cast("int").alias("current_year"),
    )


def cast_track_records(credits: DataFrame, lo: int = FIRST_YEAR) -> DataFrame:
    """Per film, what the members of its cast had achieved in ``lo`` up to the year before it.

    A member's record is the exact mean of all earlier ratings. Totals are kept
    per actor and year, so an id that is in every film costs a row for each
    year, not for each film.
    """
    newest = F.max(F.when(F.col("rating").isNotNull(), F.struct("loaded_at", "rating")))
    films = credits.groupBy("filmid").agg(F.min("year").alias("year"), newest["rating"].alias("rating"))
    cast = credits_with_id(credits).select("filmid", "actorid").distinct().join(films.select("filmid", "year"), "filmid")
    rating = six_digit_decimal(F.col("rating"))
    counted = credits_with_id(credits).filter(F.col("year") >= lo).groupBy("actorid", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum(rating).alias("total")
    )
    asked = cast.select("actorid", "year", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("rated"),
                        F.lit(0).cast(counted.schema["total"].dataType).alias("total")).distinct()
    yearly = counted.unionByName(asked).groupBy("actorid", "year").agg(*[F.sum(c).alias(c) for c in ("n", "rated", "total")])
    earlier = Window.partitionBy("actorid").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = yearly.select("actorid", "year", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "rated", "total")])
    record = F.when(F.col("rated") > 0, F.col("total").cast("double") / F.col("rated"))
    members = cast.join(before, ["actorid", "year"]).groupBy("filmid").agg(
        F.count(F.lit(1)).alias("n_cast"),
        F.count(F.when(F.col("n") == 0, 1)).alias("n_newcomers"),
        F.count(F.when((F.col("rated") > 0) & (F.col("total") > 8 * F.col("rated")), 1)).alias("n_stars"),
        F.avg(record).alias("mean_record"),
        F.max(record).alias("best_record"),
    )
    return films.join(members, "filmid", "left").fillna(0, ["n_cast", "n_newcomers", "n_stars"])
