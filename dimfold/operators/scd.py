"""Type-2 slowly changing dimensions built from dense snapshots.

A version is a run of consecutive snapshots of one entity with equal tracked
state (NULL equals NULL), stored with inclusive ``start`` and ``end`` periods
and a ``stamp``: the period of the load that last wrote the row. A version is
open when its end and stamp both equal the latest load.

* ``scd2_backfill`` compresses snapshots into versions with one window pass.
* ``scd2_rebuild`` returns the dimension after one more period.
* ``scd2_merge`` applies one period as an upsert on (key, start).
* ``scd2_catch_up`` applies many periods at once: open versions and the new
  snapshots go through the same streak logic as the backfill, so the plan
  does not grow with the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions import any_differs
from dimfold.operators.integrity import KeyViolation, key_violations
from dimfold.spec import DimensionSpec


class DimensionStateError(RuntimeError):
    """The stored dimension breaks a rule the load relies on; nothing was written."""


def _window(spec: DimensionSpec, order: str) -> Window:
    return Window.partitionBy(*spec.key).orderBy(order)


def _all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, (x.eqNullSafe(y) for x, y in pairs))


def flag_changes(snapshots: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add ``previous_<c>`` for each tracked column and ``change_indicator``.

    The indicator is 1 when a previous row exists and any tracked value
    differs from it (NULL equals NULL, NULL differs from a value), else 0.
    """
    w = _window(spec, spec.period)
    has_prev = F.lag(spec.period).over(w).isNotNull()
    changed = any_differs([(F.col(c), F.lag(c).over(w)) for c in spec.tracked])
    return snapshots.select(
        *snapshots.columns,
        *[F.lag(c).over(w).alias(f"previous_{c}") for c in spec.tracked],
        F.when(has_prev & changed, F.lit(1)).otherwise(F.lit(0)).alias("change_indicator"),
    )


def number_streaks(flagged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add ``streak_identifier``: running sum of ``change_indicator`` (0-based)."""
    upto = _window(spec, spec.period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("streak_identifier", F.sum("change_indicator").over(upto))


def scd2_backfill(snapshots: DataFrame, spec: DimensionSpec, through: int) -> DataFrame:
    """One version per streak of equal tracked state in snapshots up to ``through``.

    The window (lag and running sum) and the grouping share one shuffle on
    the key. Label columns come from the version's first row.
    """
    s = snapshots.filter(F.col(spec.period) <= through)
    streaks = number_streaks(flag_changes(s, spec), spec)
    grouped = streaks.groupBy(*spec.key, "streak_identifier").agg(
        *[F.min_by(c, spec.period).alias(c) for c in (*spec.labels, *spec.tracked)],
        F.min(spec.period).cast("int").alias(spec.start),
        F.max(spec.period).cast("int").alias(spec.end),
    )
    return grouped.withColumn(spec.stamp, F.lit(through).cast("int")).select(*spec.version_columns)


def scd2_split(scd: DataFrame, spec: DimensionSpec, at: int) -> DataFrame:
    """Rows stamped ``at`` with ``state``: open (end = at), historical (end < at) or invalid."""
    end = F.col(spec.end)
    state = F.when(end == at, "open").when(end < at, "historical").otherwise("invalid")
    return scd.filter(F.col(spec.stamp) == at).withColumn("state", state)


def open_versions(scd: DataFrame, spec: DimensionSpec, at: int) -> DataFrame:
    return scd.filter((F.col(spec.stamp) == at) & (F.col(spec.end) == at))


def scd2_diff(open_: DataFrame, snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each snapshot row against its entity's open version: unchanged, changed or new."""
    o = open_.select(*spec.key, *[F.col(c).alias(f"_o_{c}") for c in spec.tracked],
                     F.col(spec.start).alias(f"open_{spec.start}"))
    j = snapshot.select(*spec.key, *spec.tracked).join(o, list(spec.key), "left")
    same = _all_equal([(F.col(c), F.col(f"_o_{c}")) for c in spec.tracked])
    change = (
        F.when(F.col(f"open_{spec.start}").isNull(), "new")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return j.select(*spec.key, *spec.tracked, f"open_{spec.start}", change.alias("change"))


def _version(spec: DimensionSpec, prefix: str, start: Column, end: Column) -> Column:
    return F.struct(
        *[F.col(f"{prefix}{c}").alias(c) for c in (*spec.labels, *spec.tracked)],
        start.cast("int").alias(spec.start),
        end.cast("int").alias(spec.end),
    )


def scd2_rebuild(scd: DataFrame, snapshot: DataFrame, spec: DimensionSpec, at: int) -> DataFrame:
    """The whole dimension after period ``at``, without a stamp column.

    Uses the rows stamped ``at - 1``. Historical versions pass through; each
    open version meets its entity's snapshot row in one full outer join and
    yields itself extended (same state), itself plus a new version (changed),
    or itself (no row); snapshot rows without an open version start new ones.
    """
    prior = at - 1
    stamped = scd.filter(F.col(spec.stamp) == prior)
    historical = stamped.filter(F.col(spec.end) < prior).select(
        *spec.labels, *spec.key, *spec.tracked, spec.start, spec.end
    )
    o = stamped.filter(F.col(spec.end) == prior).select(
        *spec.key,
        *[F.col(c).alias(f"_o_{c}") for c in (*spec.labels, *spec.tracked, spec.start, spec.end)],
        F.lit(True).alias("_o"),
    )
    s = snapshot.select(
        *spec.key, *[F.col(c).alias(f"_s_{c}") for c in (*spec.labels, *spec.tracked)], F.lit(True).alias("_s")
    )
    j = o.join(s, list(spec.key), "full")
    has_o, has_s = F.col("_o").isNotNull(), F.col("_s").isNotNull()
    same = _all_equal([(F.col(f"_o_{c}"), F.col(f"_s_{c}")) for c in spec.tracked])
    o_end = F.when(has_s & same, F.lit(at)).otherwise(F.col(f"_o_{spec.end}"))
    rows = F.array_compact(
        F.array(
            F.when(has_o, _version(spec, "_o_", F.col(f"_o_{spec.start}"), o_end)),
            F.when(has_s & ~(has_o & same), _version(spec, "_s_", F.lit(at), F.lit(at))),
        )
    )
    out = j.select(*spec.key, F.inline(rows)).select(*spec.labels, *spec.key, *spec.tracked, spec.start, spec.end)
    return historical.unionByName(out)


def scd2_rebuild_as_written(scd: DataFrame, snapshot: DataFrame, spec: DimensionSpec, at: int) -> DataFrame:
    """The literal form of the one-period rebuild with its known faults kept.

    Its change test is ``new class <> old class OR new flag = old flag``
    (three-valued: a NULL comparison is not true), an entity passing it emits
    its open version and a new one, and unchanged open versions are dropped.
    """
    prior = at - 1
    stamped = scd.filter(F.col(spec.stamp) == prior)
    historical = stamped.filter(F.col(spec.end) < prior).select(*spec.key, *spec.tracked, spec.start, spec.end)
    o = stamped.filter(F.col(spec.end) == prior).select(
        *spec.key,
        *[F.col(c).alias(f"_o_{c}") for c in (*spec.tracked, spec.start, spec.end)],
        F.lit(True).alias("_o"),
    )
    s = snapshot.select(*spec.key, *[F.col(c).alias(f"_s_{c}") for c in spec.tracked])
    j = s.join(o, list(spec.key), "left")
    cls, flag = spec.tracked
    test = F.coalesce(
        (F.col(f"_s_{cls}") != F.col(f"_o_{cls}")) | (F.col(f"_s_{flag}") == F.col(f"_o_{flag}")),
        F.lit(False),
    )
    has_o = F.col("_o").isNotNull()

    def version(prefix: str, start: Column, end: Column) -> Column:
        return F.struct(
            *[F.col(f"{prefix}{c}").alias(c) for c in spec.tracked],
            start.cast("int").alias(spec.start),
            end.cast("int").alias(spec.end),
        )

    rows = F.when(~has_o, F.array(version("_s_", F.lit(at), F.lit(at)))).when(
        test,
        F.array(
            version("_o_", F.col(f"_o_{spec.start}"), F.col(f"_o_{spec.end}")),
            version("_s_", F.lit(at), F.lit(at)),
        ),
    ).otherwise(F.array())
    out = j.select(*spec.key, F.inline(rows)).select(*spec.key, *spec.tracked, spec.start, spec.end)
    return historical.unionByName(out)


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str], update_columns: Sequence[str],
           check_unique: bool = True) -> DataFrame:
    """Insert update rows with new keys; on a key match change only ``update_columns``.

    Planned as one full outer join on the key with presence markers. Repeated
    keys among ``updates`` are an error, as in a SQL upsert.
    """
    if check_unique and key_violations(updates, key).limit(1).count() > 0:
        raise KeyViolation(f"updates repeat the upsert key {list(key)}")
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in key],
                      F.lit(True).alias("_t"))
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in target.columns if c not in key],
                       F.lit(True).alias("_u"))
    j = t.join(u, list(key), "full")
    has_t, has_u = F.col("_t").isNotNull(), F.col("_u").isNotNull()
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in update_columns:
            cols.append(F.when(has_u, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            cols.append(F.when(has_t, F.col(f"_t_{c}")).otherwise(F.col(f"_u_{c}")).alias(c))
    return j.select(*cols)


def latest_stamp(scd: DataFrame, spec: DimensionSpec) -> int | None:
    v = scd.agg(F.max(spec.stamp).alias("m")).first()["m"]
    return None if v is None else int(v)


def _live_condition(spec: DimensionSpec, first: int, last: int) -> Column:
    """Rows a load of periods first..last can touch: the versions open at
    ``first`` and those whose start falls inside the periods (upsert conflicts)."""
    prior = first - 1
    open_ = (F.col(spec.stamp) == prior) & (F.col(spec.end) == prior)
    conflict = F.col(spec.start).between(first, last)
    return F.coalesce(open_ | conflict, F.lit(False))


def scd2_merge(scd: DataFrame, snapshot: DataFrame, spec: DimensionSpec, at: int) -> DataFrame:
    """Apply period ``at`` to the dimension as an upsert on (key, start).

    A snapshot row equal to its entity's open version extends it (end and
    stamp become ``at``); any other snapshot row inserts (label, key, state,
    at, at, at), which on an existing (key, at) instead sets that row's end
    and stamp. Rows no load of ``at`` can touch pass through without a shuffle.
    Skipped when the dimension already holds a stamp ``>= at``.
    """
    latest = latest_stamp(scd, spec)
    if latest is not None and latest >= at:
        return scd
    live_cond = _live_condition(spec, at, at)
    live, frozen = scd.filter(live_cond), scd.filter(~live_cond)
    open_ = open_versions(live, spec, at - 1)
    o = open_.select(*spec.key, *[F.col(c).alias(f"_o_{c}") for c in (*spec.tracked, spec.start)])
    j = snapshot.select(*spec.labels, *spec.key, *spec.tracked).join(o, list(spec.key), "left")
    same = F.col(f"_o_{spec.start}").isNotNull() & _all_equal(
        [(F.col(c), F.col(f"_o_{c}")) for c in spec.tracked]
    )
    updates = j.select(
        *spec.labels,
        *spec.key,
        *spec.tracked,
        F.when(same, F.col(f"_o_{spec.start}")).otherwise(F.lit(at)).cast("int").alias(spec.start),
        F.lit(at).cast("int").alias(spec.end),
        F.lit(at).cast("int").alias(spec.stamp),
    ).select(*spec.version_columns)
    merged = upsert(live.select(*spec.version_columns), updates, [*spec.key, spec.start],
                    [spec.end, spec.stamp], check_unique=False)
    return frozen.select(*spec.version_columns).unionByName(merged.select(*spec.version_columns))


def check_loadable(scd: DataFrame, spec: DimensionSpec, prior: int) -> None:
    """Stop unless (key, start) is unique and no entity has two versions open at ``prior``."""
    bad = key_violations(scd, [*spec.key, spec.start]).limit(5).collect()
    if bad:
        raise DimensionStateError(f"stored dimension repeats (key, start): {bad}")
    doubles = (
        open_versions(scd, spec, prior).groupBy(*spec.key).count().filter(F.col("count") > 1).limit(5).collect()
    )
    if doubles:
        raise DimensionStateError(f"entities with two open versions at {prior}: {doubles}")


def _loading(scd: DataFrame, spec: DimensionSpec, first: int, last: int) -> int | None:
    """First period that is still to load, after checking the dimension; None when all are loaded."""
    latest = latest_stamp(scd, spec)
    begin = first if latest is None else max(first, latest + 1)
    if begin > last:
        return None
    check_loadable(scd, spec, begin - 1)
    return begin


def _has_conflicts(scd: DataFrame, spec: DimensionSpec, first: int, last: int) -> bool:
    """Whether a stored version starts inside the periods, where it would take part in the upsert."""
    return scd.filter(F.col(spec.start).between(first, last)).limit(1).count() > 0


def _one_by_one(scd: DataFrame, new: DataFrame, spec: DimensionSpec, begin: int, last: int, checkpoint: bool) -> DataFrame:
    out = scd.select(*spec.version_columns)
    for p in range(begin, last + 1):
        out = scd2_merge(out, new.filter(F.col(spec.period) == p), spec, p)
        if checkpoint:
            out = out.checkpoint()
    return out


def scd2_catch_up(scd: DataFrame, snapshots: DataFrame, spec: DimensionSpec, first: int, last: int,
                  checkpoint: bool = True) -> DataFrame:
    """Apply periods ``first..last`` in order, each as ``scd2_merge`` would.

    Periods at or below the dimension's latest stamp are skipped, so a rerun
    changes nothing. The open versions and the new snapshots are unioned and
    split into streaks (a change of state or a missing period breaks one);
    a streak led by an open version extends it, any other becomes a new
    version stamped with its last period. When a stored version already
    starts inside the periods, the periods are applied one by one instead,
    since such a row would take part in the upsert.
    """
    begin = _loading(scd, spec, first, last)
    if begin is None:
        return scd.select(*spec.version_columns)
    new = snapshots.filter(F.col(spec.period).between(begin, last))
    if _has_conflicts(scd, spec, begin, last):
        return _one_by_one(scd, new, spec, begin, last, checkpoint)
    frozen = scd.filter(~_live_condition(spec, begin, last)).select(*spec.version_columns)
    return frozen.unionByName(_continued(scd, new, spec, begin).select(*spec.version_columns))


def scd2_updates(scd: DataFrame, snapshots: DataFrame, spec: DimensionSpec, first: int, last: int) -> DataFrame:
    """The versions that ``scd2_catch_up`` adds or extends, to be upserted on (key, start).

    Checks the dimension like the catch-up does; no rows when all periods are loaded.
    """
    begin = _loading(scd, spec, first, last)
    if begin is None:
        return scd.limit(0).select(*spec.version_columns)
    new = snapshots.filter(F.col(spec.period).between(begin, last))
    if _has_conflicts(scd, spec, begin, last):
        return _one_by_one(scd, new, spec, begin, last, True).exceptAll(scd.select(*spec.version_columns))
    return _continued(scd, new, spec, begin).filter("_changed").select(*spec.version_columns)


def _continued(scd: DataFrame, new: DataFrame, spec: DimensionSpec, begin: int) -> DataFrame:
    """Open versions and ``new`` snapshots as versions; ``_changed`` marks those added or extended."""
    open_ = open_versions(scd, spec, begin - 1)
    carried = (*spec.labels, *spec.tracked)
    o = open_.select(
        *spec.key,
        *carried,
        F.lit(begin - 1).cast("int").alias("_p"),
        F.col(spec.start).alias("_start"),
        F.col(spec.end).alias("_end"),
        F.col(spec.stamp).alias("_stamp"),
        F.lit(True).alias("_open"),
    )
    s = new.select(
        *spec.key,
        *carried,
        F.col(spec.period).cast("int").alias("_p"),
        F.lit(None).cast("int").alias("_start"),
        F.lit(None).cast("int").alias("_end"),
        F.lit(None).cast("int").alias("_stamp"),
        F.lit(False).alias("_open"),
    )
    w = Window.partitionBy(*spec.key).orderBy("_p")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_p = F.lag("_p").over(w)
    brk = prev_p.isNull() | (F.col("_p") != prev_p + 1) | any_differs(
        [(F.col(c), F.lag(c).over(w)) for c in spec.tracked]
    )
    events = o.unionByName(s).withColumn("_brk", F.when(brk, 1).otherwise(0))
    events = events.withColumn("_streak", F.sum("_brk").over(upto))
    head = F.min_by(F.struct(*carried, "_p", "_start", "_end", "_stamp", "_open"), "_p")
    streaks = events.groupBy(*spec.key, "_streak").agg(
        head.alias("_h"), F.max("_p").alias("_last"), F.count(F.lit(1)).alias("_n")
    )

    def h(c: str) -> Column:
        return F.col(f"_h.{c}")

    led_by_open = h("_open")
    extended = led_by_open & (F.col("_n") > 1)
    return streaks.select(
        *[h(c).alias(c) for c in spec.labels],
        *spec.key,
        *[h(c).alias(c) for c in spec.tracked],
        F.when(led_by_open, h("_start")).otherwise(h("_p")).cast("int").alias(spec.start),
        F.when(extended | ~led_by_open, F.col("_last")).otherwise(h("_end")).cast("int").alias(spec.end),
        F.when(extended | ~led_by_open, F.col("_last")).otherwise(h("_stamp")).cast("int").alias(spec.stamp),
        (extended | ~led_by_open).alias("_changed"),
    )


def version_changes(before: DataFrame, after: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions added, removed or altered between two dimensions, by (key, start).

    A version is altered when its tracked state or its end differs (NULL equals
    only NULL); labels and stamps don't matter. The ``old_`` columns are NULL
    for an added version, the ``new_`` ones for a removed one.
    """
    compared = [*spec.tracked, spec.end]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*spec.key, spec.start, *[F.col(c).alias(f"{name}_{c}") for c in compared], F.lit(True).alias(f"_{name}"))

    both = side(before, "old").join(side(after, "new"), [*spec.key, spec.start], "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(
        any_differs([(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in compared]), "altered"
    )
    columns = [f"{name}_{c}" for name in ("old", "new") for c in compared]
    return both.select(*spec.key, spec.start, change.alias("change"), *columns).filter("change IS NOT NULL")


def expand_versions(scd: DataFrame, spec: DimensionSpec, period_name: str) -> DataFrame:
    """One row per period covered by each version (inverted versions give none)."""
    return scd.filter(F.col(spec.start) <= F.col(spec.end)).select(
        *spec.key,
        F.explode(F.sequence(spec.start, spec.end)).alias(period_name),
        spec.start,
        *spec.tracked,
    )


def version_as_of(facts: DataFrame, scd: DataFrame, spec: DimensionSpec, fact_period: str) -> DataFrame:
    """Attach to each fact the version covering its period (largest start wins).

    Versions are expanded to one row per (key, period) and reduced to the
    winning version, so the lookup is an equi-join on (key, period): a hot key
    is spread over its periods instead of meeting all its versions in one task.
    """
    covering = (
        expand_versions(scd, spec, fact_period)
        .groupBy(*spec.key, fact_period)
        .agg(F.max_by(F.struct(*spec.tracked, spec.start), spec.start).alias("_v"))
        .select(*spec.key, fact_period, *[F.col(f"_v.{c}").alias(c) for c in (*spec.tracked, spec.start)])
    )
    return facts.join(covering, [*spec.key, fact_period], "left")
