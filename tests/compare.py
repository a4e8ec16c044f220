"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("player_seasons", "players", "actor_films", "actors_scd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 4):
    """A hashable, tolerance-rounded form of a value (rows, structs, lists)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float | Decimal):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, list | tuple):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())


def _close(x, y, rel: float = 1e-5) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=2e-4)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(i, j, rel) for i, j in zip(x, y))
    return x == y


def same(a: Counter, b: Counter) -> bool:
    """Equal multisets, allowing floats that fall on either side of a rounding edge."""
    if a == b:
        return True
    left, right = list((a - b).elements()), list((b - a).elements())
    if len(left) != len(right) or len(left) > 2000:
        return False
    unmatched = right[:]
    for row in left:
        for i, other in enumerate(unmatched):
            if _close(row, other):
                del unmatched[i]
                break
        else:
            return False
    return True


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
