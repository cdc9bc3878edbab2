"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("movies", "ratings", "awards", "genres")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, digits) + 0.0)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, digits) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x, digits) for x in v))
    return ("s", str(v))


def normalized(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def _close(a, b, tol: float) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return False


def diff(spark_rows, oracle_rows, digits: int = 6, tol: float = 1e-9) -> list:
    """Rows present in one multiset and not the other (at most a few).

    Rows are matched after sorting on values rounded to ``digits`` places;
    floats then compare with relative tolerance ``tol``, so two engines
    that add the same numbers in a different order still agree.
    """
    a = sorted((tuple(_norm(v, 15) for v in r) for r in spark_rows), key=lambda r: repr(tuple(_coarse(x, digits) for x in r)))
    b = sorted((tuple(_norm(v, 15) for v in r) for r in oracle_rows), key=lambda r: repr(tuple(_coarse(x, digits) for x in r)))
    if len(a) == len(b) and all(len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y)) for x, y in zip(a, b)):
        return []
    from collections import Counter

    ca, cb = Counter(normalized(spark_rows, digits)), Counter(normalized(oracle_rows, digits))
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return [("spark_only", only_a), ("oracle_only", only_b), ("counts", len(a), len(b))]


def _coarse(v, digits: int):
    if v[0] == "f":
        return ("f", round(v[1], max(0, digits - 2)))
    if v[0] == "l":
        return ("l", tuple(_coarse(x, digits) for x in v[1]))
    return v
