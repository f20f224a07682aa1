"""Order-free comparison of result rows from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("procedure_log", "care_events", "scoring_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    """Comparable form of a value; floats stay floats (compared with a tolerance later)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def _signature(row) -> tuple:
    return tuple(None if _is_float(v) else v for v in row)


def _close(a, b, rel: float) -> bool:
    if _is_float(a) or _is_float(b):
        return isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, rel: float = 1e-9, label: str = "") -> None:
    """Same multiset of rows; floats may differ by a relative ``rel``."""
    a, e = normalize(actual), normalize(expected)
    groups: dict[tuple, list[list[tuple]]] = {}
    for row in a:
        groups.setdefault(_signature(row), [[], []])[0].append(row)
    for row in e:
        groups.setdefault(_signature(row), [[], []])[1].append(row)
    problems = []
    for sig, (got, want) in groups.items():
        def key(r):
            return tuple((0, x) if isinstance(x, float) else (1, str(x)) for x in r)

        got, want = sorted(got, key=key), sorted(want, key=key)
        if len(got) != len(want) or not all(
            all(_close(x, y, rel) for x, y in zip(g, w)) for g, w in zip(got, want)
        ):
            problems.append((got[:3], want[:3]))
    if problems or len(a) != len(e):
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; {len(problems)} mismatching groups, e.g.\n"
            + "\n".join(f"  got {g}\n  want {w}" for g, w in problems[:3])
        )


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9, label: str = "") -> None:
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names, f"{label}: columns {df.columns} vs {names}"
    assert_same_rows(spark_rows(df), expected, rel, label)
