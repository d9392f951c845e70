"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

from asset_ledger.sources.tables import table_path

VIEWS = ["workspaces", "audit_log", "listing_pages", "dashboard_state", "alert_rules",
         "alert_evaluations"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``root`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return ("f", float(f"{f:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        # Structs and maps alike compare as their sorted (key, value) pairs.
        return tuple(sorted((str(k), str(norm(x))) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description of the difference."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark={sum(a.values())} duckdb={sum(b.values())} "
             f"only_spark={sum(only_a.values())} only_duckdb={sum(only_b.values())}"]
    lines += ["  S " + repr(r)[:400] for r in list(only_a)[:limit]]
    lines += ["  D " + repr(r)[:400] for r in list(only_b)[:limit]]
    return "\n".join(lines)
