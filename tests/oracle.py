"""Run the DuckDB SQL that states a query's result, and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "fleetveil", "plans", "sql")


def sql_names() -> list[str]:
    return sorted(os.path.splitext(os.path.basename(p))[0]
                  for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def duck_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        table = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql_text(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9) if abs(f) < 1e6 else round(f, 3)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        # A struct: its field values in field order, as Spark rows give them.
        return tuple(norm(x) for x in v.values())
    return v


def compare(spark_df, root: str, name: str):
    """(missing, extra) rows of the Spark result against the SQL."""
    cols, rows = duck_rows(root, name)
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(norm(x) for x in r) for r in rows]
    from collections import Counter
    g, w = Counter(got), Counter(want)
    return list((w - g).elements()), list((g - w).elements())
