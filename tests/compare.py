"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from cohortlab.sources.tables import INPUT_SCHEMAS


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _exact_part(row):
    return tuple("<float>" if isinstance(x, float) else x for x in row)


def _key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0) for x in _exact_part(row))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(left, right) -> bool:
    """Whether two lists of rows are equal in any order, floats to a relative 1e-9."""
    a, b = normalized(left), normalized(right)
    return len(a) == len(b) and all(_close(x, y) for r, q in zip(a, b) for x, y in zip(r, q, strict=True))


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the reference SQL, as readable lines (empty if equal).

    Rows are matched on their non-float values; floats must agree to a
    relative 1e-9, since the engines may sum in a different order.
    """
    problems = []
    ref_cols, ref_rows = duckdb_rows(data_dir, sql)
    cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {cols} vs {ref_cols}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(ref_rows)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs reference {len(want)}")
    for g, w in zip(got, want):
        if len(problems) >= limit:
            break
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"result {g}\n   reference {w}")
    return problems
