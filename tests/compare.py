"""Comparison of a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

HELPDESK = ("workorder", "workorderstates", "workorder_queue", "workorder_fields",
            "workorderhistory", "workorderhistorydiff", "taskdetails", "sduser",
            "categorydefinition", "holidaydefinition", "sladefinition")


def duck(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in HELPDESK:
        f = os.path.join(path, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, path: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows as a multiset (or list when ordered)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, exp_rows = duck(path, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    exp = [tuple(_norm(v) for v in r) for r in exp_rows]
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:5]
    return len(got)
