"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples with floats rounded and NaN as null."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the named single-file tables, registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def read_sql(module_file: str, name: str) -> str:
    """A .sql file that sits beside a module."""
    return (Path(module_file).parent / f"{name}.sql").read_text()


def diff_rows(spark_rows, other_rows, digits: int = 6, show: int = 5) -> str:
    """Empty string when both multisets agree, else a short report."""
    a, b = normalize(spark_rows, digits), normalize(other_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, other {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in other: {only_b}")
