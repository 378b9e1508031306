"""Run reference SQL in DuckDB and compare it with a Spark result as a
multiset of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, sql: str, allow_empty: bool = False) -> None:
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = list((b - a).items())[:10]
        extra = list((a - b).items())[:10]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} sql rows\n"
            f"missing from spark: {missing}\nextra in spark: {extra}")
    assert allow_empty or len(got) > 0, "empty result"
