"""Running reference SQL with DuckDB and comparing it with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ambientlens.sources.schema import TABLE_NAMES


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, location: str, sql: str):
    """The Spark frame and the SQL give the same multiset of rows and the same columns."""
    cols, expected = duckdb_rows(location, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalized(actual), normalized(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return len(actual)
