"""Small input tables built row by row for tests.

All values here are made up for the tests; they only mimic the shapes of the
real tables.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ambientlens.sources.schema import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(text: str) -> Decimal:
    return Decimal(text)


def write_tables(spark, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every declared table under ``folder``; tables not given are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = rows.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in records]
        df = spark.createDataFrame(tuples, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
