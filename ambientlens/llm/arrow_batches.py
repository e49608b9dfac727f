"""Limits on the memory that Arrow batches take beside the Java heap."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs run inside hand their rows to Python in batches of about ``size`` bytes, however long the rows are.

    A batch exists several times, in Java and in Python, for every core of an executor.
    """
    before = spark.conf.get(_BYTES)
    spark.conf.set(_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BYTES, before)
