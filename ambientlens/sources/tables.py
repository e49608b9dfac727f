"""Reading the input tables with their declared schemas.

A :class:`Tables` bundle resolves each table name to a Parquet path under one
location and reads it lazily.  The file's schema is checked against the
declared one (a missing column or a changed type fails the load), and the
columns are selected in declared order, so Catalyst can prune whatever a
report does not use and push its filters into the scan.
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored schema does not match its declared schema."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (``<location>/<name>.parquet``)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or typed differently."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table and project it to its declared schema."""
    declared = schema or SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever storage the session reaches."""
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class Tables:
    """Lazily loaded input tables under one location.

    ``overrides`` maps a table name to a DataFrame to use instead of the file,
    which lets a job run the reports over an already cleaned or current table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.location, name), name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.location, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this bundle with ``name`` replaced by ``df``."""
        other = Tables(self.spark, self.location, dict(self._cache))
        other._cache[name] = df
        return other

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.location, name))
