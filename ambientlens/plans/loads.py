"""Bringing delivered loads of encounter extracts into the current-encounter table.

A run applies all loads that were not applied before.  It writes the new table and the
missing rows to folders of their own and then one file of log rows, which name the
folder.  A run that stops earlier leaves nothing that the log knows of, so the next one starts
where the last finished one ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cohort import latest_versions
from ..session import work_dir
from ..sources.schema import SCHEMAS
from ..sources.tables import Tables, path_exists

_COUNTS = ("sent_rows", "missing_rows", "new_encounters", "updated_encounters", "unchanged_encounters", "current_encounters")
_LOG = "load_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", run_order bigint, run string"


def load_log(spark: SparkSession, output: str) -> DataFrame:
    """One row for each applied load, with the run that applied it."""
    path = f"{output}/load_log"
    return spark.read.schema(_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LOG)


def current_table(spark: SparkSession, output: str) -> DataFrame:
    """The current-encounter table after the last applied load: for each encounter the latest row that arrived."""
    last = load_log(spark, output).agg(F.max_by("run", "run_order")).first()[0]
    schema = SCHEMAS["encounters"]
    return spark.read.schema(schema).parquet(f"{output}/runs/{last}/current_encounters") if last else spark.createDataFrame([], schema)


def count_changes(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """New, updated and unchanged encounters of each load, in one pass over all loads.

    ``arrived`` has ``load_id``, ``encounter_id`` and ``extract_time``; ``known`` the encounters that
    arrived before any of these loads.  A running maximum over an encounter's loads gives the
    latest version that was known when a load came.
    """
    brought = arrived.groupBy("load_id", "encounter_id").agg(F.max("extract_time").alias("latest"))
    before = known.select(F.lit(None).cast("bigint").alias("load_id"), "encounter_id", F.col("extract_time").alias("latest"))
    earlier = Window.partitionBy("encounter_id").orderBy(F.col("load_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    seen = before.unionByName(brought).withColumn("known", F.max("latest").over(earlier)).where("load_id is not null")
    return seen.groupBy("load_id").agg(
        F.count_if(F.col("known").isNull()).alias("new_encounters"),
        F.count_if(F.col("latest") > F.col("known")).alias("updated_encounters"),
        F.count_if(F.col("latest") <= F.col("known")).alias("unchanged_encounters"),
    )


def apply_extract_loads(spark: SparkSession, location: str, output: str | None = None, through_load: int | None = None) -> DataFrame:
    """Apply the loads of ``encounter_loads`` that are new, in ascending order, and return the log.

    ``through_load`` leaves later loads for another run.  Rows that a load announced but did not bring
    go to ``missing_rows``.  An older version never replaces a newer one, whenever it arrives.  A load
    that comes after greater ones were applied counts as applied after them.
    """
    out = (output or work_dir(spark, "apply_extract_loads")).rstrip("/")
    tables = Tables(spark, location)
    log = load_log(spark, out)
    sent = tables.encounter_loads.join(log.select("load_id"), "load_id", "left_anti")
    if through_load is not None:
        sent = sent.where(F.col("load_id") <= through_load)
    if not sent.isEmpty():
        _apply(tables.encounters, sent, log, out)
    return load_log(spark, out).select("load_id", *_COUNTS)


def _apply(encounters: DataFrame, sent: DataFrame, log: DataFrame, out: str) -> None:
    spark, run = encounters.sparkSession, uuid.uuid4().hex
    folder = f"{out}/runs/{run}"
    key = ["encounter_id", "extract_time"]
    rows = encounters.dropDuplicates(key)  # rows equal in these are copies
    listed = sent.join(rows.select(*key, F.lit(True).alias("here")), key, "left").withColumn("here", F.coalesce("here", F.lit(False)))
    known = current_table(spark, out)

    listed.where("not here").select(*sent.columns).write.parquet(f"{folder}/missing_rows")
    arrived = rows.join(sent.select(*key), key, "left_semi").select(*known.columns)
    latest_versions(known.unionByName(arrived), "encounter_id", "extract_time").write.parquet(f"{folder}/current_encounters")

    done, before = log.agg(F.coalesce(F.max("run_order") + 1, F.lit(0)), F.coalesce(F.max("current_encounters"), F.lit(0))).first()
    sizes = listed.groupBy("load_id").agg(F.count("*").alias("sent_rows"), F.count_if(~F.col("here")).alias("missing_rows"))
    counted = sizes.join(count_changes(listed.where("here"), known), "load_id", "left").fillna(0)
    # One row a load from here on.
    total = F.sum("new_encounters").over(Window.orderBy("load_id")) + F.lit(before)
    entries = counted.withColumn("current_encounters", total).withColumn("run_order", F.lit(done)).withColumn("run", F.lit(run))
    columns = [F.col(field.name).cast(field.dataType) for field in log.schema]
    entries.select(*columns).coalesce(1).write.mode("append").parquet(f"{out}/load_log")
