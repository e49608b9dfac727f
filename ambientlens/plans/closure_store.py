"""A stored daily closure report that follows extracts, notes and evidence as they arrive.

Runs take place at the start of each calendar quarter.  A run finds the dates whose
encounters got new rows, makes the report for these dates alone and writes it by date,
beside what earlier runs wrote.  A row of the log ends the run.  For each date the latest
logged run counts, so a run that stops earlier leaves nothing that a reader sees, and the
next call does that run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ReportConfig, resolve
from ..operators import cohort as cohort_ops, signals
from ..session import work_dir
from ..sources.tables import Tables, path_exists
from .inputs import COHORT_COLUMNS, ReportInputs
from .reports import AUDIT_ENCOUNTER_COLUMNS, CLOSURE_BUCKETS, daily_closure

#: When a row of each table arrived.
ARRIVAL = {"encounters": "extract_time", "notes": "created_time", "data_elements": "recorded_time", "received_documents": "received_time"}

_COUNTS = ("report_rows", "total_encounters", "ambient_encounters", "changed_dates")
_LOG = "run_date date, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", run string"
_REPORT = (
    "encounter_date date, encounter_type_code int, encounter_type_name string, provider_id string, provider_name string, "
    "department_name string, specialty string, "
    + ", ".join(f"{name}_{kind} bigint" for name, _ in CLOSURE_BUCKETS for kind in ("ambient", "non_ambient"))
    + ", total_encounters bigint, ambient_encounters bigint, ambient_pct double"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.range(0).select(F.inline(F.array(F.from_json(F.lit("{}"), schema))))


def refresh_log(spark: SparkSession, output: str) -> DataFrame:
    """One row for each finished run."""
    return _read(spark, f"{output}/log", _LOG)


def stored_daily_closure(spark: SparkSession, output: str) -> DataFrame:
    """The stored report: the rows of each date as the latest run that touched the date wrote them."""
    touched = _read(spark, f"{output}/dates", "encounter_date date, run string")
    latest = touched.join(refresh_log(spark, output), "run").groupBy("encounter_date").agg(F.max_by("run", "run_date").alias("run"))
    rows = _read(spark, f"{output}/days", f"{_REPORT}, run string")
    return rows.join(latest, ["encounter_date", "run"], "left_semi").select(*[c.split()[0] for c in _REPORT.split(", ")])


def run_dates(tables: Tables) -> list[dt.date]:
    """First days of quarters, from the first one after the earliest arrival to the first one after the latest."""
    spans = [tables.get(name).agg(F.min(time).alias("low"), F.max(time).alias("high")) for name, time in ARRIVAL.items()]
    low, high = (F.add_months(F.trunc(c, "quarter"), 3) for c in (F.min("low"), F.max("high")))
    return reduce(DataFrame.union, spans).agg(F.sequence(low, high, F.expr("interval 3 months"))).first()[0] or []


def _before(time: str, run: dt.date) -> Column:
    return F.col(time) < F.lit(run).cast("timestamp_ntz")


def _valid_at(run: dt.date) -> Column:
    """Whether a version of an encounter was the latest one known at the time of a run."""
    return _before("extract_time", run) & ~F.coalesce(_before("replaced", run), F.lit(False))


def refresh_daily_closure(
    spark: SparkSession, location: str, output: str | None = None, cfg: ReportConfig | None = None, through: dt.date | None = None
) -> DataFrame:
    """Do the runs that are not in the log yet, in order, and return the log.

    ``through`` is the last run date to do; a run should wait until all rows of its quarter have
    come.  Without arrivals there are no runs and no rows.  ``changed_dates`` counts the dates
    whose rows differ from before, those that vanish included.
    """
    out = (output or work_dir(spark, "daily_closure")).rstrip("/")
    tables, cfg = Tables(spark, location), resolve(cfg)
    last = refresh_log(spark, out).agg(F.max("run_date")).first()[0]
    due = [run for run in run_dates(tables) if (last is None or run > last) and (through is None or run <= through)]
    if due:
        columns = dict.fromkeys((*COHORT_COLUMNS, *AUDIT_ENCOUNTER_COLUMNS))
        following = F.lead("extract_time").over(Window.partitionBy("encounter_id").orderBy("extract_time"))
        versions = tables.encounters.where("encounter_id is not null").select(*columns, following.alias("replaced"))
        path = work_dir(spark, "encounter_versions")
        versions.write.parquet(path)
        versions = spark.read.parquet(path)
        for run in due:
            _refresh(tables, versions, cfg, out, last, run)
            last = run
    return refresh_log(spark, out).select("run_date", *_COUNTS)


def touched_dates(tables: Tables, versions: DataFrame, cfg: ReportConfig, last: dt.date | None, run: dt.date) -> DataFrame:
    """Dates, before or now, of the encounters that got rows between two runs."""
    fires = {"data_elements": lambda df: signals.firing_elements(df, cfg), "received_documents": signals.firing_documents}
    arrived = [
        fires.get(name, lambda df: df)(tables.get(name))
        .where(_before(time, run) if last is None else _before(time, run) & ~_before(time, last))
        .select("encounter_id")
        for name, time in ARRIVAL.items()
    ]
    known = versions.where(_valid_at(run) if last is None else _valid_at(run) | _valid_at(last))
    dated = cohort_ops.restrict_to(cohort_ops.filter_date_window(known, cfg), reduce(DataFrame.union, arrived))
    return dated.select(F.col("contact_date").alias("encounter_date")).distinct()


def _refresh(tables: Tables, versions: DataFrame, cfg: ReportConfig, out: str, last: dt.date | None, run: dt.date) -> None:
    spark, name = tables.spark, uuid.uuid4().hex
    before = stored_daily_closure(spark, out)
    touched_dates(tables, versions, cfg, last, run).coalesce(1).write.parquet(f"{out}/dates/run={name}")
    dates = spark.read.schema("encounter_date date").parquet(f"{out}/dates/run={name}")

    members = versions.where(_valid_at(run)).join(dates, F.col("contact_date") == F.col("encounter_date"), "left_semi").drop("replaced")
    known = tables.with_table("encounters", members)
    for table in ("notes", "data_elements", "received_documents"):
        known = known.with_table(table, cohort_ops.restrict_to(tables.get(table).where(_before(ARRIVAL[table], run)), members))
    # The report comes sorted by date, so few tasks write to one date's folder.
    daily_closure(ReportInputs(known, cfg, one_row_each=True)).write.partitionBy("encounter_date").parquet(f"{out}/days/run={name}")
    fresh = _read(spark, f"{out}/days/run={name}", _REPORT)

    # Every row with whether the stored report had it before (old) and has it after this run (new).
    kept = F.col("touched").isNull().cast("int")
    rows = before.join(dates.withColumn("touched", F.lit(True)), "encounter_date", "left").select(*fresh.columns, F.lit(1).alias("old"), kept.alias("new"))
    rows = rows.unionByName(fresh.withColumn("old", F.lit(0)).withColumn("new", F.lit(1)))
    rows = rows.groupBy(*fresh.columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    now = F.col("new") > 0
    entry = rows.agg(
        F.lit(run).alias("run_date"),
        F.count_if(now).alias("report_rows"),
        F.coalesce(F.sum(F.when(now, F.col("total_encounters"))), F.lit(0)).alias("total_encounters"),
        F.coalesce(F.sum(F.when(now, F.col("ambient_encounters"))), F.lit(0)).alias("ambient_encounters"),
        F.count_distinct(F.when(F.col("old") != F.col("new"), F.col("encounter_date"))).alias("changed_dates"),
        F.lit(name).alias("run"),
    )
    entry.coalesce(1).write.mode("append").parquet(f"{out}/log")
