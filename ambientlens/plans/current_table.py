"""Reports over a maintained table of current encounters.

Extracts repeat an encounter whenever it changes.  The table built here has one row
for each, its latest, in a folder for each contact date, so that a report reads only the
dates of its window and picks no versions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig, resolve
from ..operators.cohort import current_encounters
from ..session import work_dir
from ..sources.schema import SCHEMAS
from ..sources.tables import Tables
from . import reports
from .inputs import ReportInputs


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, with the columns of the extracts; it may be empty."""
    schema = SCHEMAS["encounters"]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_current_table(extracts: DataFrame, path: str, earlier: str | None = None) -> DataFrame:
    """Write the latest row of each encounter to the new folder ``path`` and return the table.

    ``earlier`` names the table of the load before, which is merged with the new extracts and
    stays as it is, so a load that stops midway harms nothing.  An encounter whose contact
    date changed is found under its new date only.  Rows without an id are left out.
    """
    if earlier:
        extracts = extracts.unionByName(read_current_table(extracts.sparkSession, earlier))
    # Rows of a date come together before they are written, and large dates are split.
    current = current_encounters(extracts).hint("rebalance", "contact_date")
    current.write.partitionBy("contact_date").parquet(path)
    return read_current_table(extracts.sparkSession, path)


def current_encounter_table_reports(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_date: dt.date | str | None = None,
    start_date: dt.date | str = dt.date(2024, 1, 1),
    earlier: str | None = None,
) -> DataFrame:
    """Bring the current table up to date, write the four reports over it and summarise them.

    The window runs from ``start_date`` to ``run_date`` (default: today), both included.  The
    table goes to ``<output>/current_encounters`` and each report to ``<output>/<report>``; the
    folders must be new.  ``earlier`` is the table of an earlier run, if ``location`` holds only
    what came since.  Returns, for each report, its rows, encounters and ambient encounters.
    """
    cfg = resolve(ReportConfig(start_date=start_date), run_date)
    out = (output or work_dir(spark, "current_encounter_table_reports")).rstrip("/")
    tables = Tables(spark, location)
    current = write_current_table(tables.encounters, f"{out}/current_encounters", earlier)
    inputs = ReportInputs(tables.with_table("encounters", current), cfg, one_row_each=True)

    totals = (F.sum("total_encounters"), F.sum("ambient_encounters"))
    flagged, labelled = F.col("ambient_flag") == 1, F.col("ambient_label") == "Ambient"
    written = {
        "adoption_by_encounter_type": (reports.adoption_by_encounter_type, totals),
        "encounter_detection_audit": (reports.encounter_detection_audit, _distinct(flagged)),
        "daily_closure_by_provider": (reports.daily_closure, totals),
        "encounter_financials": (reports.encounter_financials, _distinct(labelled)),
    }
    summaries = []
    for name, (report, (encounters, ambient)) in written.items():
        report(inputs).write.parquet(f"{out}/{name}")
        counts = {"rows": F.count("*"), "encounters": encounters, "ambient_encounters": ambient}
        columns = [F.coalesce(value, F.lit(0)).cast("long").alias(key) for key, value in counts.items()]
        summaries.append(spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("report"), *columns))
    return reduce(DataFrame.unionByName, summaries)


def _distinct(ambient) -> tuple:
    """Distinct encounters, and those of them for which ``ambient`` holds."""
    return F.count_distinct("encounter_id"), F.count_distinct(F.when(ambient, F.col("encounter_id")))
