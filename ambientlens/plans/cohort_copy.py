"""A small, complete copy of all tables for chosen encounters."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators.cohort import restrict_to
from ..session import work_dir
from ..sources.schema import ENCOUNTER_REFERENCES
from ..sources.tables import Tables, table_path
from .inputs import ReportInputs

COPIED = (
    "encounters", "appointments", "notes", "data_elements", "received_documents", "transactions",
    "accounts", "invoices", "denials", "providers", "departments", "codes",
)
START, END = dt.date(2025, 3, 3), dt.date(2025, 3, 9)


def copy_cohort_tables(inputs: ReportInputs, output: str) -> Tables:
    """Writes every table under ``output`` with only the rows that belong to the cohort of all types.

    Rows that name a chosen encounter are copied unchanged, and so is what these rows name in turn: invoices
    of the accounts, denials of the invoices, providers, note authors and departments.  Codes are copied whole.
    Each table is written before the tables that depend on it, which read the small copy instead of
    repeating its joins.
    """
    source, spark = inputs.t, inputs.spark
    chosen_path = work_dir(spark, "chosen_encounters")
    inputs.cohort(all_types=True).select("encounter_id").write.parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    copy = Tables(spark, output)

    def save(name: str, rows: DataFrame) -> None:
        rows.select(*source.get(name).columns).write.parquet(table_path(output, name))

    def named_by(column: str, *references: DataFrame) -> DataFrame:
        names = references[0].toDF(column)
        for more in references[1:]:
            names = names.union(more.toDF(column))
        return names.where(F.col(column).isNotNull()).distinct()

    save("encounters", restrict_to(source.encounters, chosen))
    for name, key in ENCOUNTER_REFERENCES.items():
        save(name, restrict_to(source.get(name), chosen, key))
    save("invoices", source.invoices.join(named_by("account_id", copy.accounts.select("account_id")), "account_id", "left_semi"))
    save("denials", source.denials.join(named_by("invoice_id", copy.invoices.select("invoice_id")), "invoice_id", "left_semi"))
    save("departments", source.departments.join(
        named_by("department_id", copy.encounters.select("department_id")), "department_id", "left_semi"
    ))
    visited = named_by("provider_id", copy.encounters.select("visit_provider_id"), copy.appointments.select("provider_id"))
    authors = named_by("user_id", copy.notes.select("author_user_id"))
    wanted = named_by(
        "provider_id", visited, source.providers.join(authors, "user_id", "left_semi").select("provider_id")
    )
    save("providers", source.providers.join(wanted, "provider_id", "left_semi"))
    save("codes", source.codes)
    return copy


def extract_cohort_tables(
    spark: SparkSession,
    location: str,
    cfg: ReportConfig | None = None,
    start_date: dt.date | str = START,
    end_date: dt.date | str = END,
    provider_ids: list[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copies the rows of the encounters in a date window, and returns each table's rows before and after.

    ``provider_ids`` restricts the encounters to these visit providers.  The copy goes to ``output``, a folder
    that must not hold these tables yet, by default a new one in the checkpoint folder.  The reports
    of the same window give the same rows from the copy as from all tables.
    """
    providers = None if provider_ids is None else tuple(provider_ids)
    window = replace(cfg or ReportConfig(), start_date=start_date, end_date=end_date, provider_ids=providers)
    inputs = ReportInputs.load(spark, location, window)
    output = output or work_dir(spark, "cohort_copy")
    copy = copy_cohort_tables(inputs, output)
    counts = None
    for name in COPIED:
        before = inputs.t.get(name).select(F.lit(1).alias("total_rows"), F.lit(0).alias("kept_rows"))
        after = copy.get(name).select(F.lit(0).alias("total_rows"), F.lit(1).alias("kept_rows"))
        rows = before.union(after).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in before.columns))
        rows = rows.select(F.lit(name).alias("table_name"), *before.columns)
        counts = rows if counts is None else counts.union(rows)
    return counts
