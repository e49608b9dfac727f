"""The date-partitioned current table, and the options of the command line."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from ambientlens.__main__ import arguments, job_options
from ambientlens.catalog import job
from ambientlens.config import ReportConfig
from ambientlens.plans import reports
from ambientlens.plans.current_table import current_encounter_table_reports, read_current_table, write_current_table
from ambientlens.plans.inputs import ReportInputs
from ambientlens.sources.tables import Tables
from conftest import sf_dir

RUN_DATE = "2024-06-30"


def test_reports_equal_those_over_raw_extracts(spark, scratch):
    found = {r["report"]: r for r in current_encounter_table_reports(spark, sf_dir("sf0.001"), scratch, RUN_DATE).collect()}
    inputs = ReportInputs.load(spark, sf_dir("sf0.001"), ReportConfig(end_date=RUN_DATE))
    expected = {
        "adoption_by_encounter_type": reports.adoption_by_encounter_type(inputs),
        "encounter_detection_audit": reports.encounter_detection_audit(inputs),
        "daily_closure_by_provider": reports.daily_closure(inputs),
        "encounter_financials": reports.encounter_financials(inputs),
    }
    assert found.keys() == expected.keys()
    for name, report in expected.items():
        rows = sorted(map(repr, report.collect()))
        assert sorted(map(repr, spark.read.parquet(f"{scratch}/{name}").collect())) == rows
        assert found[name]["rows"] == len(rows) > 0


def test_empty_window_gives_zeros(spark, scratch):
    found = current_encounter_table_reports(spark, sf_dir("sf0.001"), scratch, "1990-01-02", "1990-01-01").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0)] * 4


def test_window_reads_only_its_dates(spark, scratch):
    tables = Tables(spark, sf_dir("sf0.001"))
    current = write_current_table(tables.encounters, f"{scratch}/current")
    inputs = ReportInputs(tables.with_table("encounters", current), ReportConfig(end_date=RUN_DATE), one_row_each=True)
    plan = inputs.cohort(columns=())._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(contact_date" in plan and "Exchange" not in plan


def test_a_changed_date_moves_the_encounter(spark, scratch):
    extracts = Tables(spark, sf_dir("sf0.001")).encounters
    first = write_current_table(extracts, f"{scratch}/1")
    moved = first.orderBy("encounter_id").limit(1).withColumn("contact_date", F.lit(dt.date(2031, 1, 1)))
    moved = moved.withColumn("extract_time", F.col("extract_time") + F.expr("interval 9 years"))
    second = write_current_table(moved, f"{scratch}/2", earlier=f"{scratch}/1")
    key = moved.first()["encounter_id"]
    assert [r["contact_date"] for r in second.where(F.col("encounter_id") == key).collect()] == [dt.date(2031, 1, 1)]
    assert second.count() == read_current_table(spark, f"{scratch}/1").count()
    assert glob.glob(f"{scratch}/2/contact_date=2031-01-01")


def test_options_reach_the_jobs(spark):
    def options(name, *more):
        return job_options(job(name), arguments().parse_args([name, "folder", *more]))

    cfg = options(
        "encounter_detection_audit", "--start-date", "2024-02-01", "--end-date", "2024-03-01", "--provider-ids", "P1,P2",
        "--encounter-types", "3,76", "--visit-types", "7", "--start-time-column", "effective_time",
    )["cfg"].resolved()
    assert (cfg.start_date, cfg.end_date) == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert (cfg.provider_ids, cfg.encounter_types, cfg.visit_types) == (("P1", "P2"), (3, 76), ("7",))
    assert cfg.start_time_column == "effective_time"
    assert options("detection_audit_for_providers", "--provider-ids", "P1") == {"provider_ids": ("P1",)}
    assert options("publish_report_snapshots", "--run-date", RUN_DATE, "--state", "kept") == {"run_date": RUN_DATE, "output": "kept"}
    with pytest.raises(ValueError, match="visit_types"):
        options("ingest_transactions", "--visit-types", "7")


def test_visit_types_restrict_the_cohort(spark):
    everything = ReportInputs.load(spark, sf_dir("sf0.001")).cohort(columns=("visit_type_id",))
    chosen = everything.where("visit_type_id IS NOT NULL").first()["visit_type_id"]
    some = ReportInputs.load(spark, sf_dir("sf0.001"), ReportConfig(visit_types=(chosen,))).cohort(columns=())
    assert some.count() == everything.where(F.col("visit_type_id") == chosen).count() > 0
