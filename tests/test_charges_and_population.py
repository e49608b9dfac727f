"""Unpaid charges, the bridge between report populations, and copies of the tables for a few encounters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ambientlens.config import ReportConfig
from ambientlens.plans import cohort_copy, population, reports, unpaid
from ambientlens.plans.inputs import ReportInputs
from ambientlens.sources.tables import Tables
from builders import d, dec
from conftest import sf_dir
from oracle import normalized

FOUR_REPORTS = (
    reports.adoption_by_encounter_type,
    reports.encounter_detection_audit,
    reports.daily_closure,
    reports.encounter_financials,
)


def test_credits_settle_the_oldest_charges_first(spark):
    # made-up lines: encounter 1 is paid in part, 2 over-paid, 3 not at all, 4 has only a credit
    lines = [
        (13, 1, d("2024-03-02"), dec("50.00")),
        (12, 1, d("2024-03-02"), dec("30.00")),
        (11, 1, d("2024-03-05"), dec("20.00")),
        (10, 1, d("2024-03-01"), dec("100.00")),
        (14, 1, d("2024-02-01"), dec("-110.01")),
        (15, 1, d("2024-03-02"), dec("0.00")),
        (20, 2, d("2024-03-01"), dec("10.00")),
        (21, 2, d("2024-03-09"), dec("-15.00")),
        (30, 3, d("2024-03-01"), dec("7.25")),
        (40, 4, d("2024-03-01"), dec("-5.00")),
    ]
    df = spark.createDataFrame(lines, "transaction_id long, encounter_id long, post_date date, amount decimal(18,2)")
    found = {r["transaction_id"]: r["open_amount"] for r in unpaid.open_charges(df).collect()}
    assert found == {12: dec("19.99"), 13: dec("50.00"), 11: dec("20.00"), 30: dec("7.25")}


@pytest.mark.parametrize("location", ["sf0.001", "odd"])
def test_open_amounts_add_up_to_each_balance(spark, location):
    inputs = ReportInputs.load(spark, sf_dir(location))
    lines = inputs.t.transactions.dropDuplicates(["transaction_id"]).where("encounter_id IS NOT NULL")
    balance = lines.groupBy("encounter_id").agg(F.greatest(F.sum("amount"), F.lit(0)).alias("due")).where("due > 0")
    balance = balance.join(inputs.cohort().select("encounter_id"), "encounter_id")
    due = {r[0]: r[1] for r in balance.collect()}
    open_sums = unpaid.unpaid_charges(inputs).groupBy("encounter_id").agg(F.sum("open_amount"))
    assert {r[0]: r[1] for r in open_sums.collect()} == due


def test_counted_encounters_are_those_of_the_reports(spark):
    inputs = ReportInputs.load(spark, sf_dir("odd"))
    rows = population.report_population_bridge(inputs).collect()
    assert len(rows) == 24
    counted = {r["report"]: r["encounters"] for r in rows if r["reason"] == "counted"}
    assert counted["adoption_by_encounter_type"] == inputs.cohort(all_types=True).count()
    assert counted["encounter_detection_audit"] == reports.encounter_detection_audit(inputs).count()
    assert counted["encounter_financials"] == reports.encounter_financials(inputs).select("encounter_id").distinct().count()
    totals = {report: sum(r["encounters"] for r in rows if r["report"] == report) for report in counted}
    assert set(totals.values()) == {inputs.current.count()}


@pytest.mark.parametrize("location", ["sf0.01", "odd"])
def test_reports_are_the_same_from_the_copied_tables(spark, location, scratch):
    folder, output = sf_dir(location), f"{scratch}/copy"
    counts = {r[0]: (r[1], r[2]) for r in cohort_copy.extract_cohort_tables(spark, folder, output=output).collect()}
    assert len(counts) == 12 and counts["codes"][0] == counts["codes"][1]
    assert 0 < counts["encounters"][1] < counts["encounters"][0]
    window = ReportConfig(start_date=cohort_copy.START, end_date=cohort_copy.END)
    whole, copy = ReportInputs.load(spark, folder, window), ReportInputs(Tables(spark, output), window)
    for report in FOUR_REPORTS:
        assert normalized(report(copy).collect()) == normalized(report(whole).collect())


def test_a_copy_for_unknown_providers_has_only_codes(spark):
    rows = cohort_copy.extract_cohort_tables(
        spark, sf_dir("sf0.001"), start_date=dt.date(2024, 1, 1), end_date=dt.date(2025, 12, 31), provider_ids=["no such one"]
    ).collect()
    assert {r["table_name"] for r in rows if r["kept_rows"]} == {"codes"}
