"""Physical plans stay on the JVM, never pair all rows, and prune what they read."""

from __future__ import annotations

from collections import Counter

import pytest

from ambientlens.catalog import jobs
from ambientlens.config import ReportConfig
from ambientlens.plans import reports
from ambientlens.plans.inputs import ReportInputs
from conftest import sf_dir

BATCH_JOBS = [n for n in jobs() if not n.startswith(("streaming_", "ingest_", "upsert_", "load_", "publish_", "incremental_"))]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_and_no_pairing(spark, name):
    if name == "session_linked_encounter_groups":
        pytest.skip("runs iterative jobs while it is built")
    text = plan_text(jobs()[name](spark, sf_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_adoption_reads_only_needed_note_columns(spark):
    text = plan_text(jobs()["adoption_by_encounter_type"](spark, sf_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "notes.parquet" in line]
    assert scans
    for line in scans:
        assert "note_text" not in line


def test_encounter_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs()["adoption_by_encounter_type"](spark, sf_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "encounters.parquet" in line]
    assert scans
    for line in scans:
        for unused in ("los_cpt_code", "calculated_levels", "close_time"):
            assert unused not in line


def test_dimension_filters_reach_the_scan(spark):
    text = plan_text(jobs()["adoption_by_encounter_type"](spark, sf_dir("sf0.001")))
    code_scans = [line for line in text.splitlines() if "codes.parquet" in line and "FileScan" in line]
    assert code_scans and all("EqualTo(code_set,encounter_type)" in line for line in code_scans)


def test_a_short_window_shuffles_only_its_own_facts(spark):
    folder = sf_dir("sf0.01")
    week = ReportConfig(start_date="2024-07-01", end_date="2024-07-07")
    short, whole = ReportInputs.load(spark, folder, week), ReportInputs.load(spark, folder, week)
    whole.facts = whole.t  # nothing is cut
    for report in (reports.encounter_financials, reports.encounter_detection_audit, reports.daily_closure):
        assert Counter(map(str, report(short).collect())) == Counter(map(str, report(whole).collect()))
    assert short.facts.notes.count() < whole.t.notes.count() / 20
    plan = short.flags._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
