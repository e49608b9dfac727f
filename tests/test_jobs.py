"""Loading, merging and streaming jobs: reruns, restarts and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ambientlens.plans import ingest
from ambientlens.sources.tables import SchemaMismatch
from ambientlens.streaming import jobs as streaming
from builders import d, write_tables
from conftest import sf_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_encounter_history_rerun_is_idempotent(spark, scratch):
    first = rows(ingest.ingest_encounter_extracts(spark, sf_dir("sf0.001"), scratch))
    second = rows(ingest.ingest_encounter_extracts(spark, sf_dir("sf0.001"), scratch))
    assert first == second
    quarantine = spark.read.parquet(f"{scratch}/encounter_quarantine")
    assert quarantine.where("reason IS NULL").count() == 0
    assert any(p.startswith("ingest_day=") for p in os.listdir(f"{scratch}/encounter_history"))


def test_upsert_resumes_and_ignores_replayed_batches(spark, scratch):
    once = rows(ingest.upsert_current_encounters(spark, sf_dir("sf0.001"), scratch))
    again = rows(ingest.upsert_current_encounters(spark, sf_dir("sf0.001"), scratch))
    assert once == again


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_over_the_current_table_match_the_raw_extracts(spark, scratch, folder):
    from ambientlens.plans import reports
    from ambientlens.plans.inputs import ReportInputs
    from ambientlens.sources.tables import Tables

    location = sf_dir(folder)
    current = ingest.upsert_current_encounters(spark, location, scratch)
    maintained = ReportInputs(Tables(spark, location).with_table("encounters", current))
    raw = ReportInputs.load(spark, location)
    for report in (reports.adoption_by_encounter_type, reports.encounter_detection_audit):
        assert rows(report(maintained)) == rows(report(raw))


def test_a_batch_written_twice_or_stopped_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    location, out = sf_dir("sf0.001"), f"{scratch}/out"
    whole = rows(streaming.streaming_transaction_rvu_totals(spark, location, f"{scratch}/whole"))
    run = streaming.run_to_end

    def fail_after_writing(stream, checkpoint, on_batch, name):
        def stop(df, batch_id):
            on_batch(df, batch_id)
            raise RuntimeError("stopped")

        run(stream, checkpoint, stop, name)

    with monkeypatch.context() as patched:
        patched.setattr(streaming, "run_to_end", fail_after_writing)
        with pytest.raises(Exception, match="stopped"):
            streaming.streaming_transaction_rvu_totals(spark, location, out)
    assert rows(streaming.streaming_transaction_rvu_totals(spark, location, out)) == whole


def test_a_denial_counts_once_its_invoice_arrives(spark, scratch):
    # made-up denial whose invoice and account come later
    denials = {"denials": [dict(denial_id=1, invoice_id=5, initial_denial_yn="Y", denial_code="x", denial_date=d("2024-01-05"))]}
    early = write_tables(spark, f"{scratch}/early", denials)
    assert streaming.streaming_denial_alerts(spark, early, f"{scratch}/out").count() == 0
    later = write_tables(spark, f"{scratch}/later", {"invoices": [dict(invoice_id=5, account_id=6)], "accounts": [dict(account_id=6, primary_encounter_id=7)]})
    for name in ("invoices", "accounts"):
        spark.read.parquet(f"{later}/{name}.parquet").write.mode("append").parquet(f"{early}/{name}.parquet")
    found = streaming.streaming_denial_alerts(spark, early, f"{scratch}/out").collect()
    assert [tuple(r) for r in found] == [(7, d("2024-01-05"), 1, 1)]


def test_streaming_restart_gives_the_same_table(spark, scratch):
    first = rows(streaming.streaming_transaction_rvu_totals(spark, sf_dir("sf0.001"), scratch))
    again = rows(streaming.streaming_transaction_rvu_totals(spark, sf_dir("sf0.001"), scratch))
    assert first == again and first


def test_denial_alerts_are_emitted_once(spark, scratch):
    state = streaming.streaming_denial_alerts(spark, sf_dir("sf0.001"), scratch)
    streaming.streaming_denial_alerts(spark, sf_dir("sf0.001"), scratch)
    alerts = spark.read.parquet(f"{scratch}/denial_alerts")
    assert alerts.count() == alerts.select("encounter_id").distinct().count() == state.count()


def test_reference_tables_fail_on_repeated_key(spark, scratch):
    # made-up providers for the test, one id given twice
    folder = write_tables(spark, f"{scratch}/in", {
        "providers": [dict(provider_id="1", provider_name="A, B"), dict(provider_id="1", provider_name="C, D")],
    })
    with pytest.raises(ingest.RepeatedKey):
        ingest.load_reference_tables(spark, folder, f"{scratch}/out")


def test_missing_column_fails_the_load(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    spark.read.parquet(f"{sf_dir('sf0.001')}/encounters.parquet").drop("extract_time").write.parquet(
        f"{folder}/encounters.parquet"
    )
    with pytest.raises(SchemaMismatch):
        ingest.ingest_encounter_extracts(spark, folder, f"{scratch}/out")


def test_publish_replaces_a_run_date(spark, scratch):
    m1 = rows(ingest.publish_report_snapshots(spark, sf_dir("sf0.001"), scratch, run_date="2025-06-30"))
    m2 = rows(ingest.publish_report_snapshots(spark, sf_dir("sf0.001"), scratch, run_date="2025-06-30"))
    assert m1 == m2
    written = spark.read.parquet(f"{scratch}/encounter_detection_audit").where(F.col("run_date") == "2025-06-30")
    assert written.count() == [r for r in m1 if r[0] == "encounter_detection_audit"][0][2]
