"""Loading in parts, in any order and with nothing to report gives the same tables as one full load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ambientlens.plans import ingest, reports
from ambientlens.plans.inputs import ReportInputs
from ambientlens.sources.tables import Tables
from ambientlens.streaming import jobs as streaming
from builders import d, ts, write_tables
from conftest import sf_dir

TABLES = {"encounters": "encounter_id", "notes": "note_id", "data_elements": "value_id", "received_documents": "document_id", "transactions": "transaction_id"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def deliver(spark, folder, part):
    """Add the rows of one half of the keys, which are spread over all periods, as a file of their own."""
    for name, key in TABLES.items():
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        half = table.where(F.coalesce(F.pmod(F.xxhash64(key), F.lit(2)), F.lit(0)) == part)
        half.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job", [ingest.upsert_current_encounters, ingest.incremental_ambient_encounters, ingest.ingest_transactions])
def test_rows_that_arrive_for_loaded_periods_are_merged(spark, scratch, job):
    deliver(spark, f"{scratch}/in", 0)
    first = job(spark, f"{scratch}/in", f"{scratch}/out").count()
    deliver(spark, f"{scratch}/in", 1)
    second = rows(job(spark, f"{scratch}/in", f"{scratch}/out"))
    assert first < len(second)
    assert second == rows(job(spark, sf_dir("sf0.001"), f"{scratch}/full"))
    assert second == rows(job(spark, f"{scratch}/in", f"{scratch}/out"))


def test_quarantined_rows_stay_and_do_not_repeat(spark, scratch):
    def bad(number):
        # made-up extracts without a key
        extract = dict(contact_date=d("2024-02-01"), effective_time=ts("2024-02-01"), extract_time=ts("2024-02-02"), encounter_type_code=number)
        return write_tables(spark, f"{scratch}/{number}", {"encounters": [extract]})

    for number in (1, 2, 2):
        ingest.ingest_encounter_extracts(spark, bad(number), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/encounter_quarantine").count() == 2


@pytest.mark.parametrize(
    "job",
    [
        ingest.upsert_current_encounters, ingest.incremental_ambient_encounters, streaming.streaming_denial_alerts,
        streaming.streaming_transaction_rvu_totals, streaming.streaming_ambient_detection, streaming.streaming_daily_adoption,
    ],
)
def test_nothing_to_report_gives_an_empty_table(spark, scratch, job):
    # one made-up encounter outside the window, a payment and a denial that does not count
    folder = write_tables(spark, f"{scratch}/in", {
        "encounters": [dict(encounter_id=1, contact_date=d("2020-01-01"), effective_time=ts("2020-01-01"), extract_time=ts("2020-01-02"))],
        "transactions": [dict(transaction_id=1, encounter_id=1, post_date=d("2024-01-05"), tx_type=2)],
        "denials": [dict(denial_id=1, invoice_id=1, initial_denial_yn="N", denial_code="x", denial_date=d("2024-01-05"))],
    })
    expected = 1 if job is ingest.upsert_current_encounters else 0
    assert job(spark, folder, f"{scratch}/out").count() == expected


def test_a_snapshot_without_rows_replaces_the_earlier_one(spark, scratch):
    ingest.publish_report_snapshots(spark, sf_dir("sf0.001"), scratch, run_date="2025-06-30")
    empty = write_tables(spark, f"{scratch}/in", {})
    again = ingest.publish_report_snapshots(spark, empty, scratch, run_date="2025-06-30").collect()
    assert [r.row_count for r in again] == [0, 0, 0, 0]


def test_codes_are_compared_as_text(spark):
    tables = Tables(spark, sf_dir("sf0.001"))
    more = tables.codes.withColumn("code", F.concat(F.lit("0"), "code")).withColumn("name", F.lit("another"))
    padded = tables.with_table("codes", tables.codes.union(more))
    for report in (reports.encounter_detection_audit, reports.encounter_financials):
        assert rows(report(ReportInputs(padded))) == rows(report(ReportInputs(tables)))
