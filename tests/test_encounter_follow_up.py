"""Restated months, proposals for unlinked notes, saved requests, event logs and matched comparisons on hand-made rows."""

from __future__ import annotations

import random

import pytest

from ambientlens.catalog import job
from ambientlens.plans.comparison import compare_matched
from ambientlens.plans.unlinked_notes import latest_visits
from builders import d, ts, write_tables

OFFICE = {"encounter_type_code": 101, "appt_status_code": 2, "visit_provider_id": "1"}


def visit(key, day, sent, **more):
    row = {"encounter_id": key, "contact_date": d(day), "effective_time": ts(day), "extract_time": ts(sent)}
    return row | OFFICE | more


def test_a_month_is_restated_by_late_rows_corrections_and_late_evidence(spark, scratch):
    encounters = [
        visit(1, "2024-03-05", "2024-03-06"),  # ambient from the start
        visit(2, "2024-03-07", "2024-03-08"),  # ambient only by a later note
        visit(3, "2024-03-09", "2024-04-02"),  # sent after the month
        visit(4, "2024-03-10", "2024-03-11"), visit(4, "2024-03-10", "2024-05-01", appt_status_code=3),  # cancelled later
        visit(5, "2024-03-12", "2024-03-13"), visit(5, "2024-04-02", "2024-03-31 23:59:59"),  # moved within the month
        visit(6, "2024-03-30", "2024-04-01"),  # sent at midnight, so just too late
    ]
    notes = [
        {"note_id": i, "encounter_id": e, "created_time": ts(at), "ambient_session_ids": ["s"]}
        for i, (e, at) in enumerate([(1, "2024-03-05"), (2, "2024-04-01"), (2, "2024-06-01")])
    ]
    location = write_tables(spark, scratch, {"encounters": encounters, "notes": notes})
    rows = {str(r.month): tuple(r)[1:] for r in job("month_end_restatement")(spark, location).collect()}
    assert rows == {
        "2024-03-01": (3, 1, pytest.approx(100 / 3), 4, 2, 50.0, 2, 1, 1),
        "2024-04-01": (1, 0, 0.0, 1, 0, 0.0, 0, 0, 0),
    }
    assert all(final == first + added - removed for first, _, _, final, _, _, added, removed, _ in rows.values())


def test_latest_visits_equal_a_search_of_all_visits(spark):
    draw = random.Random(3)
    hours = [ts(f"2024-01-{day:02d} {hour:02d}:00:00") for day in range(1, 15) for hour in (0, 9, 10, 23)]
    visits = [(draw.choice("ab"), draw.choice(hours[10:]), i) for i in range(60)] + [("busy", draw.choice(hours), 100 + i) for i in range(300)]
    notes = [(draw.choice(["a", "b", "busy", "none"]), i, draw.choice(hours)) for i in range(200)]
    found = latest_visits(
        spark.createDataFrame(notes, "login string, note_id long, created_time timestamp_ntz"),
        spark.createDataFrame(visits, "login string, checkin_time timestamp_ntz, encounter_id long"),
    )
    expected = {}
    for login, note, at in notes:
        earlier = [(-time.timestamp(), key) for name, time, key in visits if name == login and time <= at]
        expected[note] = min(earlier)[1] if earlier else None
    assert {r.note_id: r.encounter_id for r in found.collect()} == expected


def test_events_at_one_time_follow_their_kind_and_then_their_id(spark, scratch):
    noon = ts("2024-03-05 00:00:00")
    tables = {
        "encounters": [visit(1, "2024-03-05", "2024-03-06", checkin_time=noon, close_time=noon), visit(2, "2024-03-05", "2024-03-06")],
        "notes": [{"note_id": i, "encounter_id": 1, "created_time": noon, "attribution_sources": [25] if i == 7 else None} for i in (9, 7)],
        "transactions": [
            {"transaction_id": i, "encounter_id": 1, "tx_type": 1 + i % 2, "post_date": d("2024-03-05")} for i in range(6)
        ],
        "accounts": [{"account_id": 1, "primary_encounter_id": 1}],
        "invoices": [{"invoice_id": 1, "account_id": 1}],
        "denials": [{"denial_id": i, "invoice_id": 1, "denial_date": d("2024-03-05")} for i in (4, 3)],
        "received_documents": [{"document_id": 5, "encounter_id": 1, "received_time": ts("2024-03-05 00:01:59"), "section_names": ["x"]}],
    }
    rows = job("encounter_event_log")(spark, write_tables(spark, scratch, tables)).orderBy("encounter_id", "position").collect()
    assert [(r.event, r.source_id, r.ambient, r.minutes_since_previous) for r in rows] == [
        ("checkin", None, 0, None), ("close", None, 0, 0), ("note", 7, 1, 0), ("note", 9, 0, 0),
        ("charge", None, 0, 0), ("denial", 3, 0, 0), ("denial", 4, 0, 0), ("document", 5, 1, 1),
    ]


def test_means_are_compared_within_groups_that_have_both_kinds(spark):
    rows = [
        ("x", "p1", 1, 10.0), ("x", "p1", 1, 20.0), ("x", "p1", 0, 40.0),  # two ambient beside one other
        ("x", "p2", 1, 30.0), ("x", "p2", 0, 10.0), ("x", "p2", 0, 30.0), ("x", "p2", 0, None),
        ("x", "p3", 1, 1000.0), ("x", "p4", 0, 1000.0), ("x", "p5", 1, None), ("x", "p5", 0, 5.0),  # no counterpart
        ("y", "p1", 1, 1.0),
    ]
    table = spark.createDataFrame(rows, "kind string, provider string, ambient_flag int, value double")
    found = compare_matched(table, ["provider"], ["kind"], ("value",)).collect()
    assert [tuple(r) for r in found] == [("x", "value", 2, 3, 3, 20.0, pytest.approx((40 * 2 + 20) / 3))]


def test_a_comparison_without_encounters_still_has_nine_rows(spark, scratch):
    rows = job("matched_ambient_comparison")(spark, write_tables(spark, scratch, {})).collect()
    assert len(rows) == 9 and {tuple(r)[2:] for r in rows} == {(0, 0, 0, None, None)}


def test_requests_choose_by_their_own_lists(spark, scratch):
    encounters = [
        visit(1, "2024-03-05", "2024-03-06", visit_type_id="a", checkin_time=ts("2024-03-05 08:00"), close_time=ts("2024-03-06 08:30")),
        visit(2, "2024-03-06", "2024-03-07", visit_type_id=None, visit_provider_id="2"),
        visit(3, "2024-03-07", "2024-03-08", visit_provider_id=None, encounter_type_code=50),
    ]
    day = d("2024-03-05")
    requests = [
        {"start_date": day, "end_date": day},
        {"start_date": d("2024-03-06"), "end_date": day},
        {"encounter_type_codes": [101, 50, 50, None]},
        {"provider_ids": ["1", "1", None, "unknown"]},
        {"provider_ids": []},
        {"visit_type_ids": ["a", None]},
        {"encounter_type_codes": []},
        {"visit_type_ids": ["a"], "provider_ids": ["2"]},
    ]
    tables = {"encounters": encounters, "report_requests": [{"request_id": i} | r for i, r in enumerate(requests)]}
    rows = job("run_report_requests")(spark, write_tables(spark, scratch, tables)).orderBy("request_id").collect()
    assert [(r.status, r.total_encounters) for r in rows] == [
        ("ok", 1), ("rejected", None), ("ok", 3), ("ok", 1), ("ok", 0), ("ok", 1), ("ok", 0), ("ok", 0),
    ]
    assert (rows[0].ambient_pct, rows[0].closed_within_24h, rows[4].ambient_pct) == (0.0, 1, None)
