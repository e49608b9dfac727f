"""The four reports on a hand-worked example of eight encounters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ambientlens.config import ReportConfig
from ambientlens.plans import reports
from ambientlens.plans.inputs import ReportInputs
from ambientlens.sources.tables import Tables
from builders import d, dec, ts, write_tables

CFG = ReportConfig(start_date=dt.date(2024, 1, 1), end_date=dt.date(2024, 1, 14))
P1, P2 = "1000001", "1000002"
EL = "SDE#8840101"


def encounter(eid, etype, status, checkin=None, close=None, date="2024-01-01", extract="2024-01-03 00:00:00", **kw):
    row = dict(
        encounter_id=eid, contact_date=d(date), encounter_type_code=etype, appt_status_code=status,
        visit_type_id="V1", visit_provider_id=P1, department_id=10,
        checkin_time=ts(checkin) if checkin else None, close_time=ts(close) if close else None,
        effective_time=ts(f"{date} 00:00:00"), extract_time=ts(extract),
    )
    row.update(kw)
    return row


def note(nid, eid, author, sessions=None, sources=None):
    return dict(note_id=nid, encounter_id=eid, author_user_id=author, note_type="Progress Notes",
                created_time=ts("2024-01-01 12:00:00"), ambient_session_ids=sessions,
                attribution_sources=sources, note_text="Made-up note text for the test.")


def tx(tid, eid, rvu, pos):
    return dict(transaction_id=tid, encounter_id=eid, post_date=d("2024-01-05"), tx_type=1, proc_code="99213",
                work_rvu=dec(rvu) if rvu is not None else None, pos_id=pos, amount=dec("10.00"))


ROWS = {
    "encounters": [
        # an older extract of encounter 1, replaced by the later one
        encounter(1, 101, 1, "2024-01-01 10:00:00", None, extract="2024-01-01 20:00:00", los_cpt_code="99213"),
        encounter(1, 101, 2, "2024-01-01 10:00:00", "2024-01-02 10:59:00", los_cpt_code="99213",
                  calculated_levels=[3, 4], los_procedure_id=7),
        encounter(2, 101, 6, "2024-01-01 10:59:00", "2024-01-02 11:00:00", los_cpt_code="99205"),
        encounter(3, 76, 2, "2024-01-01 11:01:00", "2024-01-01 10:59:00", los_cpt_code="G0439"),
        encounter(4, 76, 2, "2024-01-01 09:00:00", None, calculated_levels=[2]),
        encounter(5, 3, None),
        encounter(6, 50, 2),
        encounter(7, 101, 3),
        encounter(8, 101, 2, date="2024-01-15"),
    ],
    "notes": [
        note(11, 1, "U1", sessions=["S-1"]),
        note(21, 2, "U1"),
        note(22, 2, "U2", sources=[1, 25]),
        note(41, 4, "U1", sessions=[None]),
        note(51, 5, "U1", sessions=["S-5"]),
    ],
    "data_elements": [
        dict(value_id=1, encounter_id=2, element_id=EL, element_values=["Y"], recorded_time=ts("2024-01-01 12:00:00")),
        dict(value_id=2, encounter_id=3, element_id=EL, element_values=["Y"], recorded_time=ts("2024-01-01 12:00:00")),
        dict(value_id=3, encounter_id=4, element_id=EL, element_values=[], recorded_time=ts("2024-01-01 12:00:00")),
    ],
    "received_documents": [
        dict(document_id=1, encounter_id=1, sender_org="Relay", received_time=ts("2024-01-01 13:00:00"),
             section_names=["Assessment and Plan"]),
    ],
    "appointments": [
        dict(appointment_id=a, encounter_id=e, contact_date=d("2024-01-01"), provider_id=p, appt_status_code=2)
        for a, e, p in [(101, 1, P1), (102, 2, P1), (103, 2, P2), (104, 3, P1), (105, 4, P1), (106, 6, P1)]
    ],
    "providers": [
        dict(provider_id=P1, provider_name="One, Provider", npi="1111111111", cids=[501], user_id="U1"),
        dict(provider_id=P2, provider_name="Two, Provider", npi="2222222222", cids=None, user_id="U2"),
    ],
    "departments": [dict(department_id=10, department_name="NORTH CLINIC", specialty="Family Medicine", pos_id=401)],
    "codes": [
        dict(code_set="encounter_type", code="101", name="Office Visit"),
        dict(code_set="encounter_type", code="76", name="Telemedicine"),
        dict(code_set="encounter_type", code="3", name="Hospital Encounter"),
        dict(code_set="encounter_type", code="50", name="Other"),
        dict(code_set="visit_type", code="V1", name="FOLLOW UP"),
        dict(code_set="procedure", code="7", name="OFFICE VISIT EST"),
        dict(code_set="place_of_service", code="401", name="Office", type_code=11),
        dict(code_set="place_of_service", code="402", name="Clinic", type_code=12),
        dict(code_set="place_of_service", code="405", name="Other", type_code=15),
    ],
    "transactions": [
        tx(1, 1, "1.30", 401), tx(1, 1, "1.30", 401),  # the same line loaded twice
        tx(2, 1, "0.50", 402), tx(3, 1, None, 405),
        tx(4, 3, None, 401),
        tx(5, 4, "0.70", 401), tx(6, 4, "-0.70", 401),
    ],
    "accounts": [
        dict(account_id=1, primary_encounter_id=1, account_class="Outpatient", created_date=d("2024-01-02")),
        dict(account_id=2, primary_encounter_id=2, account_class="Outpatient", created_date=d("2024-01-02")),
        dict(account_id=4, primary_encounter_id=4, account_class="Outpatient", created_date=d("2024-01-02")),
    ],
    "invoices": [
        dict(invoice_id=11, account_id=1, invoice_number="PB-1", invoice_date=d("2024-01-10")),
        dict(invoice_id=14, account_id=4, invoice_number="PB-4", invoice_date=d("2024-01-10")),
    ],
    "denials": [
        dict(denial_id=1, invoice_id=11, initial_denial_yn="Y", denial_code="D1", denial_date=d("2024-02-01")),
        dict(denial_id=2, invoice_id=11, initial_denial_yn="N", denial_code="D2", denial_date=d("2024-02-01")),
        dict(denial_id=3, invoice_id=14, initial_denial_yn="N", denial_code="D3", denial_date=d("2024-02-01")),
    ],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("worked")), ROWS)
    return ReportInputs(Tables(spark, folder), CFG)


def test_adoption_by_encounter_type(inputs):
    rows = {r["encounter_type_code"]: r for r in reports.adoption_by_encounter_type(inputs).collect()}
    got = {k: (r["total_encounters"], r["ambient_encounters"], r["non_ambient_encounters"], r["ambient_pct"])
           for k, r in rows.items()}
    assert got == {76: (2, 1, 1, 50.0), 101: (2, 2, 0, 100.0), 3: (1, 1, 0, 100.0), 50: (1, 0, 1, 0.0)}
    assert rows[101]["encounter_type_name"] == "Office Visit"


def test_detection_audit(inputs):
    rows = {r["encounter_id"]: r for r in reports.encounter_detection_audit(inputs).collect()}
    assert set(rows) == {1, 2, 3, 4}
    expect = {
        1: (24, 1, (0, 1, 0, 1), "NAS, DXR, "),
        2: (25, 1, (1, 0, 1, 0), "SDE, ATTR, "),
        3: (-1, 1, (1, 0, 0, 0), "SDE, "),
        4: (None, 0, (0, 0, 0, 0), ""),
    }
    for eid, (hours, flag, sig, methods) in expect.items():
        r = rows[eid]
        assert r["closure_hours"] == hours
        assert r["ambient_flag"] == flag
        assert (r["detected_via_sde"], r["detected_via_nas"], r["detected_via_attr"], r["detected_via_dxr"]) == sig
        assert r["ambient_detection_methods"] == methods
    assert rows[1]["provider_name"] == "One, Provider"
    assert rows[1]["visit_type_name"] == "FOLLOW UP"


def test_daily_closure_credits_authors(inputs):
    rows = {(r["encounter_type_code"], r["provider_id"]): r for r in reports.daily_closure(inputs).collect()}
    assert set(rows) == {(101, P1), (101, P2), (76, P1)}
    office = rows[(101, P1)]
    assert (office["closed_within_24h_ambient"], office["closed_within_48h_ambient"]) == (2, 1)
    assert (office["total_encounters"], office["ambient_encounters"], office["ambient_pct"]) == (2, 3, 150.0)
    second = rows[(101, P2)]
    assert (second["closed_within_48h_ambient"], second["total_encounters"], second["ambient_pct"]) == (1, 1, 100.0)
    tele = rows[(76, P1)]
    assert (tele["closed_within_24h_non_ambient"], tele["total_encounters"], tele["ambient_encounters"]) == (1, 2, 0)
    assert tele["closed_after_72h_non_ambient"] == 0


def test_encounter_financials(inputs):
    got = sorted(
        (r["encounter_id"], r["provider_id"], r["ambient_label"], r["pos_type_code"], r["mapped_wrvu"],
         r["transaction_wrvu"], r["service_level"], r["initial_denial_flag"])
        for r in reports.encounter_financials(inputs).collect()
    )
    assert got == [
        (1, P1, "Ambient", 12, Decimal("1.30"), Decimal("1.80"), 4, 1),
        (2, P1, "Ambient", None, Decimal("3.50"), Decimal("0.00"), 0, 0),
        (2, P2, "Ambient", None, Decimal("3.50"), Decimal("0.00"), 0, 0),
        (3, P1, "Ambient", None, Decimal("0.00"), Decimal("0.00"), 0, 0),
        (4, P1, "Non-Ambient", 11, Decimal("0.00"), Decimal("0.00"), 2, 0),
    ]


def test_financials_cid_rows(inputs):
    rows = reports.encounter_financials(inputs).where("encounter_id = 1").collect()
    assert [r["cid"] for r in rows] == [501]
    assert rows[0]["place_of_service"] == 11
    assert rows[0]["cpt_description"] == "OFFICE VISIT EST"


def test_empty_window_gives_same_schema(spark, inputs):
    empty = ReportInputs(inputs.t, ReportConfig(start_date=dt.date(2030, 1, 1), end_date=dt.date(2030, 1, 2)))
    full = reports.adoption_by_encounter_type(inputs)
    none = reports.adoption_by_encounter_type(empty)
    assert none.count() == 0
    assert none.schema == full.schema


def test_window_validated_before_reading(spark):
    with pytest.raises(ValueError):
        reports.adoption_by_encounter_type_job(
            spark, "/nonexistent-folder", ReportConfig(start_date=dt.date(2025, 1, 2), end_date=dt.date(2025, 1, 1))
        )
