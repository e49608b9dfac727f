"""The stored daily closure report against the report's SQL over what had arrived before each run."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from ambientlens.catalog import job
from ambientlens.plans import closure_store
from ambientlens.plans.reference_sql import reference_sql
from ambientlens.sources.schema import TABLE_NAMES
from builders import d, ts, write_tables
from conftest import sf_dir
from oracle import assert_same_rows, normalized


def quarter_after(time: dt.datetime) -> dt.date:
    months = time.year * 12 + (time.month - 1) // 3 * 3 + 3
    return dt.date(months // 12, months % 12 + 1, 1)


def brute_force(location: str):
    """The log, by making the whole report anew for every run."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    arrivals = []
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW all_{name} AS SELECT * FROM read_parquet('{os.path.join(location, name)}.parquet')")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM all_{name}")
        if name in closure_store.ARRIVAL:
            arrivals += con.execute(f"SELECT min({closure_store.ARRIVAL[name]}), max({closure_store.ARRIVAL[name]}) FROM all_{name}").fetchone()
    run, end = quarter_after(min(arrivals)), quarter_after(max(arrivals))
    log, before = [], set()
    while run <= end:
        for name, time in closure_store.ARRIVAL.items():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} WHERE {time} < TIMESTAMP '{run}'")
        rows = set(con.execute(reference_sql("daily_closure_by_provider")).fetchall())
        changed = {row[0] for row in rows ^ before}
        log.append((run, len(rows), sum(r[-3] for r in rows), sum(r[-2] for r in rows), len(changed)))
        run, before = quarter_after(dt.datetime.combine(run, dt.time())), rows
    return log


@pytest.mark.parametrize("location", ["sf0.001", "odd"])
def test_every_run_equals_the_whole_report_over_what_had_arrived(spark, scratch, location):
    folder = sf_dir(location)
    log = closure_store.refresh_daily_closure(spark, folder, scratch)
    assert sorted(map(tuple, log.collect())) == brute_force(folder)
    assert_same_rows(closure_store.stored_daily_closure(spark, scratch), folder, reference_sql("daily_closure_by_provider"))


def visit(key, day, sent, **more):
    row = {"encounter_id": key, "contact_date": d(day), "effective_time": ts(day), "checkin_time": ts(day), "extract_time": ts(sent)}
    return row | {"encounter_type_code": 101, "appt_status_code": 2, "visit_provider_id": "1"} | more


@pytest.fixture()
def location(spark, scratch):
    encounters = [
        visit(1, "2024-02-01", "2024-02-02"), visit(1, "2024-02-05", "2024-04-01"),  # moved to another date
        visit(2, "2024-02-09", "2024-02-10"), visit(2, "2024-02-09", "2024-05-01"),  # sent again unchanged
        visit(3, "2024-03-01", "2024-03-02"),  # ambient by a later note
    ]
    notes = [{"note_id": 1, "encounter_id": 3, "created_time": ts("2024-08-01"), "ambient_session_ids": ["s"]}]
    return write_tables(spark, scratch + "/in", {"encounters": encounters, "notes": notes})


EXPECTED = [(d("2024-04-01"), 3, 3, 0, 3), (d("2024-07-01"), 3, 3, 0, 2), (d("2024-10-01"), 3, 3, 1, 1)]


def test_an_encounter_moves_and_untouched_dates_stay(spark, location, scratch):
    out = scratch + "/out"
    assert sorted(map(tuple, closure_store.refresh_daily_closure(spark, location, out).collect())) == EXPECTED
    dates = [str(r.encounter_date) for r in closure_store.stored_daily_closure(spark, out).collect()]
    assert sorted(dates) == ["2024-02-05", "2024-02-09", "2024-03-01"]
    (last,) = closure_store.refresh_log(spark, out).where("run_date = '2024-10-01'").collect()
    assert [p for p in os.listdir(f"{out}/days/run={last.run}") if p.startswith("encounter")] == ["encounter_date=2024-03-01"]
    once = normalized(closure_store.stored_daily_closure(spark, out).collect())
    assert sorted(map(tuple, closure_store.refresh_daily_closure(spark, location, out).collect())) == EXPECTED
    assert normalized(closure_store.stored_daily_closure(spark, out).collect()) == once


def test_a_stopped_run_is_done_again(spark, location, scratch, monkeypatch):
    out = scratch + "/out"
    closure_store.refresh_daily_closure(spark, location, out, through=d("2024-04-01"))
    before = normalized(closure_store.stored_daily_closure(spark, out).collect())
    read = closure_store._read

    def stop_after_writing(spark, path, schema):
        if "/days/run=" in path:
            raise KeyboardInterrupt
        return read(spark, path, schema)

    with monkeypatch.context() as patched:
        patched.setattr(closure_store, "_read", stop_after_writing)
        with pytest.raises(KeyboardInterrupt):
            closure_store.refresh_daily_closure(spark, location, out)
    assert normalized(closure_store.stored_daily_closure(spark, out).collect()) == before
    assert sorted(map(tuple, closure_store.refresh_daily_closure(spark, location, out).collect())) == EXPECTED


def test_no_arrivals_give_no_runs(spark, scratch):
    location = write_tables(spark, scratch + "/in", {})
    assert job("refresh_daily_closure")(spark, location, scratch + "/out").collect() == []
    assert closure_store.stored_daily_closure(spark, scratch + "/out").collect() == []
