"""Applying extract loads: late and repeated rows, repeated runs, and runs that stop half-way."""

from __future__ import annotations

import pytest

from ambientlens.plans import loads
from builders import d, ts, write_tables

SENT = [
    # load, encounter, extract: encounter 1 is updated, then sent again, then an old version arrives late
    (1, 1, 5), (1, 2, 5), (2, 1, 9), (2, 1, 8), (3, 1, 9), (3, 3, 6), (4, 1, 7), (4, 2, 6), (4, 9, 9),
]


@pytest.fixture()
def location(spark, scratch):
    def at(day):
        return ts(f"2024-02-{day:02d} 08:00:00")

    rows = sorted({(encounter, extract) for _, encounter, extract in SENT if encounter != 9})
    encounters = [
        {"encounter_id": e, "contact_date": d("2024-02-01"), "effective_time": at(1), "los_cpt_code": f"v{x}", "extract_time": at(x)}
        for e, x in rows
    ]
    manifest = [{"load_row_id": i, "load_id": load, "encounter_id": e, "extract_time": at(x)} for i, (load, e, x) in enumerate(SENT)]
    return write_tables(spark, scratch + "/in", {"encounters": encounters + encounters[:2], "encounter_loads": manifest})


EXPECTED = [(1, 2, 0, 2, 0, 0, 2), (2, 2, 0, 0, 1, 0, 2), (3, 2, 0, 1, 0, 1, 3), (4, 3, 1, 0, 1, 1, 3)]


def state(spark, out):
    log = loads.load_log(spark, out).select("load_id", *loads._COUNTS)
    table = loads.current_table(spark, out).select("encounter_id", "los_cpt_code")
    return sorted(map(tuple, log.collect())), sorted(map(tuple, table.collect()))


def test_log_and_table_hold_the_latest_arrived_rows(spark, location, scratch):
    loads.apply_extract_loads(spark, location, scratch + "/out")
    once = state(spark, scratch + "/out")
    assert once == (EXPECTED, [(1, "v9"), (2, "v6"), (3, "v6")])
    loads.apply_extract_loads(spark, location, scratch + "/out")
    assert state(spark, scratch + "/out") == once
    (missing,) = spark.read.parquet(scratch + "/out/runs/*/missing_rows").collect()
    assert (missing.load_id, missing.encounter_id) == (4, 9)


@pytest.mark.parametrize("first_run", [1, 2, 3])
def test_loads_applied_in_several_runs_give_the_same_log_and_table(spark, location, scratch, first_run):
    loads.apply_extract_loads(spark, location, scratch + "/out", through_load=first_run)
    loads.apply_extract_loads(spark, location, scratch + "/out")
    assert state(spark, scratch + "/out") == (EXPECTED, [(1, "v9"), (2, "v6"), (3, "v6")])


def test_a_run_that_stops_before_its_log_is_written_changes_nothing(spark, location, scratch, monkeypatch):
    out = scratch + "/out"
    loads.apply_extract_loads(spark, location, out, through_load=2)
    before = state(spark, out)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(loads, "count_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            loads.apply_extract_loads(spark, location, out)
    assert state(spark, out) == before
    loads.apply_extract_loads(spark, location, out)
    assert state(spark, out) == (EXPECTED, [(1, "v9"), (2, "v6"), (3, "v6")])


def test_nothing_sent_gives_an_empty_log(spark, scratch):
    location = write_tables(spark, scratch + "/in", {})
    assert loads.apply_extract_loads(spark, location, scratch + "/out").collect() == []
    assert loads.current_table(spark, scratch + "/out").collect() == []
