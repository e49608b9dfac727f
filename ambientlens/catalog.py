"""Every job of the library by name.

Each entry is a function of ``(spark, location)`` - plus optional keyword
parameters - that reads the input tables under ``location`` and returns a
DataFrame.  ``python -m ambientlens <name> <location>`` runs one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from .plans import adoption, closure, closure_store, cohort_copy, comparison, components, current_table, event_log, ingest, loads, models
from .plans import population, quality, reports, requests, restatement, revenue, start_effect, unlinked_notes, unpaid
from .streaming import jobs as streaming

_MODULES = (
    reports, components, adoption, closure, revenue, quality, models, comparison, event_log, requests, restatement, unlinked_notes,
    population, start_effect, unpaid,
)
_DIRECT = {
    "apply_extract_loads": loads.apply_extract_loads,
    "extract_cohort_tables": cohort_copy.extract_cohort_tables,
    "ingest_encounter_extracts": ingest.ingest_encounter_extracts,
    "upsert_current_encounters": ingest.upsert_current_encounters,
    "ingest_note_evidence": ingest.ingest_note_evidence,
    "ingest_transactions": ingest.ingest_transactions,
    "ingest_billing_chain": ingest.ingest_billing_chain,
    "load_reference_tables": ingest.load_reference_tables,
    "publish_report_snapshots": ingest.publish_report_snapshots,
    "current_encounter_table_reports": current_table.current_encounter_table_reports,
    "incremental_ambient_encounters": ingest.incremental_ambient_encounters,
    "refresh_daily_closure": closure_store.refresh_daily_closure,
    "streaming_ambient_detection": streaming.streaming_ambient_detection,
    "streaming_daily_adoption": streaming.streaming_daily_adoption,
    "streaming_transaction_rvu_totals": streaming.streaming_transaction_rvu_totals,
    "streaming_denial_alerts": streaming.streaming_denial_alerts,
    "streaming_encounter_upsert": streaming.streaming_encounter_upsert,
}


def jobs() -> dict[str, Callable]:
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and attr != "as_job" and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    found.update(_DIRECT)
    return dict(sorted(found.items()))


def job(name: str) -> Callable:
    try:
        return jobs()[name]
    except KeyError:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(jobs())}") from None
