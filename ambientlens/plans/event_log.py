"""One time-ordered log of everything that happened to an encounter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import signals
from .inputs import ReportInputs, as_job

#: Kinds of events, in their order at equal times.
EVENTS = ("checkin", "close", "note", "element", "document", "charge", "denial")


def _events(rows: DataFrame, event: str, time: str, source: str | None = None, ambient: Column | None = None) -> DataFrame:
    at = F.col(time).cast("timestamp_ntz")
    return rows.where(F.col("encounter_id").isNotNull() & at.isNotNull()).select(
        "encounter_id", F.lit(EVENTS.index(event)).alias("kind"), at.alias("event_time"),
        (F.col(source) if source else F.lit(None)).cast("bigint").alias("source_id"),
        (F.lit(0) if ambient is None else X.flag(ambient)).alias("ambient"),
    )


def fact_events(inputs: ReportInputs) -> DataFrame:
    """Events of notes, evidence, charges and denials, whatever encounter they name."""
    t, cfg = inputs.t, inputs.cfg
    charges = t.transactions.where("tx_type = 1").select("encounter_id", "post_date").distinct()
    invoices = t.invoices.where(F.col("account_id").isNotNull()).select("invoice_id", "account_id")
    accounts = t.accounts.select("account_id", F.col("primary_encounter_id").alias("encounter_id"))
    denials = t.denials.join(invoices, "invoice_id").join(accounts, "account_id")
    ambient_note = signals.has_session() | signals.has_source(cfg.attribution_source)
    parts = [
        _events(t.notes, "note", "created_time", "note_id", ambient_note),
        _events(t.data_elements, "element", "recorded_time", "value_id", signals.element_fires(cfg)),
        _events(t.received_documents, "document", "received_time", "document_id", signals.document_fires()),
        _events(charges, "charge", "post_date"),
        _events(denials, "denial", "denial_date", "denial_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def encounter_event_log(inputs: ReportInputs) -> DataFrame:
    """All events of each cohort encounter, numbered by time, with the minutes since the one before.

    Shows where an encounter's time goes and which note, element or document made it ambient.
    Charges of a day are one event and are combined before they are shuffled, so a long stay has
    at most one for each day.
    """
    visits = inputs.cohort(columns=("checkin_time", "close_time"))
    own = _events(visits, "checkin", "checkin_time").unionByName(_events(visits, "close", "close_time"))
    facts = fact_events(inputs).join(inputs.cohort(columns=()).select("encounter_id"), "encounter_id", "left_semi")
    order = Window.partitionBy("encounter_id").orderBy("event_time", "kind", "source_id")
    seconds = [F.unix_micros(time.cast("timestamp")) for time in (F.col("event_time"), F.lag("event_time").over(order))]
    return (
        own.unionByName(facts)
        .select("*", F.row_number().over(order).alias("position"), F.floor((seconds[0] - seconds[1]) / 60_000_000).alias("minutes_since_previous"))
        .select(
            "encounter_id", "position", F.element_at(F.array(*map(F.lit, EVENTS)), F.col("kind") + 1).alias("event"),
            "event_time", "source_id", "ambient", "minutes_since_previous",
        )
    )


encounter_event_log_job = as_job(encounter_event_log)
