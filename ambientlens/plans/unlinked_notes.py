"""Proposals for notes that name no known encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import cohort as cohort_ops, signals
from .inputs import COHORT_COLUMNS, ReportInputs, as_job


def unlinked_notes(notes: DataFrame, encounters: DataFrame) -> DataFrame:
    """Notes whose encounter is NULL or has no row."""
    named = notes.where(F.col("encounter_id").isNotNull())
    unknown = named.join(encounters.select("encounter_id").distinct(), "encounter_id", "left_anti")
    # Notes without an encounter need no join, which would bring all of them to one task.
    return notes.where(F.col("encounter_id").isNull()).unionByName(unknown)


def latest_visits(notes: DataFrame, visits: DataFrame) -> DataFrame:
    """``note_id`` and the login's latest visit not after the note: ``checkin_time`` and ``encounter_id``.

    ``notes`` has ``login``, ``note_id`` and ``created_time``, ``visits`` ``login``, ``checkin_time`` and
    ``encounter_id``.  Of visits at the same time the smallest encounter counts.  Visits and notes
    of a login are sorted together day by day, so a busy login spreads over many tasks, and
    the last visit of each day is carried to the days after it.
    """
    visit = F.struct("checkin_time", (-F.col("encounter_id")).alias("order"))
    arrivals = visits.select("login", F.col("checkin_time").alias("at"), visit.alias("visit"), F.lit(None).cast("bigint").alias("note_id"))
    written = notes.select("login", F.col("created_time").alias("at"), "note_id")
    events = arrivals.unionByName(written, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    daily = events.groupBy("login", "day").agg(F.max("visit").alias("last_visit"))
    earlier = Window.partitionBy("login").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("login", "day", F.max("last_visit").over(earlier).alias("day_before"))

    so_far = Window.partitionBy("login", "day").orderBy("at", F.col("note_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("same_day", F.max("visit").over(so_far)).where(F.col("note_id").isNotNull())
    latest = found.join(daily, ["login", "day"]).select("note_id", F.coalesce("same_day", "day_before").alias("visit"))
    return latest.select("note_id", "visit.checkin_time", (-F.col("visit.order")).alias("encounter_id"))


def match_unlinked_notes(inputs: ReportInputs) -> DataFrame:
    """For each note without a known encounter, the visit its author most likely wrote it for.

    That is the author's latest check-in before the note.  ``adds_ambient`` marks notes that
    show ambient use on an encounter that has no signal yet, which the reports therefore miss.
    """
    current = inputs.current_of(("checkin_time",)).select(*COHORT_COLUMNS, "checkin_time")
    logins = inputs.t.providers.where(F.col("user_id").isNotNull()).select(
        F.col("provider_id").alias("visit_provider_id"), F.col("user_id").alias("login")
    )
    visits = (
        cohort_ops.filter_status_or_missing(current, inputs.cfg.statuses)
        .where(F.col("checkin_time").isNotNull())
        .join(logins.distinct(), "visit_provider_id")
        .select("login", "checkin_time", "encounter_id")
    )
    ambient = signals.has_session() | signals.has_source(inputs.cfg.attribution_source)
    notes = inputs.t.notes.select(
        "encounter_id", "note_id", "created_time", F.col("author_user_id").alias("login"), X.flag(ambient).alias("ambient_note")
    )
    notes = unlinked_notes(notes, inputs.t.encounters).drop("encounter_id")
    authored = notes.where(F.col("login").isNotNull())
    found = authored.join(latest_visits(authored, visits), "note_id")
    found = found.unionByName(notes.where(F.col("login").isNull()), allowMissingColumns=True)
    known = found.join(signals.signal_flags(inputs.t, inputs.cfg).select("encounter_id", F.lit(1).alias("_ambient")), "encounter_id", "left")
    adds = (F.col("ambient_note") == 1) & F.col("encounter_id").isNotNull() & F.col("_ambient").isNull()
    return known.select(
        "note_id",
        F.col("encounter_id").alias("proposed_encounter_id"),
        X.elapsed_hours_floor("checkin_time", "created_time").alias("hours_after_checkin"),
        "ambient_note",
        X.flag(adds).alias("adds_ambient"),
    )


match_unlinked_notes_job = as_job(match_unlinked_notes)
