"""The reports' building blocks, each runnable on its own.

These are the intermediate results every report is composed of - the cohort,
the ambient set, signal flags, credited note authors, billed work RVUs and
denial flags - exposed as queries so each step can be inspected and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import billing, signals
from ..operators.attribution import (
    credited_authors,
    first_note_authors,
    note_signal_candidates,
    resolve_credited_provider,
)
from .inputs import ReportInputs, as_job


def encounter_cohort(inputs: ReportInputs) -> DataFrame:
    """Current encounters in the window of the configured types, status listed or missing."""
    return inputs.cohort(columns=()).select("encounter_id", "contact_date", "encounter_type_code", "appt_status_code")


def ambient_encounters(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters with at least one ambient signal, each once."""
    return signals.ambient_encounter_ids(inputs.cohort(columns=()), inputs.flags)


def encounter_signal_flags(inputs: ReportInputs) -> DataFrame:
    """Per cohort encounter: the four 0/1 signal flags, their OR and their sum."""
    return signals.encounter_signal_flags(inputs.cohort(columns=()), inputs.flags)


def strict_note_signal_candidates(inputs: ReportInputs) -> DataFrame:
    """Notes that can credit an author for a signal on strict-cohort encounters."""
    return note_signal_candidates(inputs.cohort(strict=True, columns=()), inputs.t, inputs.cfg)


def strict_first_note_authors(inputs: ReportInputs) -> DataFrame:
    """Per strict-cohort encounter and note signal: the lowest qualifying note and its author."""
    return first_note_authors(inputs.cohort(strict=True, columns=()), inputs.credit)


def ambient_author_pairs(inputs: ReportInputs) -> DataFrame:
    """Distinct (encounter, author) pairs crediting ambient use, with an authorless pair for documents."""
    rows = credited_authors(inputs.cohort(strict=True, columns=()).select("encounter_id"), inputs.credit)
    return rows.where(F.col("ambient_flag") == 1).select("encounter_id", "author_user_id")


def credited_provider_rows(inputs: ReportInputs) -> DataFrame:
    """Per strict-cohort encounter and credited author: the credited provider."""
    population = inputs.cohort(strict=True, columns=()).select("encounter_id", "visit_provider_id")
    rows = resolve_credited_provider(credited_authors(population, inputs.credit), inputs.t.providers)
    return rows.select("encounter_id", "author_user_id", "ambient_flag", "provider_id", "provider_name")


def cohort_transaction_rvus(inputs: ReportInputs) -> DataFrame:
    """Per cohort encounter with a work-RVU line: the summed RVUs and highest place type."""
    return inputs.cohort(columns=()).select("encounter_id").join(inputs.transaction_rvus, "encounter_id", "inner")


def cohort_initial_denials(inputs: ReportInputs) -> DataFrame:
    """Per cohort encounter that is an account's primary encounter: initial-denial flag and count."""
    return inputs.cohort(columns=()).select("encounter_id").join(inputs.initial_denials, "encounter_id", "inner")


def lowest_note_per_encounter(inputs: ReportInputs) -> DataFrame:
    """Per cohort encounter: its lowest note id (NULL if none) and its number of notes."""
    summary = billing.note_summary(inputs.t.notes)
    return (
        inputs.cohort(columns=())
        .select("encounter_id")
        .join(summary, "encounter_id", "left")
        .select("encounter_id", "note_id", F.coalesce("note_count", F.lit(0)).cast("bigint").alias("note_count"))
    )


encounter_cohort_job = as_job(encounter_cohort)
ambient_encounters_job = as_job(ambient_encounters)
encounter_signal_flags_job = as_job(encounter_signal_flags)
note_signal_candidates_job = as_job(strict_note_signal_candidates)
first_note_authors_job = as_job(strict_first_note_authors)
ambient_authors_job = as_job(ambient_author_pairs)
credited_providers_job = as_job(credited_provider_rows)
transaction_rvus_job = as_job(cohort_transaction_rvus)
initial_denials_job = as_job(cohort_initial_denials)
lowest_note_per_encounter_job = as_job(lowest_note_per_encounter)
