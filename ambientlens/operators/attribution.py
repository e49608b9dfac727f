"""Crediting ambient encounters to note authors.

For each encounter and note signal the author of the lowest-numbered
qualifying note is credited, even when that author is NULL:

* SDE credits the lowest note of any kind on an encounter whose SDE fires (so
  an SDE encounter without a note credits nobody here);
* NAS credits the lowest note with an ambient session;
* ATTR credits the lowest note attributed to the tool.

A received document credits an authorless pair.  The distinct (encounter,
author) pairs are the ambient rows of the closure reports; an encounter can
contribute up to four of them.

All three lowest notes come from one aggregation over the notes
(``min`` of a ``(note_id, author)`` struct), partially aggregated before the
shuffle, instead of one window per signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from .signals import firing_documents, firing_elements, has_session, has_source

NOTE_SIGNALS = ("SDE", "NAS", "ATTR")


def _note(cond=None):
    s = F.struct(F.col("note_id").alias("note_id"), F.col("author_user_id").alias("author_user_id"))
    return s if cond is None else F.when(cond, s)


def note_credit(t, cfg: ReportConfig) -> DataFrame:
    """Per encounter with evidence: ``sde``, ``dxr`` 0/1 and the lowest notes.

    Columns ``first_note``, ``first_session_note``, ``first_attributed_note``
    are ``struct<note_id, author_user_id>`` or NULL.
    """
    notes = t.notes.where(F.col("encounter_id").isNotNull()).select(
        "encounter_id",
        F.lit(0).alias("sde"),
        F.lit(0).alias("dxr"),
        _note().alias("note"),
        _note(has_session()).alias("session_note"),
        _note(has_source(cfg.attribution_source)).alias("attributed_note"),
    )
    empty = F.lit(None).cast(notes.schema["note"].dataType)
    elements = firing_elements(t.data_elements, cfg).select(
        "encounter_id", F.lit(1).alias("sde"), F.lit(0).alias("dxr"),
        empty.alias("note"), empty.alias("session_note"), empty.alias("attributed_note"),
    )
    documents = firing_documents(t.received_documents).select(
        "encounter_id", F.lit(0).alias("sde"), F.lit(1).alias("dxr"),
        empty.alias("note"), empty.alias("session_note"), empty.alias("attributed_note"),
    )
    return (
        notes.unionByName(elements)
        .unionByName(documents)
        .groupBy("encounter_id")
        .agg(
            F.max("sde").alias("sde"),
            F.max("dxr").alias("dxr"),
            F.min("note").alias("first_note"),
            F.min("session_note").alias("first_session_note"),
            F.min("attributed_note").alias("first_attributed_note"),
        )
    )


def first_note_authors(population: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per encounter of ``population`` and note signal that fires, with its lowest note."""
    df = population.select("encounter_id").join(credit, "encounter_id", "inner")
    picks = F.array(
        F.when((F.col("sde") == 1) & F.col("first_note").isNotNull(),
               F.struct(F.lit("SDE").alias("signal"), F.col("first_note").alias("n"))),
        F.when(F.col("first_session_note").isNotNull(),
               F.struct(F.lit("NAS").alias("signal"), F.col("first_session_note").alias("n"))),
        F.when(F.col("first_attributed_note").isNotNull(),
               F.struct(F.lit("ATTR").alias("signal"), F.col("first_attributed_note").alias("n"))),
    )
    return (
        df.select("encounter_id", F.explode(F.filter(picks, lambda x: x.isNotNull())).alias("p"))
        .select(
            "encounter_id",
            F.col("p.signal").alias("signal"),
            F.col("p.n.note_id").alias("note_id"),
            F.col("p.n.author_user_id").alias("author_user_id"),
        )
    )


def credited_authors(population: DataFrame, credit: DataFrame) -> DataFrame:
    """Every encounter of ``population`` with its distinct credited authors.

    Columns: all of ``population``, ``author_user_id`` and ``ambient_flag``.
    An ambient encounter gives one row per distinct author (NULLs equal); any
    other encounter gives one row with a NULL author and ``ambient_flag`` 0.
    """
    empty = F.array().cast("array<string>")

    def credit_of(cond, note_col):
        return F.when(cond, F.array(F.col(f"{note_col}.author_user_id"))).otherwise(empty)

    df = population.join(credit, "encounter_id", "left")
    authors = F.array_distinct(
        F.concat(
            credit_of((F.col("sde") == 1) & F.col("first_note").isNotNull(), "first_note"),
            credit_of(F.col("first_session_note").isNotNull(), "first_session_note"),
            credit_of(F.col("first_attributed_note").isNotNull(), "first_attributed_note"),
            F.when(F.col("dxr") == 1, F.array(F.lit(None).cast("string"))).otherwise(empty),
        )
    )
    keep = [c for c in population.columns]
    return (
        df.select(*keep, authors.alias("_authors"))
        .withColumn("ambient_flag", (F.size("_authors") > 0).cast("int"))
        .select(*keep, "ambient_flag", F.explode_outer("_authors").alias("author_user_id"))
    )


def resolve_credited_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Adds ``provider_id`` and ``provider_name`` credited for each author row.

    Every provider whose login equals the author gives a row (a shared login
    credits each of its providers).  The id falls back to the visit provider's
    id and the name, separately, to the visit provider's name.
    """
    by_login = (
        providers.where(F.col("user_id").isNotNull()).select(
            F.col("user_id").alias("_login"),
            F.col("provider_id").alias("_author_provider_id"),
            F.col("provider_name").alias("_author_provider_name"),
        )
    )
    visit = (
        providers.select(
            F.col("provider_id").alias("_visit_provider"),
            F.col("provider_name").alias("_visit_provider_name"),
        )
    )
    return (
        df.join(by_login, df["author_user_id"] == by_login["_login"], "left")
        .join(visit, F.col("visit_provider_id") == visit["_visit_provider"], "left")
        .withColumn("author_matched", F.col("_author_provider_id").isNotNull())
        .withColumn("provider_id", F.coalesce("_author_provider_id", "visit_provider_id"))
        .withColumn("provider_name", F.coalesce("_author_provider_name", "_visit_provider_name"))
        .drop("_login", "_author_provider_id", "_author_provider_name", "_visit_provider", "_visit_provider_name")
    )


def note_signal_candidates(population: DataFrame, t, cfg: ReportConfig) -> DataFrame:
    """Distinct (encounter, signal, note, author) rows for every note that can credit a signal."""
    notes = t.notes.where(F.col("encounter_id").isNotNull()).select(
        "encounter_id", "note_id", "author_user_id",
        has_session().alias("_nas"), has_source(cfg.attribution_source).alias("_attr"),
    )
    notes = notes.join(population.select("encounter_id"), "encounter_id", "left_semi")
    sde_encounters = firing_elements(t.data_elements, cfg).select("encounter_id")
    sde = notes.join(sde_encounters, "encounter_id", "left_semi").select(
        "encounter_id", F.lit("SDE").alias("signal"), "note_id", "author_user_id")
    nas = notes.where("_nas").select("encounter_id", F.lit("NAS").alias("signal"), "note_id", "author_user_id")
    attr = notes.where("_attr").select("encounter_id", F.lit("ATTR").alias("signal"), "note_id", "author_user_id")
    return sde.unionByName(nas).unionByName(attr).distinct()
