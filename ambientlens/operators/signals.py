"""Detection of ambient documentation.

Four kinds of evidence mark an encounter as documented with the ambient tool:

* ``sde``  - a structured data element of the tool filed on the encounter with
  at least one recorded value;
* ``nas``  - a note whose sections carry an ambient session id ('' counts,
  only NULL does not);
* ``attr`` - a note with an attribution row from the tool's source code;
* ``dxr``  - a document received for the encounter that has note sections.

The evidence of all four is one tagged frame.  Flags per encounter come from a
single aggregation over it, with partial aggregation before the shuffle, so an
encounter with thousands of evidence rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.expressions import SIGNALS, flag

EVIDENCE_TIME = {
    "sde": "recorded_time",
    "nas": "created_time",
    "attr": "created_time",
    "dxr": "received_time",
}


def has_session(sessions: str = "ambient_session_ids") -> Column:
    """The note's session list holds a non-NULL element."""
    return F.coalesce(F.exists(F.col(sessions), lambda x: x.isNotNull()), F.lit(False))


def has_source(source: int, sources: str = "attribution_sources") -> Column:
    """The note's attribution list contains ``source``."""
    return F.coalesce(F.exists(F.col(sources), lambda x: x == F.lit(source)), F.lit(False))


def non_empty(array_col: str) -> Column:
    return F.coalesce(F.size(F.col(array_col)) > 0, F.lit(False))


def element_fires(cfg: ReportConfig) -> Column:
    return F.col("element_id").isin(list(cfg.element_ids)) & non_empty("element_values")


def document_fires() -> Column:
    return non_empty("section_names")


def firing_elements(data_elements: DataFrame, cfg: ReportConfig) -> DataFrame:
    return data_elements.where(F.col("encounter_id").isNotNull() & element_fires(cfg))


def session_notes(notes: DataFrame) -> DataFrame:
    return notes.where(F.col("encounter_id").isNotNull() & has_session())


def attributed_notes(notes: DataFrame, cfg: ReportConfig) -> DataFrame:
    return notes.where(F.col("encounter_id").isNotNull() & has_source(cfg.attribution_source))


def firing_documents(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("encounter_id").isNotNull() & document_fires())


def _tagged(df: DataFrame, bits: dict[str, Column], time_col: str) -> DataFrame:
    return df.select(
        "encounter_id",
        *[bits.get(s, F.lit(0)).alias(s) for s in SIGNALS],
        F.col(time_col).alias("evidence_time"),
    )


def evidence_rows(t, cfg: ReportConfig) -> DataFrame:
    """Every firing evidence row: ``encounter_id``, one 0/1 column per signal, ``evidence_time``.

    A note that has both a session and an attribution is one row with both bits.
    """
    notes = t.notes.where(F.col("encounter_id").isNotNull())
    nas, attr = flag(has_session()), flag(has_source(cfg.attribution_source))
    note_part = _tagged(notes, {"nas": nas, "attr": attr}, "created_time").where(
        (F.col("nas") == 1) | (F.col("attr") == 1)
    )
    elem_part = _tagged(firing_elements(t.data_elements, cfg), {"sde": F.lit(1)}, "recorded_time")
    doc_part = _tagged(firing_documents(t.received_documents), {"dxr": F.lit(1)}, "received_time")
    return note_part.unionByName(elem_part).unionByName(doc_part)


def signal_flags(t, cfg: ReportConfig, with_first_time: bool = False) -> DataFrame:
    """Per encounter with any evidence: ``sde``, ``nas``, ``attr``, ``dxr`` as 0/1.

    With ``with_first_time``, also ``first_evidence_time``, the earliest time
    of a firing evidence row.
    """
    aggs = [F.max(s).cast("int").alias(s) for s in SIGNALS]
    if with_first_time:
        aggs.append(F.min("evidence_time").alias("first_evidence_time"))
    return evidence_rows(t, cfg).groupBy("encounter_id").agg(*aggs)


def with_signal_flags(population: DataFrame, flags: DataFrame) -> DataFrame:
    """Adds the four 0/1 signal columns and ``ambient_flag`` to every encounter of ``population``."""
    joined = population.join(flags.select("encounter_id", *SIGNALS), "encounter_id", "left")
    for s in SIGNALS:
        joined = joined.withColumn(s, F.coalesce(F.col(s), F.lit(0)).cast("int"))
    return joined.withColumn("ambient_flag", F.greatest(*[F.col(s) for s in SIGNALS]).cast("int"))


def encounter_signal_flags(population: DataFrame, flags: DataFrame) -> DataFrame:
    """``encounter_id``, the four flags, ``any_signal`` and ``signal_count`` per encounter."""
    df = with_signal_flags(population.select("encounter_id"), flags)
    return df.select(
        "encounter_id",
        *SIGNALS,
        F.col("ambient_flag").alias("any_signal"),
        sum((F.col(s) for s in SIGNALS), F.lit(0)).cast("int").alias("signal_count"),
    )


def ambient_encounter_ids(population: DataFrame, flags: DataFrame) -> DataFrame:
    """Encounters of ``population`` with at least one signal, each once."""
    return population.select("encounter_id").join(flags.select("encounter_id"), "encounter_id", "left_semi")
