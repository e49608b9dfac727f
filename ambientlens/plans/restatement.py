"""How a month's ambient share changed after the month ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import cohort as cohort_ops, signals
from .inputs import COHORT_COLUMNS, ReportInputs, as_job


def month_states(encounters: DataFrame) -> DataFrame:
    """Versions of encounters that count in the month of their contact date, with ``in_first`` and ``in_final``.

    A version is valid from its ``extract_time`` to that of the next one.  It is in the first
    state if that period covers the end of its own month, and in the final state if no other follows.
    """
    by_time = Window.partitionBy("encounter_id").orderBy("extract_time")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    versions = (
        encounters.where(F.col("encounter_id").isNotNull())
        .withColumn("month", X.month_start("contact_date"))
        .withColumn("replaced", F.lead("extract_time").over(by_time))
    )
    known = (F.col("extract_time") < month_end) & F.coalesce(F.col("replaced") >= month_end, F.lit(True))
    return versions.withColumn("in_first", known).withColumn("in_final", F.col("replaced").isNull())


def month_end_restatement(inputs: ReportInputs) -> DataFrame:
    """Each month's encounters and ambient share as known when it ended, as known now, and what changed.

    ``added`` encounters are in the month only now, ``removed`` ones were only then, and
    ``relabelled`` ones were then and are now, but got their first ambient evidence later.
    All months come from one pass: a version's period of validity says whether it was the
    current one when its month ended, and an encounter's earliest evidence whether it was ambient.
    """
    states = cohort_ops.cohort(month_states(inputs.t.encounters.select(*COHORT_COLUMNS)), inputs.cfg)
    members = (
        states.where("in_first or in_final")
        .groupBy("encounter_id", "month")
        .agg(F.max("in_first").alias("in_first"), F.max("in_final").alias("in_final"))
    )
    evidence = signals.signal_flags(inputs.t, inputs.cfg, with_first_time=True).select(
        "encounter_id", "first_evidence_time", F.lit(True).alias("ambient")
    )
    seen = members.join(evidence, "encounter_id", "left")
    now = F.coalesce("ambient", F.lit(False))
    then = F.coalesce(F.col("first_evidence_time") < F.add_months("month", 1).cast("timestamp_ntz"), F.lit(False))
    first, final = F.col("in_first"), F.col("in_final")
    counts = seen.groupBy("month").agg(
        F.count_if(first).alias("first_total"),
        F.count_if(first & then).alias("first_ambient"),
        F.count_if(final).alias("final_total"),
        F.count_if(final & now).alias("final_ambient"),
        F.count_if(final & ~first).alias("added"),
        F.count_if(first & ~final).alias("removed"),
        F.count_if(first & final & (then != now)).alias("relabelled"),
    )
    return counts.select(
        "month",
        "first_total", "first_ambient", X.pct("first_ambient", "first_total").alias("first_pct"),
        "final_total", "final_ambient", X.pct("final_ambient", "final_total").alias("final_pct"),
        "added", "removed", "relabelled",
    )


month_end_restatement_job = as_job(month_end_restatement)
