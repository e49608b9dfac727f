"""Why the four reports count different encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import SIGNALS
from ..operators import cohort, signals
from .inputs import ReportInputs, as_job

#: The rules of each report, in the order in which they apply.
REPORT_RULES = {
    "adoption_by_encounter_type": ("date", "status"),
    "encounter_detection_audit": ("date", "type", "status", "missing_status"),
    "daily_closure_by_provider": ("date", "type", "status", "missing_status"),
    "encounter_financials": ("date", "type", "status", "no_appointment"),
}
REASONS = ("date", "type", "status", "missing_status", "no_appointment", "counted")


def report_population_bridge(inputs: ReportInputs) -> DataFrame:
    """Current encounters by report and the first rule that leaves them out, or ``counted``.

    One row for every report and reason, also where no encounter has it.  ``ambient_encounters`` counts those
    with a signal; the closure report sees a structured data element only on encounters that have a note.

    Encounters are counted once by their reasons in all reports, which are few combinations, and these
    counts are then listed by report.
    """
    t, cfg = inputs.t, inputs.cfg
    named = [
        table.where(F.col("encounter_id").isNotNull()).select("encounter_id").distinct().withColumn(flag, F.lit(True))
        for table, flag in ((t.notes, "has_note"), (t.appointments, "has_appointment"))
    ]
    encounters = signals.with_signal_flags(inputs.current_of(()), signals.signal_flags(t, cfg))
    for names in named:
        encounters = encounters.join(names, "encounter_id", "left")

    status = F.col("appt_status_code")
    left_out = {
        "date": ~cohort.in_window(F.col("contact_date"), cfg),
        "type": ~F.coalesce(F.col("encounter_type_code").isin(list(cfg.encounter_types)), F.lit(False)),
        "status": status.isNotNull() & ~cohort.isin_or_false(status, cfg.statuses),
        "missing_status": status.isNull(),
        "no_appointment": F.col("has_appointment").isNull(),
    }

    def reason(rules):
        return F.coalesce(*(F.when(left_out[rule], F.lit(rule)) for rule in rules), F.lit("counted"))

    element_with_note = F.when(F.col("has_note"), F.col("sde")).otherwise(0)
    in_closure = F.greatest(element_with_note, *(F.col(s) for s in SIGNALS if s != "sde"))
    counts = encounters.groupBy(*(reason(rules).alias(report) for report, rules in REPORT_RULES.items())).agg(
        F.count("*").alias("n"), F.sum("ambient_flag").alias("ambient"), F.sum(in_closure).alias("ambient_in_closure")
    )
    by_report = F.array(*(
        F.struct(
            F.lit(report).alias("report"), F.col(report).alias("reason"), F.col("n"),
            F.col("ambient_in_closure" if report == "daily_closure_by_provider" else "ambient").alias("ambient"),
        )
        for report in REPORT_RULES
    ))
    found = counts.select(F.inline(by_report)).groupBy("report", "reason").agg(F.sum("n").alias("n"), F.sum("ambient").alias("ambient"))
    every = inputs.spark.createDataFrame([(r, why) for r in REPORT_RULES for why in REASONS], "report string, reason string")
    return every.join(found, ["report", "reason"], "left").select(
        "report", "reason", F.coalesce("n", F.lit(0)).alias("encounters"), F.coalesce("ambient", F.lit(0)).alias("ambient_encounters")
    )


report_population_bridge_job = as_job(report_population_bridge)
