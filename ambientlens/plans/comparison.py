"""Ambient encounters against others of the same provider, encounter type and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from .inputs import ReportInputs, as_job

MEASURES = ("closure_hours", "work_rvu", "denied_pct")


def compare_matched(rows: DataFrame, group: list[str], by: list[str], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Means of ambient and other rows over groups that have both, for each ``by`` and measure.

    ``rows`` has 0 or 1 in ``ambient_flag`` and numbers in ``measures``; a NULL leaves the row out of
    that measure.  A group's mean of other rows counts as often as the group has ambient rows,
    so both means describe the same mix of groups.
    """
    ambient = F.col("ambient_flag") == 1

    def summary(measure: str):
        value = F.col(measure).cast("double")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(F.when(ambient, value)).alias("ambient"), F.sum(F.when(ambient, value)).alias("ambient_sum"),
            F.count(F.when(~ambient, value)).alias("other"), F.avg(F.when(~ambient, value)).alias("other_mean"),
        )

    groups = rows.groupBy(*by, *group).agg(F.array(*map(summary, measures)).alias("found"))
    matched = groups.select(*by, F.inline("found")).where("ambient > 0 and other > 0")
    return matched.groupBy(*by, "measure").agg(
        F.count("*").alias("matched_groups"),
        F.sum("ambient").alias("ambient_encounters"),
        F.sum("other").alias("other_encounters"),
        (F.sum("ambient_sum") / F.sum("ambient")).alias("ambient_mean"),
        (F.sum(F.col("other_mean") * F.col("ambient")) / F.sum("ambient")).alias("other_mean"),
    )


def matched_ambient_comparison(inputs: ReportInputs) -> DataFrame:
    """Hours to close, billed work RVUs and denials of ambient encounters beside comparable others.

    One row for every configured encounter type and measure, also where nothing is comparable.
    """
    rows = (
        inputs.flagged_cohort(columns=("checkin_time", "close_time"))
        .where(F.col("visit_provider_id").isNotNull())
        .join(inputs.transaction_rvus, "encounter_id", "left")
        .join(inputs.initial_denials, "encounter_id", "left")
        .select(
            "encounter_type_code", "visit_provider_id", F.trunc("contact_date", "quarter").alias("quarter"), "ambient_flag",
            X.closure_hours("checkin_time", "close_time").alias("closure_hours"),
            F.coalesce("work_rvu_total", F.lit(0)).alias("work_rvu"),
            (F.col("initial_denial_flag") * 100).alias("denied_pct"),
        )
    )
    found = compare_matched(rows, ["visit_provider_id", "quarter"], ["encounter_type_code"])
    wanted = [(code, measure) for code in inputs.cfg.encounter_types for measure in MEASURES]
    all_rows = inputs.spark.createDataFrame(wanted, "encounter_type_code int, measure string")
    counts = ("matched_groups", "ambient_encounters", "other_encounters")
    return all_rows.join(found, ["encounter_type_code", "measure"], "left").select(
        "encounter_type_code", "measure", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "ambient_mean", "other_mean"
    )


matched_ambient_comparison_job = as_job(matched_ambient_comparison)
