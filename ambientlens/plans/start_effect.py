"""What changes for providers once they start ambient documentation, against providers who have not started yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators.cohort import restrict_to
from .inputs import ReportInputs, as_job

MEASURES = ("closure_hours", "after_hours_pct")
_WINDOW_MONTHS = 12


def written_after_hours(time: str) -> Column:
    """Whether a time is on a weekend, before 07:00 or from 18:00."""
    return F.dayofweek(time).isin(1, 7) | ~F.hour(time).between(7, 17)


def start_effects(months: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Difference in differences around the start month, for each measure and number of months since then.

    ``months`` has one row a provider and ``month`` (a running number), with ``started`` telling
    whether the provider used the tool in it, and ``<measure>_n`` and ``<measure>_sum`` for each measure.
    Providers who start in one month are compared with those who start after both that
    month and the month looked at, or never; each change is taken from the month before the start.
    """
    provider = Window.partitionBy("provider_id")
    cells = (
        months.withColumn("start", F.min(F.when(F.col("started"), F.col("month"))).over(provider))
        .select("start", "month", F.inline(F.array(*(
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}_n").alias("n"), F.col(f"{m}_sum").alias("total")) for m in measures
        ))))
        .groupBy("measure", "start", "month")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .where("n > 0")
    )
    # From here on there is at most one row for each two months and measure.
    mean = (F.col("total") / F.col("n")).alias("mean")
    starting = cells.where("start is not null")
    base = starting.where("month = start - 1").select("measure", "start", mean.alias("base"))
    pairs = starting.select("measure", "start", "month", "n", mean).join(base, ["measure", "start"])
    pairs = pairs.where((F.abs(F.col("month") - F.col("start")) <= _WINDOW_MONTHS) & (F.col("month") != F.col("start") - 1))

    def control(month, name: str) -> DataFrame:
        others = cells.select("measure", F.col("start").alias("other_start"), F.col("month").alias("at"), F.col("n").alias("m"), F.col("total").alias("t"))
        later = F.col("other_start").isNull() | (F.col("other_start") > F.greatest("start", "month"))
        found = pairs.select("measure", "start", "month", month.alias("at")).join(others, ["measure", "at"]).where(later)
        return found.groupBy("measure", "start", "month").agg((F.sum("t") / F.sum("m")).alias(name))

    key = ["measure", "start", "month"]
    compared = pairs.join(control(F.col("month"), "control"), key).join(control(F.col("start") - 1, "control_base"), key)
    effect = (F.col("mean") - F.col("base")) - (F.col("control") - F.col("control_base"))
    return compared.groupBy("measure", (F.col("month") - F.col("start")).cast("int").alias("months_since")).agg(
        F.count("*").alias("start_months"),
        F.sum("n").alias("encounters"),
        (F.sum(effect * F.col("n")) / F.sum("n")).alias("effect"),
    )


def ambient_start_effect(inputs: ReportInputs) -> DataFrame:
    """Change in hours to close and in notes written out of hours, by months since a provider's first ambient month.

    The share of an encounter's notes written on weekends, before 07:00 or from 18:00 is in
    percent.  Encounters without a provider are left out, and those without notes or without
    both times from the measure that needs them.
    """
    visits = inputs.flagged_cohort(columns=("checkin_time", "effective_time", "close_time")).where("visit_provider_id is not null")
    notes = restrict_to(inputs.facts.notes, inputs.cohort(columns=())).groupBy("encounter_id").agg(
        (100 * F.avg(written_after_hours("created_time").cast("int"))).alias("after_hours_pct")
    )
    rows = visits.join(notes, "encounter_id", "left").select(
        F.col("visit_provider_id").alias("provider_id"),
        (F.year("contact_date") * 12 + F.month("contact_date")).alias("month"),
        "ambient_flag",
        X.closure_hours(inputs.cfg.start_time_column, "close_time").alias("closure_hours"),
        "after_hours_pct",
    )
    sums = [f(m).alias(f"{m}_{name}") for m in MEASURES for f, name in ((F.count, "n"), (F.sum, "sum"))]
    return start_effects(rows.groupBy("provider_id", "month").agg((F.max("ambient_flag") == 1).alias("started"), *sums))


ambient_start_effect_job = as_job(ambient_start_effect)
