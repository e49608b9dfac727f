"""Time to close: distributions, provider comparisons, open and late work.

Hours to close count clock-hour boundaries between the check-in and the close
(see :func:`ambientlens.functions.expressions.closure_hours`).  The audit
population is the strict cohort; open-encounter aging and late notes use the
cohort with a missing status kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions import expressions as X
from ..operators import enrich
from ..operators.attribution import credited_authors, resolve_credited_provider
from .inputs import ReportInputs, as_job


def audit_hours(inputs: ReportInputs) -> DataFrame:
    """Strict-cohort encounters with ``ambient_flag`` and ``closure_hours``."""
    df = inputs.flagged_cohort(strict=True, columns=("department_id", "checkin_time", "effective_time", "close_time"))
    start = F.col(inputs.cfg.start_time_column)
    return df.withColumn("closure_hours", X.closure_hours(start, "close_time"))


def closure_bucket_share_by_specialty(inputs: ReportInputs) -> DataFrame:
    """Per specialty and ambient flag: share of closed encounters in each hours bucket."""
    df = enrich.with_department(audit_hours(inputs), inputs.t.departments, columns=("specialty",))
    h = F.col("closure_hours")
    out = df.groupBy("specialty", "ambient_flag").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count("closure_hours").alias("closed"),
        X.count_if(h <= 24).alias("_b24"),
        X.count_if((h > 24) & (h <= 48)).alias("_b48"),
        X.count_if((h > 48) & (h <= 72)).alias("_b72"),
        X.count_if(h > 72).alias("_bover"),
    )
    return out.select(
        "specialty", "ambient_flag", "encounters", "closed",
        X.pct("_b24", "closed").alias("pct_24h"),
        X.pct("_b48", "closed").alias("pct_48h"),
        X.pct("_b72", "closed").alias("pct_72h"),
        X.pct("_bover", "closed").alias("pct_over_72h"),
    )


def median_closure_hours_by_ambient(inputs: ReportInputs) -> DataFrame:
    """Exact median, mean and maximum hours to close per encounter type and ambient flag.

    ``median`` is an exact percentile whose state is a count per distinct hour
    value, so its memory is bounded by the range of hours, not by group size.
    """
    df = audit_hours(inputs).where(F.col("closure_hours").isNotNull())
    return df.groupBy("encounter_type_code", "ambient_flag").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.median("closure_hours").cast("double").alias("median_hours"),
        F.avg("closure_hours").cast("double").alias("mean_hours"),
        F.max("closure_hours").cast("int").alias("max_hours"),
    )


def closure_hours_percentiles_approx(inputs: ReportInputs, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours per department name and ambient flag.

    Uses a mergeable quantile sketch with rank error 1/``accuracy``, so the
    groups are combined map-side and each percentile is one of the group's values.
    """
    df = enrich.with_department(audit_hours(inputs), inputs.t.departments, columns=("department_name",))
    df = df.where(F.col("closure_hours").isNotNull())
    q = F.percentile_approx("closure_hours", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("department_name", "ambient_flag").agg(
        F.count(F.lit(1)).alias("encounters"), q.alias("_q")
    )
    return out.select(
        "department_name", "ambient_flag", "encounters",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def provider_closure_comparison(inputs: ReportInputs) -> DataFrame:
    """Per visit provider: mean hours to close, ambient versus not, and the difference."""
    df = audit_hours(inputs).where(F.col("closure_hours").isNotNull() & F.col("visit_provider_id").isNotNull())
    amb, h = F.col("ambient_flag") == 1, F.col("closure_hours")
    out = df.groupBy(F.col("visit_provider_id").alias("provider_id")).agg(
        X.count_if(amb).alias("ambient_closed"),
        X.count_if(~amb).alias("non_ambient_closed"),
        F.avg(F.when(amb, h)).cast("double").alias("ambient_mean_hours"),
        F.avg(F.when(~amb, h)).cast("double").alias("non_ambient_mean_hours"),
    )
    return out.where((F.col("ambient_closed") > 0) & (F.col("non_ambient_closed") > 0)).withColumn(
        "difference_hours", F.col("ambient_mean_hours") - F.col("non_ambient_mean_hours")
    )


def open_encounter_aging(inputs: ReportInputs, as_of: dt.date | None = None) -> DataFrame:
    """Open cohort encounters per visit provider and age band as of a date (default the run date)."""
    as_of = as_of or inputs.cfg.end_date
    df = inputs.cohort(columns=("close_time",)).where((F.col("contact_date") <= F.lit(as_of)) & F.col("close_time").isNull())
    age = F.datediff(F.lit(as_of), F.col("contact_date"))
    banded = df.select(
        F.col("visit_provider_id").alias("provider_id"),
        "contact_date",
        X.band(age, [("0-7", age <= 7), ("8-30", age <= 30), ("31-90", age <= 90)], ">90").alias("age_band"),
    )
    return banded.groupBy("provider_id", "age_band").agg(
        F.count(F.lit(1)).alias("open_encounters"), F.min("contact_date").alias("oldest_contact_date")
    )


def late_notes_after_close(inputs: ReportInputs) -> DataFrame:
    """Per author and month: notes on closed cohort encounters, those written after the close, and the worst lag."""
    closed = inputs.cohort(columns=("close_time",)).where(F.col("close_time").isNotNull()).select(
        "encounter_id", "close_time", X.month_start("contact_date").alias("month")
    )
    notes = inputs.t.notes.where(F.col("encounter_id").isNotNull()).select(
        "encounter_id", "author_user_id", "created_time"
    )
    df = notes.join(closed, "encounter_id", "inner")
    late = F.col("created_time") > F.col("close_time")
    return df.groupBy("author_user_id", "month").agg(
        F.count(F.lit(1)).alias("notes"),
        X.count_if(late).alias("late_notes"),
        F.max(F.when(late, X.elapsed_hours_floor("close_time", "created_time"))).alias("max_late_hours"),
    )


def author_not_visit_provider(inputs: ReportInputs) -> DataFrame:
    """Credited authors who resolve to a provider other than the encounter's visit provider."""
    population = inputs.cohort(strict=True, columns=()).select("encounter_id", "visit_provider_id")
    rows = resolve_credited_provider(credited_authors(population, inputs.credit), inputs.t.providers)
    differs = F.col("visit_provider_id").isNull() | (F.col("provider_id") != F.col("visit_provider_id"))
    return rows.where((F.col("ambient_flag") == 1) & F.col("author_matched") & differs).select(
        "encounter_id", "author_user_id", "provider_id", "visit_provider_id"
    )


closure_bucket_share_by_specialty_job = as_job(closure_bucket_share_by_specialty)
median_closure_hours_by_ambient_job = as_job(median_closure_hours_by_ambient)
closure_hours_percentiles_approx_job = as_job(closure_hours_percentiles_approx)
provider_closure_comparison_job = as_job(provider_closure_comparison)
late_notes_after_close_job = as_job(late_notes_after_close)
author_not_visit_provider_job = as_job(author_not_visit_provider)


def open_encounter_aging_job(
    spark: SparkSession, location: str, cfg: ReportConfig | None = None, as_of: dt.date | None = None
) -> DataFrame:
    return open_encounter_aging(ReportInputs.load(spark, location, cfg), as_of)
