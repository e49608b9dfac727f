"""Ambient adoption over time, by provider, specialty and department.

All queries start from the flagged cohort: current encounters in the window of
the configured types with status listed or missing, each marked ambient when
any of the four signals fires.  Per-provider results are computed from a
pre-aggregate at (provider, contact date) grain, so the busiest provider is
combined map-side and never sits whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import enrich, signals
from .inputs import ReportInputs, as_job


def _flagged(inputs: ReportInputs) -> DataFrame:
    return inputs.flagged_cohort(columns=("department_id",))


def _share(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.sum("ambient_flag").cast("bigint").alias("ambient_encounters"),
        )
        .withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))
    )


def adoption_by_provider_month(inputs: ReportInputs) -> DataFrame:
    """Monthly ambient share per visit provider (NULL provider a group)."""
    df = _flagged(inputs).select(
        X.month_start("contact_date").alias("month"),
        F.col("visit_provider_id").alias("provider_id"),
        "ambient_flag",
    )
    out = _share(df, ["month", "provider_id"])
    names = inputs.t.providers.select(F.col("provider_id").alias("_pid"), "provider_name")
    out = out.join(names, out["provider_id"] == names["_pid"], "left")
    return out.select("month", "provider_id", "provider_name", "total_encounters", "ambient_encounters", "ambient_pct")


def adoption_by_specialty_month(inputs: ReportInputs) -> DataFrame:
    """Monthly ambient share per department specialty (NULL when the department is unknown)."""
    df = enrich.with_department(_flagged(inputs), inputs.t.departments, columns=("specialty",))
    df = df.select(X.month_start("contact_date").alias("month"), "specialty", "ambient_flag")
    return _share(df, ["month", "specialty"])


def adoption_weekly_trend(inputs: ReportInputs) -> DataFrame:
    """Weekly ambient counts with the share over this and the three calendar weeks before.

    The weekly table has one row per week, so the trailing window over it is
    bounded by the length of the history, not by the data volume.
    """
    weekly = (
        _flagged(inputs)
        .groupBy(X.week_start("contact_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.sum("ambient_flag").cast("bigint").alias("ambient_encounters"),
        )
    )
    day = F.datediff("week_start", F.lit("1970-01-05").cast("date"))
    trailing = Window.orderBy(day).rangeBetween(-21, 0)
    return weekly.select(
        "week_start",
        "total_encounters",
        "ambient_encounters",
        X.pct(F.sum("ambient_encounters").over(trailing), F.sum("total_encounters").over(trailing)).alias(
            "rolling_4w_pct"
        ),
    )


def signal_combination_counts(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters per combination of the four signals, with their share of the cohort."""
    flags = signals.encounter_signal_flags(inputs.cohort(columns=()), inputs.flags)
    combos = flags.groupBy(*X.SIGNALS).agg(F.count(F.lit(1)).alias("encounters"))
    everyone = Window.partitionBy()
    return combos.select(
        *X.SIGNALS, "encounters", X.pct("encounters", F.sum("encounters").over(everyone)).alias("share_pct")
    )


def ambient_element_usage(inputs: ReportInputs) -> DataFrame:
    """Per structured data element on cohort encounters: rows, rows with a value, encounters with a value."""
    elements = inputs.t.data_elements.where(F.col("encounter_id").isNotNull())
    elements = elements.join(inputs.cohort(columns=()).select("encounter_id"), "encounter_id", "left_semi")
    has_value = signals.non_empty("element_values")
    counts = elements.groupBy("element_id").agg(
        F.count(F.lit(1)).alias("rows"),
        X.count_if(has_value).alias("rows_with_value"),
        F.count_distinct(F.when(has_value, F.col("encounter_id"))).alias("encounters_with_value"),
    )
    ambient = F.coalesce(F.col("element_id").isin(list(inputs.cfg.element_ids)), F.lit(False))
    return counts.select(
        "element_id", ambient.alias("is_ambient_element"), "rows", "rows_with_value", "encounters_with_value"
    )


def provider_days(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters pre-aggregated per (visit provider, contact date), NULL provider excluded."""
    return (
        _flagged(inputs)
        .where(F.col("visit_provider_id").isNotNull())
        .groupBy(F.col("visit_provider_id").alias("provider_id"), "contact_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("ambient_flag").cast("bigint").alias("a"),
        )
    )


def first_ambient_dates(days: DataFrame) -> DataFrame:
    return days.where(F.col("a") > 0).groupBy("provider_id").agg(F.min("contact_date").alias("first_ambient_date"))


def provider_first_ambient_use(inputs: ReportInputs) -> DataFrame:
    """Per visit provider with an ambient encounter: first ambient date and volume before and after it."""
    days = provider_days(inputs)
    firsts = first_ambient_dates(days)
    after = F.col("contact_date") >= F.col("first_ambient_date")
    return (
        days.join(firsts, "provider_id", "inner")
        .groupBy("provider_id", "first_ambient_date")
        .agg(
            F.sum(F.when(~after, F.col("n")).otherwise(0)).cast("bigint").alias("encounters_before"),
            F.sum(F.when(after, F.col("n")).otherwise(0)).cast("bigint").alias("encounters_after"),
            F.sum(F.when(after, F.col("a")).otherwise(0)).cast("bigint").alias("ambient_after"),
        )
    )


def adoption_since_first_use_by_week(inputs: ReportInputs) -> DataFrame:
    """Ambient share by whole weeks since each provider's first ambient encounter, pooled."""
    days = provider_days(inputs)
    firsts = first_ambient_dates(days)
    rel = days.join(firsts, "provider_id", "inner").where(F.col("contact_date") >= F.col("first_ambient_date"))
    rel = rel.withColumn(
        "weeks_since", F.floor(F.datediff("contact_date", "first_ambient_date") / F.lit(7)).cast("int")
    )
    return (
        rel.groupBy("weeks_since")
        .agg(
            F.count_distinct("provider_id").alias("providers"),
            F.sum("n").cast("bigint").alias("total_encounters"),
            F.sum("a").cast("bigint").alias("ambient_encounters"),
        )
        .withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))
    )


def adoption_by_department(inputs: ReportInputs) -> DataFrame:
    """Ambient share per department id; departments sharing a name stay apart."""
    out = _share(_flagged(inputs).select("department_id", "ambient_flag"), ["department_id"])
    out = enrich.with_department(out, inputs.t.departments)
    return out.select(
        "department_id", "department_name", "specialty", "total_encounters", "ambient_encounters", "ambient_pct"
    )


def top_providers_by_adoption(inputs: ReportInputs, n: int = 20, min_encounters: int = 50) -> DataFrame:
    """The ``n`` visit providers with the highest ambient share among those with enough encounters."""
    days = provider_days(inputs)
    per = (
        days.groupBy("provider_id")
        .agg(F.sum("n").cast("bigint").alias("total_encounters"), F.sum("a").cast("bigint").alias("ambient_encounters"))
        .where(F.col("total_encounters") >= min_encounters)
        .withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))
    )
    order = [F.col("ambient_pct").desc(), F.col("total_encounters").desc(), F.col("provider_id").asc()]
    top = per.orderBy(*order).limit(n)
    names = inputs.t.providers.select(F.col("provider_id").alias("_pid"), "provider_name")
    top = top.join(names, top["provider_id"] == names["_pid"], "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "provider_id", "provider_name", "total_encounters", "ambient_encounters", "ambient_pct",
    )


LAG_BANDS = ("<0", "0-24", "25-72", "73-720", ">720")


def evidence_arrival_lag(inputs: ReportInputs) -> DataFrame:
    """Per signal and lag band: firing evidence rows and encounters, by hours after check-in."""
    t, cfg = inputs.t, inputs.cfg
    population = inputs.cohort(columns=("checkin_time",)).where(F.col("checkin_time").isNotNull()).select("encounter_id", "checkin_time")
    notes = t.notes.where(F.col("encounter_id").isNotNull())
    parts = [
        signals.firing_elements(t.data_elements, cfg).select("encounter_id", F.lit("SDE").alias("signal"),
                                                           F.col("recorded_time").alias("at")),
        notes.where(signals.has_session()).select("encounter_id", F.lit("NAS").alias("signal"),
                                                   F.col("created_time").alias("at")),
        notes.where(signals.has_source(cfg.attribution_source)).select(
            "encounter_id", F.lit("ATTR").alias("signal"), F.col("created_time").alias("at")),
        signals.firing_documents(t.received_documents).select("encounter_id", F.lit("DXR").alias("signal"),
                                                             F.col("received_time").alias("at")),
    ]
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    lag = X.elapsed_hours_floor("checkin_time", "at")
    banded = ev.join(population, "encounter_id", "inner").withColumn(
        "lag_band",
        X.band(lag, [("<0", lag < 0), ("0-24", lag <= 24), ("25-72", lag <= 72), ("73-720", lag <= 720)], ">720"),
    )
    return banded.groupBy("signal", "lag_band").agg(
        F.count(F.lit(1)).alias("evidence_rows"), F.count_distinct("encounter_id").alias("encounters")
    )


adoption_by_provider_month_job = as_job(adoption_by_provider_month)
adoption_by_specialty_month_job = as_job(adoption_by_specialty_month)
adoption_weekly_trend_job = as_job(adoption_weekly_trend)
signal_combination_counts_job = as_job(signal_combination_counts)
ambient_element_usage_job = as_job(ambient_element_usage)
provider_first_ambient_use_job = as_job(provider_first_ambient_use)
adoption_since_first_use_by_week_job = as_job(adoption_since_first_use_by_week)
adoption_by_department_job = as_job(adoption_by_department)
top_providers_by_adoption_job = as_job(top_providers_by_adoption)
evidence_arrival_lag_job = as_job(evidence_arrival_lag)
