"""Billing views over the encounter population: RVUs, denials, coding.

Work RVUs and denial flags are reduced to one row per encounter before they
meet the encounter rows (see :mod:`ambientlens.operators.billing`).  Queries
that summarize the financials report reuse its rows as they are, including
an encounter shown on two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import billing
from ..operators.cohort import in_window
from .inputs import ReportInputs, as_job
from .reports import financial_rows


def appointment_date_mismatch(inputs: ReportInputs) -> DataFrame:
    """Appointments of cohort encounters dated differently from the encounter."""
    cfg = inputs.cfg
    enc = inputs.cohort(columns=()).select("encounter_id", F.col("contact_date").alias("encounter_date"))
    appts = inputs.t.appointments.where(F.col("encounter_id").isNotNull()).select(
        "appointment_id", "encounter_id", F.col("contact_date").alias("appointment_date")
    )
    df = appts.join(enc, "encounter_id", "inner").where(F.col("appointment_date") != F.col("encounter_date"))
    return df.select(
        "appointment_id", "encounter_id", "encounter_date", "appointment_date",
        F.datediff("appointment_date", "encounter_date").alias("day_shift"),
        (~in_window(F.col("appointment_date"), cfg)).alias("outside_window"),
    )


def financial_row_fanout(inputs: ReportInputs) -> DataFrame:
    """Encounters the financials report shows on two or more rows, with the cause."""
    rows = financial_rows(inputs, include_cid=True)
    out = rows.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("encounter_date").alias("appointment_dates"),
        F.count_distinct("provider_id").alias("providers"),
        F.count_distinct("cid").alias("cids"),
        F.max("transaction_wrvu").alias("transaction_wrvu"),
    )
    return out.where(F.col("rows") > 1)


def wrvu_by_provider_month(inputs: ReportInputs) -> DataFrame:
    """Monthly mapped and billed work RVUs per appointment provider and ambient label."""
    rows = financial_rows(inputs, include_cid=False)
    return rows.groupBy(
        X.month_start("encounter_date").alias("month"), "provider_id", "ambient_label"
    ).agg(
        F.count(F.lit(1)).alias("encounter_rows"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.sum("mapped_wrvu").cast("decimal(28,2)").alias("mapped_wrvu"),
        F.sum("transaction_wrvu").cast("decimal(38,2)").alias("transaction_wrvu"),
    )


def denial_rate_by_ambient(inputs: ReportInputs) -> DataFrame:
    """Initial-denial rate per encounter type and ambient label."""
    df = inputs.flagged_cohort(columns=()).join(inputs.initial_denials, "encounter_id", "left")
    out = df.groupBy("encounter_type_code", X.ambient_label("ambient_flag").alias("ambient_label")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count("initial_denial_flag").alias("billed_encounters"),
        X.count_if(F.col("initial_denial_flag") == 1).alias("denied_encounters"),
    )
    return out.withColumn("denial_rate_pct", X.pct("denied_encounters", "billed_encounters"))


def service_level_mix(inputs: ReportInputs) -> DataFrame:
    """Distribution of the highest calculated level of service, ambient versus not."""
    df = inputs.flagged_cohort(columns=("calculated_levels",)).select(
        X.ambient_label("ambient_flag").alias("ambient_label"),
        billing.highest_service_level().alias("service_level"),
    )
    counts = df.groupBy("ambient_label", "service_level").agg(F.count(F.lit(1)).alias("encounters"))
    per_label = Window.partitionBy("ambient_label")
    return counts.withColumn("share_pct", X.pct("encounters", F.sum("encounters").over(per_label)))


def cohort_wrvu(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters with their mapped and billed work RVUs (0 when absent)."""
    rvus = inputs.transaction_rvus.select("encounter_id", "work_rvu_total")
    return inputs.cohort(columns=("los_cpt_code",)).select("encounter_id", "los_cpt_code").join(rvus, "encounter_id", "left").select(
        "encounter_id",
        F.col("los_cpt_code").alias("cpt_code"),
        X.mapped_wrvu("los_cpt_code", inputs.cfg.wrvu_by_code).alias("mapped_wrvu"),
        F.coalesce("work_rvu_total", F.lit(0)).cast(X.WRVU_SUM_TYPE).alias("transaction_wrvu"),
    )


def mapped_vs_billed_wrvu_gap(inputs: ReportInputs) -> DataFrame:
    """Cohort encounters whose CPT-mapped work RVU differs from the billed RVUs, with the gap."""
    df = cohort_wrvu(inputs).where(F.col("mapped_wrvu") != F.col("transaction_wrvu"))
    return df.withColumn("gap", (F.col("transaction_wrvu") - F.col("mapped_wrvu")).cast("decimal(29,2)"))


def unmapped_cpt_codes(inputs: ReportInputs) -> DataFrame:
    """Raw level-of-service codes on cohort encounters that map to no work RVU."""
    df = inputs.cohort(columns=("los_cpt_code",)).select(
        F.col("los_cpt_code").alias("cpt_code"),
        X.mapped_wrvu("los_cpt_code", inputs.cfg.wrvu_by_code).alias("_mapped"),
    )
    counts = df.where(F.col("_mapped") == 0).groupBy("cpt_code").agg(F.count(F.lit(1)).alias("encounters"))
    return counts.select("cpt_code", X.trimmed_digits("cpt_code").alias("parses_as_integer"), "encounters")


def charge_posting_lag(inputs: ReportInputs) -> DataFrame:
    """Transaction lines per type and days from visit to posting, with amounts.

    Lines are deduplicated, then pre-aggregated per (encounter, type, posting
    date) before they meet the encounters, so a hospital stay with a large
    share of all lines is a handful of rows at the join.
    """
    lines = billing.distinct_transactions(
        inputs.t.transactions.where(F.col("encounter_id").isNotNull()).select(
            "transaction_id", "encounter_id", "tx_type", "post_date", "amount"
        )
    )
    daily = lines.groupBy("encounter_id", "tx_type", "post_date").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount")
    )
    enc = inputs.current_of(()).select("encounter_id", "contact_date")
    lag = F.datediff("post_date", "contact_date")
    banded = daily.join(enc, "encounter_id", "inner").withColumn(
        "lag_band", X.band(lag, [("<0", lag < 0), ("0-3", lag <= 3), ("4-30", lag <= 30), ("31-90", lag <= 90)], ">90")
    )
    return banded.groupBy("tx_type", "lag_band").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_amount").cast("decimal(28,2)").alias("amount_total"),
    )


appointment_date_mismatch_job = as_job(appointment_date_mismatch)
financial_row_fanout_job = as_job(financial_row_fanout)
wrvu_by_provider_month_job = as_job(wrvu_by_provider_month)
denial_rate_by_ambient_job = as_job(denial_rate_by_ambient)
service_level_mix_job = as_job(service_level_mix)
mapped_vs_billed_wrvu_gap_job = as_job(mapped_vs_billed_wrvu_gap)
unmapped_cpt_codes_job = as_job(unmapped_cpt_codes)
charge_posting_lag_job = as_job(charge_posting_lag)
