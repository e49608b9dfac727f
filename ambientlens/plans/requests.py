"""Saved report requests of many users, answered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import cohort as cohort_ops, signals
from .inputs import COHORT_COLUMNS, ReportInputs, as_job

_MEASURES = ("total_encounters", "ambient_encounters", "closed_within_24h")


def request_windows(requests: DataFrame, inputs: ReportInputs) -> DataFrame:
    """Requests with their dates and encounter types filled in, and their ``status``."""
    cfg = inputs.cfg
    start, end = F.coalesce("start_date", F.lit(cfg.start_date)), F.coalesce("end_date", F.lit(cfg.end_date))
    types = F.coalesce("encounter_type_codes", F.array(*map(F.lit, cfg.encounter_types)))
    return requests.select(
        "request_id", start.alias("start_date"), end.alias("end_date"), types.alias("encounter_type_codes"),
        "visit_type_ids", "provider_ids", F.when(start > end, "rejected").otherwise("ok").alias("status"),
    )


def daily_counts(inputs: ReportInputs) -> DataFrame:
    """Encounters, ambient ones and those closed within a day, by date, type, visit type and provider.

    Rows with ``any_provider`` sum all providers, those without one included.
    """
    current = inputs.current_of(("visit_type_id", "checkin_time", "close_time"))
    current = current.select(*COHORT_COLUMNS, "visit_type_id", X.closure_hours("checkin_time", "close_time").alias("hours"))
    flagged = signals.with_signal_flags(cohort_ops.filter_status_or_missing(current, inputs.cfg.statuses), signals.signal_flags(inputs.t, inputs.cfg))
    keys = ["contact_date", "encounter_type_code", "visit_type_id"]
    counts = flagged.groupBy(*keys, "visit_provider_id").agg(
        F.count("*").alias("total_encounters"),
        F.sum("ambient_flag").alias("ambient_encounters"),
        F.count_if(F.col("hours") <= 24).alias("closed_within_24h"),
    )
    sets = [[F.col(c) for c in keys], [F.col(c) for c in (*keys, "visit_provider_id")]]
    return counts.groupingSets(sets, *keys, "visit_provider_id").agg(
        (F.grouping("visit_provider_id") == 1).alias("any_provider"), *(F.sum(m).alias(m) for m in _MEASURES)
    )


def run_report_requests(inputs: ReportInputs) -> DataFrame:
    """Adoption and closure figures of every saved request, each with its own window and lists.

    Encounters are read and counted once, by day and by the columns that requests choose from.
    Requests then meet these counts on encounter type and provider, a request without a provider
    list on the sums over all providers.  A request whose window ends before it starts is rejected.
    """
    requests = request_windows(inputs.t.report_requests, inputs)
    chosen = requests.where("status = 'ok'").select(
        "request_id", "start_date", "end_date", "visit_type_ids",
        F.explode(F.array_distinct(F.array_compact("encounter_type_codes"))).alias("encounter_type_code"),
        F.col("provider_ids").isNull().alias("any_provider"),
        # An empty provider stands for all; the sums over all providers have none.
        F.coalesce(F.array_distinct(F.array_compact("provider_ids")), F.array(F.lit(""))).alias("providers"),
    )
    chosen = chosen.select("*", F.explode("providers").alias("provider")).drop("providers")
    counts = daily_counts(inputs).withColumn("provider", F.when(F.col("any_provider"), "").otherwise(F.col("visit_provider_id")))
    found = (
        counts.join(chosen, ["encounter_type_code", "any_provider", "provider"])
        .where(F.col("contact_date").between(F.col("start_date"), F.col("end_date")))
        .where(F.col("visit_type_ids").isNull() | F.expr("array_contains(visit_type_ids, visit_type_id)"))
        .groupBy("request_id")
        .agg(*(F.sum(m).alias(m) for m in _MEASURES))
    )
    joined = requests.select("request_id", "status").join(found, "request_id", "left")
    total, ambient, closed = (F.when(F.col("status") == "ok", F.coalesce(m, F.lit(0))).cast("bigint") for m in _MEASURES)
    answers = joined.select("request_id", "status", total.alias(_MEASURES[0]), ambient.alias(_MEASURES[1]), closed.alias(_MEASURES[2]))
    return answers.select(
        "request_id", "status", "total_encounters", "ambient_encounters",
        X.pct("ambient_encounters", "total_encounters").alias("ambient_pct"), "closed_within_24h",
    )


run_report_requests_job = as_job(run_report_requests)
