"""Charges that payments, adjustments and reversals have not settled yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators import billing
from .inputs import ReportInputs

MONEY_SUM = "decimal(28,2)"


def open_charges(lines: DataFrame) -> DataFrame:
    """The charges of ``lines`` that their encounter's credits leave open, with ``open_amount``.

    ``lines`` has each transaction once, with ``transaction_id``, ``encounter_id``, ``post_date`` and
    ``amount``.  Positive amounts are charges; all negative ones of an encounter together settle its
    charges by date, then by id.

    Running totals are taken over the days of an encounter first and then within a day, so the lines of
    an encounter with very many are sorted by day in separate tasks, and days settled whole drop out early.
    """
    amount = F.col("amount")
    days = lines.groupBy("encounter_id", "post_date").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("charged"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast(MONEY_SUM).alias("credited"),
    )
    encounter = Window.partitionBy("encounter_id")
    so_far = encounter.orderBy("post_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    uncovered = (F.sum("charged").over(so_far) - F.sum("credited").over(encounter)).cast(MONEY_SUM)
    open_days = (
        days.select("encounter_id", "post_date", "charged", uncovered.alias("uncovered"))
        .where("charged > 0 and uncovered > 0")
        .select("encounter_id", "post_date", (F.col("uncovered") - F.col("charged")).cast(MONEY_SUM).alias("before"))
    )
    within_day = Window.partitionBy("encounter_id", "post_date").orderBy("transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    left_open = F.least(amount.cast(MONEY_SUM), (F.col("before") + F.sum("amount").over(within_day)).cast(MONEY_SUM))
    return (
        lines.where(amount > 0)
        .join(open_days, ["encounter_id", "post_date"])
        .withColumn("open_amount", left_open)
        .where("open_amount > 0")
        .drop("before")
    )


def unpaid_charges(inputs: ReportInputs, as_of: dt.date | None = None) -> DataFrame:
    """Charges of cohort encounters that are not settled in full, with their age at ``as_of`` (default the run date)."""
    as_of = as_of or inputs.cfg.end_date
    lines = billing.distinct_transactions(
        inputs.facts.transactions.where(F.col("encounter_id").isNotNull()).select(
            "transaction_id", "encounter_id", "post_date", "amount"
        )
    )
    encounters = inputs.flagged_cohort().select("encounter_id", "ambient_flag").join(
        inputs.initial_denials.select("encounter_id", "initial_denial_flag"), "encounter_id", "left"
    )
    return open_charges(lines).join(encounters, "encounter_id").select(
        "transaction_id",
        "encounter_id",
        "post_date",
        "amount",
        "open_amount",
        F.datediff(F.lit(as_of), "post_date").alias("age_days"),
        "ambient_flag",
        F.coalesce("initial_denial_flag", F.lit(0)).alias("initial_denial_flag"),
    )


def unpaid_charges_job(
    spark: SparkSession, location: str, cfg: ReportConfig | None = None, as_of: dt.date | None = None
) -> DataFrame:
    return unpaid_charges(ReportInputs.load(spark, location, cfg), as_of)
