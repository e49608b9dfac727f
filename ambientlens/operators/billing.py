"""Billing measures per encounter: work RVUs, claim denials, level of service.

Each measure is reduced to at most one row per encounter *before* it meets
the encounter rows, so neither multiplies the other.  Transaction lines are
deduplicated on ``transaction_id`` (a shuffle on a uniformly spread key) and
then summed per encounter with partial aggregation, so the hospital stay that
carries a large share of all lines is combined map-side instead of landing in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import WRVU_SUM_TYPE
from .enrich import place_type_lookup


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction lines with each ``transaction_id`` once (repeated loads are identical)."""
    return transactions.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"])


def transaction_rvus(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Per encounter with a work-RVU line: ``work_rvu_total`` and ``max_pos_type``.

    Lines without a work RVU are ignored; each transaction id counts once;
    no date or reversal filter applies.
    """
    lines = (
        transactions.where(F.col("work_rvu").isNotNull() & F.col("encounter_id").isNotNull())
        .select("transaction_id", "encounter_id", "work_rvu", "pos_id")
    )
    lines = distinct_transactions(lines)
    places = place_type_lookup(codes, "_pos_id", "_pos_type")
    return (
        lines.join(places, lines["pos_id"].cast("string") == places["_pos_id"], "left")
        .groupBy("encounter_id")
        .agg(
            F.sum("work_rvu").cast(WRVU_SUM_TYPE).alias("work_rvu_total"),
            F.max("_pos_type").cast("int").alias("max_pos_type"),
        )
    )


def initial_denials(accounts: DataFrame, invoices: DataFrame, denials: DataFrame) -> DataFrame:
    """Per encounter that is some account's primary encounter: the initial-denial flag and count.

    ``initial_denial_flag`` is 1 when a denial marked exactly ``'Y'`` exists on
    an invoice of any of those accounts; ``denial_count`` counts such denials.
    Each hop is aggregated before the next join.
    """
    per_invoice = (
        denials.where(F.col("initial_denial_yn") == "Y")
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("_denials"))
    )
    per_account = (
        invoices.where(F.col("account_id").isNotNull())
        .select("invoice_id", "account_id")
        .join(per_invoice, "invoice_id", "inner")
        .groupBy("account_id")
        .agg(F.sum("_denials").alias("_denials"))
    )
    return (
        accounts.where(F.col("primary_encounter_id").isNotNull())
        .select("account_id", F.col("primary_encounter_id").alias("encounter_id"))
        .join(per_account, "account_id", "left")
        .groupBy("encounter_id")
        .agg(F.coalesce(F.sum("_denials"), F.lit(0)).cast("bigint").alias("denial_count"))
        .select(
            "encounter_id",
            (F.col("denial_count") > 0).cast("int").alias("initial_denial_flag"),
            "denial_count",
        )
    )


def highest_service_level(levels: str = "calculated_levels"):
    """Largest non-NULL calculated level of service, 0 when there is none."""
    return F.coalesce(F.array_max(F.col(levels)), F.lit(0)).cast("int")


def note_summary(notes: DataFrame) -> DataFrame:
    """Per encounter named by a note: its lowest ``note_id`` and ``note_count``."""
    return (
        notes.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.min("note_id").alias("note_id"), F.count(F.lit(1)).alias("note_count"))
    )
