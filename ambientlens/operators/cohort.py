"""The encounter population of the reports.

Encounters are sent again whenever the source system updates them, so the
current state of an encounter is its row with the latest ``extract_time``.
The cohort keeps current encounters dated inside the window, of the configured
types, whose appointment status is one of the configured statuses or missing
(hospital encounters carry no appointment status).  The strict cohort, used by
the audit and closure reports, drops the missing status as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    A single aggregation with map-side partial aggregation, so an encounter
    sent many times is reduced before the shuffle.  Rows tied on ``order`` must
    be copies of each other.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def current_encounters(encounters: DataFrame) -> DataFrame:
    """Current state of each encounter: its latest extract."""
    return latest_versions(encounters, "encounter_id", "extract_time")


def in_window(c: Column, cfg: ReportConfig) -> Column:
    return c.between(F.lit(cfg.start_date), F.lit(cfg.end_date))


def isin_or_false(c: Column, values) -> Column:
    values = list(values)
    return c.isin(values) if values else F.lit(False)


def filter_date_window(enc: DataFrame, cfg: ReportConfig) -> DataFrame:
    return enc.where(in_window(F.col("contact_date"), cfg))


def filter_encounter_types(enc: DataFrame, types) -> DataFrame:
    return enc.where(isin_or_false(F.col("encounter_type_code"), types))


def filter_status_or_missing(enc: DataFrame, statuses) -> DataFrame:
    status = F.col("appt_status_code")
    return enc.where(isin_or_false(status, statuses) | status.isNull())


def filter_status_strict(enc: DataFrame, statuses) -> DataFrame:
    return enc.where(isin_or_false(F.col("appt_status_code"), statuses))


def filter_providers(enc: DataFrame, provider_ids) -> DataFrame:
    """Keep encounters whose visit provider is listed (exact match; NULL never matches)."""
    if provider_ids is None:
        return enc
    return enc.where(isin_or_false(F.col("visit_provider_id"), provider_ids))


def filter_visit_types(enc: DataFrame, visit_types) -> DataFrame:
    """Keep encounters whose visit type is listed (exact match; NULL never matches)."""
    if visit_types is None:
        return enc
    return enc.where(isin_or_false(F.col("visit_type_id"), visit_types))


def cohort(
    current: DataFrame,
    cfg: ReportConfig,
    all_types: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Report population over current encounters; keeps every encounter column.

    ``all_types`` skips the type filter (adoption by type), ``strict`` drops a
    missing status, and ``cfg.provider_ids`` and ``cfg.visit_types`` restrict the
    visit provider and the visit type.
    """
    df = filter_date_window(current, cfg)
    df = filter_status_strict(df, cfg.statuses) if strict else filter_status_or_missing(df, cfg.statuses)
    if not all_types:
        df = filter_encounter_types(df, cfg.encounter_types)
    return filter_visit_types(filter_providers(df, cfg.provider_ids), cfg.visit_types)


def restrict_to(df: DataFrame, population: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` names an encounter of ``population``."""
    ids = population.select(F.col("encounter_id").alias(key))
    return df.join(ids, key, "left_semi")
