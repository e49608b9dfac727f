"""The four ambient-documentation reports and their variants.

* :func:`adoption_by_encounter_type` - ambient share for every encounter type.
* :func:`encounter_detection_audit` - one row per encounter with hours to close
  and the signals that fired.
* :func:`daily_closure_by_provider` - daily time-to-close buckets credited to
  the provider of each ambient note author (with visit-type and
  effective-time variants).
* :func:`encounter_financials` - per scheduled encounter: CPT code, mapped and
  billed work RVUs, level of service and initial-denial flag.

Each report is a function of :class:`ReportInputs`; the ``*_job`` form of
each takes ``(spark, location, cfg)`` and reads the tables itself.  The
populations differ on purpose: the adoption report keeps every type and a
missing status, the audit and closure reports drop a missing status, and the
financials report needs an appointment row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions import expressions as X
from ..operators import enrich
from ..operators.attribution import credited_authors, resolve_credited_provider
from ..operators.billing import highest_service_level
from .inputs import ReportInputs

ADOPTION_COLUMNS = [
    "encounter_type_code", "encounter_type_name", "total_encounters",
    "ambient_encounters", "non_ambient_encounters", "ambient_pct",
]

AUDIT_COLUMNS = [
    "encounter_date", "encounter_id", "encounter_type_code", "encounter_type_name",
    "visit_type_id", "visit_type_name", "provider_id", "provider_name",
    "department_name", "specialty", "start_time", "close_time", "closure_hours",
    "ambient_flag", "detected_via_sde", "detected_via_nas", "detected_via_attr",
    "detected_via_dxr", "ambient_detection_methods",
]

CLOSURE_BUCKETS = [
    ("closed_within_24h", lambda h: h <= 24),
    ("closed_within_48h", lambda h: (h > 24) & (h <= 48)),
    ("closed_within_72h", lambda h: (h > 48) & (h <= 72)),
    ("closed_after_72h", lambda h: h > 72),
]

FINANCIAL_KEYS = [
    "encounter_id", "encounter_date", "encounter_type_code", "encounter_type_name",
    "visit_type_id", "npi", "provider_id", "provider_name", "cid", "specialty",
    "ambient_label", "place_of_service", "pos_type_code", "cpt_code", "cpt_description",
]
FINANCIAL_MEASURES = ["mapped_wrvu", "transaction_wrvu", "service_level", "initial_denial_flag"]

# Encounter columns read by the audit and closure reports, and by the financials.
AUDIT_ENCOUNTER_COLUMNS = ("visit_type_id", "department_id", "checkin_time", "effective_time", "close_time")
FINANCIAL_ENCOUNTER_COLUMNS = (
    "visit_type_id", "department_id", "los_cpt_code", "los_procedure_id", "calculated_levels",
)


# --------------------------------------------------------------------------
# Adoption by encounter type


def adoption_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: distinct encounters, ambient and non-ambient rows, ambient share."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count_distinct("encounter_id").alias("total_encounters"),
            F.sum("ambient_flag").cast("bigint").alias("ambient_encounters"),
            F.sum(1 - F.col("ambient_flag")).cast("bigint").alias("non_ambient_encounters"),
        )
        .withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))
    )


def adoption_by_encounter_type(inputs: ReportInputs, all_types: bool = True) -> DataFrame:
    """Ambient share per encounter type; ``all_types=False`` keeps the configured types only."""
    df = inputs.flagged_cohort(all_types=all_types, columns=()).select("encounter_id", "encounter_type_code", "ambient_flag")
    counts = adoption_counts(df, ["encounter_type_code"])
    named = enrich.with_encounter_type_name(counts, inputs.t.codes)
    return named.select(*ADOPTION_COLUMNS).orderBy(
        F.col("total_encounters").desc(), F.col("encounter_type_code").asc_nulls_first()
    )


def adoption_by_encounter_type_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return adoption_by_encounter_type(ReportInputs.load(spark, location, cfg))


def adoption_by_type_for_providers_job(
    spark: SparkSession, location: str, cfg: ReportConfig | None = None, provider_ids=None
) -> DataFrame:
    """Adoption by type for a list of visit providers (default: the ten busiest), configured types only."""
    inputs = ReportInputs.load(spark, location, cfg).for_providers(provider_ids)
    return adoption_by_encounter_type(inputs, all_types=False)


# --------------------------------------------------------------------------
# Detection audit


def encounter_detection_audit(inputs: ReportInputs) -> DataFrame:
    """One row per strict-cohort encounter with hours to close and the signals that fired."""
    t = inputs.t
    df = inputs.flagged_cohort(strict=True, columns=AUDIT_ENCOUNTER_COLUMNS)
    df = enrich.with_encounter_type_name(df, t.codes)
    df = enrich.with_visit_type_name(df, t.codes)
    df = enrich.with_visit_provider_name(df, t.providers)
    df = enrich.with_department(df, t.departments)
    start = F.col(inputs.cfg.start_time_column)
    out = df.select(
        F.col("contact_date").alias("encounter_date"),
        "encounter_id",
        "encounter_type_code",
        "encounter_type_name",
        "visit_type_id",
        "visit_type_name",
        F.col("visit_provider_id").alias("provider_id"),
        "provider_name",
        "department_name",
        "specialty",
        start.alias("start_time"),
        "close_time",
        X.closure_hours(start, "close_time").alias("closure_hours"),
        "ambient_flag",
        F.col("sde").alias("detected_via_sde"),
        F.col("nas").alias("detected_via_nas"),
        F.col("attr").alias("detected_via_attr"),
        F.col("dxr").alias("detected_via_dxr"),
        X.detection_methods("sde", "nas", "attr", "dxr").alias("ambient_detection_methods"),
    )
    return out.orderBy("encounter_date", "encounter_id")


def encounter_detection_audit_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return encounter_detection_audit(ReportInputs.load(spark, location, cfg))


def detection_audit_for_providers_job(
    spark: SparkSession, location: str, cfg: ReportConfig | None = None, provider_ids=None
) -> DataFrame:
    """The detection audit for a list of visit providers (default: the ten busiest)."""
    return encounter_detection_audit(ReportInputs.load(spark, location, cfg).for_providers(provider_ids))


# --------------------------------------------------------------------------
# Daily closure


def credited_rows(inputs: ReportInputs) -> DataFrame:
    """Strict-cohort encounters × credited authors, with the credited provider.

    Ambient encounters give one row per distinct author (and per provider of a
    shared login); others give one non-ambient row credited to the visit provider.
    """
    rows = credited_authors(inputs.cohort(strict=True, columns=AUDIT_ENCOUNTER_COLUMNS), inputs.credit)
    return resolve_credited_provider(rows, inputs.t.providers)


def closure_rows(inputs: ReportInputs, start_column: str | None = None) -> DataFrame:
    """Credited rows with descriptive names and ``closure_hours``."""
    t = inputs.t
    start = F.col(start_column or inputs.cfg.start_time_column)
    df = credited_rows(inputs)
    df = enrich.with_encounter_type_name(df, t.codes)
    df = enrich.with_visit_type_name(df, t.codes)
    df = enrich.with_department(df, t.departments)
    return df.withColumn("closure_hours", X.closure_hours(start, "close_time"))


def closure_buckets(df: DataFrame, keys: list[str]) -> DataFrame:
    """Eight bucket counts (ambient or not × four hour ranges), totals and ambient share.

    Buckets count rows and are disjoint: hours <= 24 (negatives included),
    25-48, 49-72, over 72; NULL hours fall in none but count in the totals.
    """
    h = F.col("closure_hours")
    aggs = []
    for name, cond in CLOSURE_BUCKETS:
        for suffix, amb in (("ambient", 1), ("non_ambient", 0)):
            aggs.append(X.count_if((F.col("ambient_flag") == amb) & cond(h)).alias(f"{name}_{suffix}"))
    aggs += [
        F.count_distinct("encounter_id").alias("total_encounters"),
        F.sum("ambient_flag").cast("bigint").alias("ambient_encounters"),
    ]
    return df.groupBy(*keys).agg(*aggs).withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))


def daily_closure(inputs: ReportInputs, by_visit_type: bool = False, start_column: str | None = None) -> DataFrame:
    keys = ["encounter_date", "encounter_type_code", "encounter_type_name"]
    if by_visit_type:
        keys += ["visit_type_id", "visit_type_name"]
    keys += ["provider_id", "provider_name", "department_name", "specialty"]
    rows = closure_rows(inputs, start_column).withColumnRenamed("contact_date", "encounter_date")
    out = closure_buckets(rows, keys)
    order = ["encounter_date", "encounter_type_code"]
    order += ["visit_type_id"] if by_visit_type else []
    order += ["provider_id", "department_name"]
    order += [k for k in keys if k not in order]
    value_cols = [c for c in out.columns if c not in keys]
    return out.select(*keys, *value_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def daily_closure_by_provider_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily_closure(ReportInputs.load(spark, location, cfg))


def daily_closure_by_visit_type_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily_closure(ReportInputs.load(spark, location, cfg), by_visit_type=True)


def daily_closure_effective_start_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return daily_closure(ReportInputs.load(spark, location, cfg), start_column="effective_time")


# --------------------------------------------------------------------------
# Encounter financials


def financial_rows(inputs: ReportInputs, include_cid: bool | None = None) -> DataFrame:
    """One row per distinct group of the financials report (before sorting).

    Rows come from cohort encounters joined to each of their appointments; the
    appointment supplies the shown date and provider, and each external id of
    that provider gives its own row.  The four measures are per encounter and
    attached after the rows are made distinct.
    """
    t, cfg = inputs.t, inputs.cfg
    include_cid = cfg.include_cid if include_cid is None else include_cid
    base = inputs.flagged_cohort(columns=FINANCIAL_ENCOUNTER_COLUMNS).select(
        "encounter_id", "encounter_type_code", "visit_type_id", "department_id",
        "los_cpt_code", "los_procedure_id", "calculated_levels", "ambient_flag",
    )
    appts = t.appointments.where(F.col("encounter_id").isNotNull()).select(
        "encounter_id", F.col("contact_date").alias("encounter_date"), F.col("provider_id").alias("_appt_provider")
    )
    provider_cols = [
        F.col("provider_id").alias("_provider_key"), "provider_id", "provider_name", "npi",
    ]
    if include_cid:
        provider_cols.append(F.explode_outer("cids").alias("cid"))
    provider_lookup = t.providers.select(*provider_cols)
    df = base.join(appts, "encounter_id", "inner")
    df = df.join(provider_lookup, df["_appt_provider"] == provider_lookup["_provider_key"], "left")
    df = enrich.with_encounter_type_name(df, t.codes)
    departments = enrich.department_lookup(t.departments).select("_department_id", "specialty", "department_pos_id")
    df = df.join(departments, df["department_id"] == departments["_department_id"], "left")
    places = enrich.place_type_lookup(t.codes, "_place_id", "place_of_service")
    df = df.join(places, df["department_pos_id"].cast("string") == places["_place_id"], "left")
    df = enrich.with_procedure_name(df, t.codes)
    keys = [k for k in FINANCIAL_KEYS if include_cid or k != "cid"]
    rows = df.select(
        "encounter_id", "encounter_date", "encounter_type_code", "encounter_type_name", "visit_type_id",
        "npi", "provider_id", "provider_name", *(["cid"] if include_cid else []), "specialty",
        X.ambient_label("ambient_flag").alias("ambient_label"),
        F.col("place_of_service").cast("int").alias("place_of_service"),
        F.col("los_cpt_code").alias("cpt_code"),
        "cpt_description",
        X.mapped_wrvu("los_cpt_code", cfg.wrvu_by_code).alias("mapped_wrvu"),
        highest_service_level().alias("service_level"),
    ).distinct()
    rvus = inputs.transaction_rvus.select(
        "encounter_id",
        F.col("work_rvu_total").alias("_wrvu"),
        F.col("max_pos_type").alias("pos_type_code"),
    )
    denials = inputs.initial_denials.select("encounter_id", F.col("initial_denial_flag").alias("_denied"))
    out = rows.join(rvus, "encounter_id", "left").join(denials, "encounter_id", "left")
    return out.select(
        *keys,
        "mapped_wrvu",
        F.coalesce("_wrvu", F.lit(0)).cast(X.WRVU_SUM_TYPE).alias("transaction_wrvu"),
        "service_level",
        F.coalesce("_denied", F.lit(0)).cast("int").alias("initial_denial_flag"),
    )


def encounter_financials(inputs: ReportInputs, include_cid: bool | None = None) -> DataFrame:
    """Per scheduled encounter: CPT, mapped and billed wRVU, level of service, denial flag.

    Sorted by the shown date descending, then encounter id and the other keys.
    """
    df = financial_rows(inputs, include_cid)
    order = [F.col("encounter_date").desc(), F.col("encounter_id").asc()]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in ("encounter_date", "encounter_id")]
    return df.orderBy(*order)


def encounter_financials_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return encounter_financials(ReportInputs.load(spark, location, cfg))


def encounter_financials_no_cid_job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
    return encounter_financials(ReportInputs.load(spark, location, cfg), include_cid=False)


def financials_for_providers_job(
    spark: SparkSession, location: str, cfg: ReportConfig | None = None, provider_ids=None
) -> DataFrame:
    """Financials for encounters whose visit provider is listed (default: the ten busiest)."""
    return encounter_financials(ReportInputs.load(spark, location, cfg).for_providers(provider_ids))
