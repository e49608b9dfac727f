"""Data-quality checks run before the reports.

They count broken promises (NULL or repeated keys, exact copies, NULLs in
required columns), orphaned child rows, repeated loads, raw code forms,
provider identifier gaps and field changes between encounter extracts, and
profile skew and text sizes.  Every check is an aggregation that runs on the
executors; heavy keys are pre-aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..operators import billing, graph, signals
from ..sources.schema import ENCOUNTER_REFERENCES, KEYS, NOT_NULL
from .inputs import ReportInputs, as_job

#: Long texts, compared by their digests.
LONG_TEXTS = ("note_text",)

CONFORMANCE_RULES = ("null_key", "repeated_key", "exact_duplicate", "null_filled")


def table_conformance(df: DataFrame, name: str) -> DataFrame:
    """Rows of ``name`` breaking each rule: one row per (table_name, rule), with the raw row count.

    ``repeated_key`` counts every row whose non-NULL key value occurs on more
    than one row; ``exact_duplicate`` counts the rows beyond the first copy of
    an identical row.  The table is read once: identical rows are grouped
    first (copies combine map-side, and a key with many distinct rows still
    spreads over the hash of all columns), every rule is counted on those
    groups, and only their much smaller per-key sums meet in a second shuffle.
    Long texts take part as their SHA-256 digests and are never shuffled.
    """
    df = df.withColumns({c: F.sha2(c, 256) for c in LONG_TEXTS if c in df.columns})
    first = df.columns[0]
    key = list(KEYS.get(name, (first,)))
    required = [c for c in NOT_NULL.get(name, ()) if c in df.columns]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_n").alias("_n"),
        F.sum(F.col("_n") - 1).alias("_copies"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n"))).alias("_null_key"),
        F.sum(F.when(any_null, F.col("_n"))).alias("_null_filled"),
        F.max(F.col(key[0]).isNotNull()).alias("_has"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_null_key"), F.lit(0)).cast("bigint").alias("null_key"),
        F.coalesce(F.sum(F.when(F.col("_has") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("repeated_key"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("exact_duplicate"),
        F.coalesce(F.sum("_null_filled"), F.lit(0)).cast("bigint").alias("null_filled"),
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in CONFORMANCE_RULES])
    return totals.select(F.lit(name).alias("table_name"), F.inline(rules), "rows")


def schema_conformance_report(inputs: ReportInputs) -> DataFrame:
    """Per table and rule, the rows that break the declared promises."""
    out = None
    for name in NOT_NULL:
        part = table_conformance(inputs.t.get(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_child_rows(inputs: ReportInputs) -> DataFrame:
    """Per child table: rows, NULL encounter references and references to no encounter.

    Child rows are first counted per reference value, so an encounter with a
    large share of all rows is one row at the anti join.
    """
    known = (
        inputs.t.encounters.where(F.col("encounter_id").isNotNull())
        .select("encounter_id")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    out = None
    for name, ref in ENCOUNTER_REFERENCES.items():
        child = inputs.t.get(name)
        per_ref = child.groupBy(F.col(ref).alias("encounter_id")).agg(F.count(F.lit(1)).alias("_n"))
        ref_null = F.col("encounter_id").isNull()
        part = per_ref.join(known, "encounter_id", "left").agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(ref_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(~ref_null & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias("missing_refs"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_load_report(inputs: ReportInputs) -> DataFrame:
    """Raw rows, distinct rows, distinct keys and repeated keys of the tables that can repeat rows."""
    out = None
    for name in ("encounters", "transactions"):
        df = inputs.t.get(name)
        first = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        row_counts = per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.lit(None).cast("bigint").alias("distinct_keys"),
            F.lit(None).cast("bigint").alias("repeated_keys"),
        )
        # Keys are counted from the identical-row groups, so the table is read once.
        per_key = per_row.groupBy(first).agg(F.sum("_n").alias("_n"))
        key_counts = per_key.agg(
            F.lit(None).cast("bigint").alias("rows"),
            F.lit(None).cast("bigint").alias("distinct_rows"),
            F.count(F.col(first)).cast("bigint").alias("distinct_keys"),
            F.count(F.when(F.col(first).isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        )
        measures = ["rows", "distinct_rows", "distinct_keys", "repeated_keys"]
        part = row_counts.unionByName(key_counts).agg(
            F.lit(name).alias("table_name"), *[F.max(m).alias(m) for m in measures]
        )
        out = part if out is None else out.unionByName(part)
    return out


def cpt_form(code) -> "F.Column":
    """Form of a raw level-of-service code (see :func:`cpt_code_hygiene`)."""
    c = X.col(code)
    trimmed = F.trim(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when((c != trimmed) & trimmed.rlike(r"^[0-9]+\z"), F.lit("padded"))
        .when(c.rlike(r"^0[0-9]*\z"), F.lit("leading_zero"))
        .when(c.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("decimal"))
        .when(c.rlike(r"\p{L}"), F.lit("alphanumeric"))
        .when(c.rlike(r"^[0-9]+\z"), F.lit("digits"))
        .otherwise(F.lit("other"))
    )


def cpt_code_hygiene(inputs: ReportInputs) -> DataFrame:
    """Every raw level-of-service code on current encounters with its form and encounter count.

    Forms: null; empty (blank); padded (blanks around digits); leading_zero;
    decimal (digits, a dot, digits); alphanumeric (holds a letter); digits; other.
    """
    counts = inputs.current_of(("los_cpt_code",)).groupBy(F.col("los_cpt_code").alias("cpt_code")).agg(
        F.count(F.lit(1)).alias("encounters")
    )
    return counts.select("cpt_code", cpt_form("cpt_code").alias("form"), "encounters")


def provider_identifier_gaps(inputs: ReportInputs) -> DataFrame:
    """Providers used on current encounters or appointments that lack a name, NPI, external id or login."""
    enc = inputs.current_of(()).where(F.col("visit_provider_id").isNotNull()).groupBy(
        F.col("visit_provider_id").alias("provider_id")
    ).agg(F.count(F.lit(1)).alias("encounters"))
    appts = inputs.t.appointments.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("appointments")
    )
    used = enc.join(appts, "provider_id", "full_outer")
    providers = (
        inputs.t.providers.select(
            F.col("provider_id").alias("_pid"), "provider_name", "npi", "cids", "user_id", F.lit(True).alias("_known")
        )
    )
    df = used.join(providers, used["provider_id"] == providers["_pid"], "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    out = df.select(
        "provider_id",
        known.alias("in_providers"),
        F.col("provider_name").isNull().alias("missing_name"),
        F.col("npi").isNull().alias("missing_npi"),
        (~signals.non_empty("cids")).alias("missing_cid"),
        F.col("user_id").isNull().alias("missing_user"),
        F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"),
        F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"),
    )
    gap = ~F.col("in_providers") | F.col("missing_name") | F.col("missing_npi") | F.col("missing_cid") | F.col("missing_user")
    return out.where(gap)


HISTORY_COLUMNS = (
    "appt_status_code",
    "close_time",
    "checkin_time",
    "encounter_type_code",
    "visit_provider_id",
    "department_id",
    "los_cpt_code",
    "calculated_levels",
)


def encounter_history_changes(inputs: ReportInputs) -> DataFrame:
    """One row per field that changed between consecutive extracts of an encounter."""
    enc = inputs.t.encounters.where(F.col("encounter_id").isNotNull())
    versions = enc.select("encounter_id", "extract_time", *HISTORY_COLUMNS).distinct()
    w = Window.partitionBy("encounter_id").orderBy("extract_time")
    types = {f.name: f.dataType.simpleString() for f in enc.schema.fields}
    prev = versions.select(
        "encounter_id",
        "extract_time",
        F.row_number().over(w).alias("_version"),
        *HISTORY_COLUMNS,
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in HISTORY_COLUMNS],
    ).where(F.col("_version") > 1)
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (~F.col(f"_old_{c}").eqNullSafe(F.col(c))).alias("changed"),
                X.text_of(f"_old_{c}", types[c]).alias("old_value"),
                X.text_of(c, types[c]).alias("new_value"),
            )
            for c in HISTORY_COLUMNS
        ]
    )
    return (
        prev.select("encounter_id", "extract_time", F.explode(F.filter(changes, lambda x: x["changed"])).alias("c"))
        .select("encounter_id", "extract_time", "c.column_name", "c.old_value", "c.new_value")
    )


def session_edges(notes: DataFrame) -> DataFrame:
    """(session_id, encounter_id, note_id, created_time) for every non-blank session on a linked note."""
    return (
        notes.where(F.col("encounter_id").isNotNull())
        .select("encounter_id", "note_id", "created_time", F.explode("ambient_session_ids").alias("session_id"))
        .where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
    )


def shared_session_ids(inputs: ReportInputs) -> DataFrame:
    """Session ids found on notes of two or more encounters."""
    out = session_edges(inputs.t.notes).groupBy("session_id").agg(
        F.count_distinct("encounter_id").alias("encounters"),
        F.count_distinct("note_id").alias("notes"),
        F.min("created_time").alias("first_created"),
        F.max("created_time").alias("last_created"),
    )
    return out.where(F.col("encounters") >= 2)


def session_linked_encounter_groups(inputs: ReportInputs) -> DataFrame:
    """Encounters linked, transitively, through shared session ids: group id and size per encounter."""
    edges = session_edges(inputs.t.notes).select("encounter_id", F.col("session_id").alias("link"))
    comp = graph.connected_components(edges, node="encounter_id", link="link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return comp.join(sizes, "component", "inner").select(
        "encounter_id", F.col("component").alias("group_id"), "group_size"
    )


def note_text_length_profile(inputs: ReportInputs) -> DataFrame:
    """Note text length by note type and session presence (characters are code points)."""
    notes = inputs.t.notes.select(
        "note_type", signals.has_session().alias("has_session"), F.length("note_text").alias("_chars")
    )
    return notes.groupBy("note_type", "has_session").agg(
        F.count(F.lit(1)).alias("notes"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("bigint").alias("total_chars"),
        F.max("_chars").cast("int").alias("max_chars"),
        X.count_if(F.col("_chars") > 10_000).alias("over_10000"),
    )


def hot_encounter_skew_report(inputs: ReportInputs, n: int = 10) -> DataFrame:
    """The encounters with the most distinct transaction lines, their share and note counts."""
    lines = billing.distinct_transactions(
        inputs.t.transactions.where(F.col("encounter_id").isNotNull()).select("transaction_id", "encounter_id")
    )
    per = lines.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per.agg(F.sum("lines")).scalar()
    order = [F.col("lines").desc(), F.col("encounter_id").asc()]
    top = per.orderBy(*order).limit(n)
    notes = (
        inputs.t.notes.join(F.broadcast(top.select("encounter_id")), "encounter_id", "left_semi")
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("_notes"))
    )
    df = top.join(notes, "encounter_id", "left")
    return df.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "encounter_id",
        "lines",
        X.pct(F.col("lines"), total).alias("share_pct"),
        F.coalesce("_notes", F.lit(0)).cast("bigint").alias("notes"),
    )


def approx_distinct_encounters_by_day(inputs: ReportInputs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct encounters and note authors per contact day over every extract."""
    enc = inputs.t.encounters.where(F.col("contact_date").isNotNull())
    per_day = enc.groupBy("contact_date").agg(F.approx_count_distinct("encounter_id", rsd).alias("encounters"))
    enc_days = enc.where(F.col("encounter_id").isNotNull()).select("encounter_id", "contact_date").distinct()
    authors = (
        inputs.t.notes.where(F.col("encounter_id").isNotNull() & F.col("author_user_id").isNotNull())
        .select("encounter_id", "author_user_id")
        .distinct()
    )
    per_day_authors = (
        authors.join(enc_days, "encounter_id", "inner")
        .groupBy("contact_date")
        .agg(F.approx_count_distinct("author_user_id", rsd).alias("authors"))
    )
    return per_day.join(per_day_authors, "contact_date", "left").select(
        "contact_date",
        F.col("encounters").cast("bigint").alias("encounters"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
    )


def approx_sessions_per_provider(inputs: ReportInputs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ambient sessions per credited provider and month of the note."""
    logins = (
        inputs.t.providers.where(F.col("user_id").isNotNull()).select(
            F.col("user_id").alias("author_user_id"), "provider_id"
        )
    )
    sessions = (
        inputs.t.notes.where(F.col("author_user_id").isNotNull())
        .select("author_user_id", "created_time", F.explode("ambient_session_ids").alias("session_id"))
        .where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
    )
    return (
        sessions.join(logins, "author_user_id", "inner")
        .groupBy("provider_id", X.month_start(F.to_date("created_time")).alias("month"))
        .agg(F.approx_count_distinct("session_id", rsd).cast("bigint").alias("sessions"))
    )


schema_conformance_report_job = as_job(schema_conformance_report)
orphan_child_rows_job = as_job(orphan_child_rows)
duplicate_load_report_job = as_job(duplicate_load_report)
cpt_code_hygiene_job = as_job(cpt_code_hygiene)
provider_identifier_gaps_job = as_job(provider_identifier_gaps)
encounter_history_changes_job = as_job(encounter_history_changes)
shared_session_ids_job = as_job(shared_session_ids)
session_linked_encounter_groups_job = as_job(session_linked_encounter_groups)
note_text_length_profile_job = as_job(note_text_length_profile)
hot_encounter_skew_report_job = as_job(hot_encounter_skew_report)
approx_distinct_encounters_by_day_job = as_job(approx_distinct_encounters_by_day)
approx_sessions_per_provider_job = as_job(approx_sessions_per_provider)
