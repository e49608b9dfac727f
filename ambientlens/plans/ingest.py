"""Loading jobs: raw extracts into clean, partitioned tables.

Every job reads the tables with their declared schemas (a missing column or a
changed type fails the load), writes its outputs under one ``output`` folder
and returns the main table as written.  Re-running a job on the same input
leaves its outputs unchanged: tables are written with dynamic partition
overwrite, so a rerun replaces exactly the partitions it produces, and
merges into keyed tables are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig, resolve
from ..operators.billing import distinct_transactions
from ..session import work_dir
from ..sources.schema import KEYS, SCHEMAS
from ..sources.tables import Tables, path_exists
from ..streaming.jobs import stream_encounters_into, stream_evidence_into
from .inputs import ReportInputs

ENCOUNTER_REQUIRED = ("encounter_id", "contact_date", "extract_time")


def _write_partitioned(df: DataFrame, path: str, partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _append_new(df: DataFrame, path: str) -> None:
    """Append the rows that are not stored yet, so earlier ones stay and a rerun adds none."""
    if path_exists(df.sparkSession, path):
        df = df.subtract(df.sparkSession.read.parquet(path).select(*df.columns)).checkpoint(eager=True)
    df.write.mode("append").parquet(path)


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return (output or work_dir(spark, job)).rstrip("/")


# --------------------------------------------------------------------------
# Encounter extracts


def split_encounter_extracts(encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows once each, quarantined rows with a ``reason``).

    A row is quarantined when a required column is NULL, and every exact
    repeat beyond the first copy is quarantined as ``exact_repeat``.
    """
    missing = None
    for c in ENCOUNTER_REQUIRED:
        cond = F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
        missing = cond if missing is None else F.coalesce(missing, cond)
    tagged = encounters.withColumn("reason", missing)
    bad_keys = tagged.where(F.col("reason").isNotNull())
    copies = (
        tagged.where(F.col("reason").isNull())
        .groupBy(*encounters.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    good = copies.select(*encounters.columns)
    repeats = copies.where(F.col("_n") > 1).select(
        *encounters.columns, F.lit("exact_repeat").alias("reason"), (F.col("_n") - 1).alias("copies")
    )
    quarantine = bad_keys.withColumn("copies", F.lit(1).cast("bigint")).unionByName(repeats)
    return good, quarantine


def ingest_encounter_extracts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Append extracts to the history table partitioned by contact date; quarantine bad rows.

    New rows are merged with the rows already stored for the same days and
    the days are replaced, so loading the same extracts twice changes nothing.
    """
    out = _output(spark, output, "ingest_encounter_extracts")
    history_path = f"{out}/encounter_history"
    raw = Tables(spark, location).encounters
    good, quarantine = split_encounter_extracts(raw)
    batch = good.withColumn("ingest_day", F.col("contact_date"))
    columns = batch.columns
    merged = batch
    if path_exists(spark, history_path):
        stored = spark.read.schema(batch.schema).parquet(history_path).select(*columns)
        days = batch.select("ingest_day").distinct()
        merged = stored.join(days, "ingest_day", "left_semi").select(*columns).unionByName(batch).distinct()
    merged = merged.checkpoint(eager=True)
    _write_partitioned(merged, history_path, "ingest_day")
    _append_new(quarantine, f"{out}/encounter_quarantine")
    return spark.read.schema(batch.schema).parquet(history_path).select(*columns)


def upsert_current_encounters(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merge encounter extracts that arrived since the last run and return the current encounters.

    Files are taken in once, whatever period their rows belong to, and the latest ``extract_time`` of
    an encounter wins.  A run that stopped is continued by the next one.
    """
    return stream_encounters_into(spark, location, _output(spark, output, "upsert_current_encounters"))


# --------------------------------------------------------------------------
# Notes


def note_session_rows(notes: DataFrame) -> DataFrame:
    """One row per element of each note's session list, with its 1-based position."""
    return notes.select(
        "note_id", F.posexplode("ambient_session_ids").alias("position", "session_id")
    ).select("note_id", (F.col("position") + 1).cast("int").alias("position"), "session_id")


def note_attribution_rows(notes: DataFrame) -> DataFrame:
    return notes.select(
        "note_id", F.posexplode("attribution_sources").alias("position", "source_code")
    ).select("note_id", (F.col("position") + 1).cast("int").alias("position"), "source_code")


def ingest_note_evidence(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Split notes into a header table and session and attribution child tables; returns the sessions."""
    out = _output(spark, output, "ingest_note_evidence")
    notes = Tables(spark, location).notes
    header = notes.drop("ambient_session_ids", "attribution_sources")
    _write(header, f"{out}/note_header")
    _write(note_attribution_rows(notes), f"{out}/note_attributions")
    _write(note_session_rows(notes), f"{out}/note_sessions")
    return spark.read.parquet(f"{out}/note_sessions")


# --------------------------------------------------------------------------
# Transactions and the billing chain


def ingest_transactions(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Distinct transaction lines partitioned by posting month; lines without encounter also quarantined.

    New lines are merged with the stored lines of their months, so a late
    delivery adds to a month and a repeated one changes nothing.
    """
    out = _output(spark, output, "ingest_transactions")
    lines = distinct_transactions(Tables(spark, location).transactions)
    lines = lines.withColumn("post_month", F.trunc("post_date", "month"))
    columns = [f.name for f in SCHEMAS["transactions"].fields] + ["post_month"]
    path = f"{out}/transactions"
    merged = lines.select(*columns)
    if path_exists(spark, path):
        months = lines.select("post_month").distinct()
        stored = spark.read.schema(lines.schema).parquet(path).select(*columns).join(months, "post_month", "left_semi").select(*columns)
        merged = stored.unionByName(merged).dropDuplicates(["transaction_id"])
    _write_partitioned(merged.checkpoint(eager=True), path, "post_month")
    _append_new(lines.where(F.col("encounter_id").isNull()), f"{out}/transaction_quarantine")
    return spark.read.schema(lines.schema).parquet(path).select(*columns)


def resolve_denials(accounts: DataFrame, invoices: DataFrame, denials: DataFrame) -> DataFrame:
    """Each denial with its invoice's account, that account's primary encounter and a link status."""
    inv = invoices.select(
        F.col("invoice_id").alias("_invoice"), F.col("account_id").alias("account_id"), F.lit(True).alias("_inv_known")
    )
    acc = accounts.select(
        F.col("account_id").alias("_account"), "primary_encounter_id", F.lit(True).alias("_acc_known")
    )
    df = denials.join(inv, denials["invoice_id"] == inv["_invoice"], "left")
    df = df.join(acc, df["account_id"] == acc["_account"], "left")
    status = (
        F.when(F.col("_inv_known").isNull(), F.lit("no_invoice"))
        .when(F.col("_acc_known").isNull(), F.lit("no_account"))
        .when(F.col("primary_encounter_id").isNull(), F.lit("no_encounter"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "denial_id", "invoice_id", "account_id", "primary_encounter_id", "initial_denial_yn",
        "denial_code", "denial_date", status.alias("link_status"),
    )


def ingest_billing_chain(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write accounts, invoices and denials; resolve each denial to its encounter; quarantine broken links."""
    out = _output(spark, output, "ingest_billing_chain")
    t = Tables(spark, location)
    for name in ("accounts", "invoices", "denials"):
        _write(t.get(name), f"{out}/{name}")
    resolved = resolve_denials(t.accounts, t.invoices, t.denials)
    _write(resolved, f"{out}/denial_links")
    _write(resolved.where(F.col("link_status") != "ok"), f"{out}/denial_link_quarantine")
    return spark.read.parquet(f"{out}/denial_links")


# --------------------------------------------------------------------------
# Reference tables


class RepeatedKey(ValueError):
    """A dimension table holds a key more than once."""


def check_unique(df: DataFrame, key: list[str], name: str) -> None:
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    sample = repeated.limit(3).collect()
    if sample:
        raise RepeatedKey(f"{name}: key {tuple(key)} repeats, e.g. {[tuple(r)[:-1] for r in sample]}")


def provider_lookup(providers: DataFrame) -> DataFrame:
    """One row per provider and external id; a provider without ids gives one row with NULL cid."""
    return providers.select(
        "provider_id", "provider_name", "npi", F.explode_outer("cids").alias("cid"), "user_id"
    )


def load_reference_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Check and write providers, departments and codes; return the provider lookup by external id."""
    out = _output(spark, output, "load_reference_tables")
    t = Tables(spark, location)
    for name in ("providers", "departments", "codes"):
        check_unique(t.get(name), list(KEYS[name]), name)
    for name in ("providers", "departments", "codes"):
        _write(t.get(name), f"{out}/{name}")
    _write(provider_lookup(t.providers), f"{out}/provider_lookup")
    return spark.read.parquet(f"{out}/provider_lookup")


# --------------------------------------------------------------------------
# Report snapshots

PUBLISHED_REPORTS = (
    "adoption_by_encounter_type",
    "encounter_detection_audit",
    "daily_closure_by_provider",
    "encounter_financials",
)


def publish_report_snapshots(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_date: dt.date | str | None = None,
    start_date: dt.date | str = dt.date(2024, 1, 1),
) -> DataFrame:
    """Run the four reports for one run date and write each to ``<output>/<report>/run_date=<d>``.

    Parameters are validated and the run date resolved once, before any
    table is read.  A rerun for the same run date replaces that run date's
    folders and never appends.  Returns the manifest.
    """
    from . import reports

    cfg = resolve(ReportConfig(start_date=start_date), run_date)
    out = _output(spark, output, "publish_report_snapshots")
    inputs = ReportInputs(Tables(spark, location), cfg)
    builders = {
        "adoption_by_encounter_type": reports.adoption_by_encounter_type,
        "encounter_detection_audit": reports.encounter_detection_audit,
        "daily_closure_by_provider": reports.daily_closure,
        "encounter_financials": reports.encounter_financials,
    }
    manifest = []
    for name in PUBLISHED_REPORTS:
        # The run date's own folder is replaced even when the report has no rows.
        path = f"{out}/{name}/run_date={cfg.end_date.isoformat()}"
        _write(builders[name](inputs), path)
        manifest.append((name, cfg.end_date, spark.read.parquet(path).count(), path))
    result = spark.createDataFrame(manifest, "report string, run_date date, row_count bigint, path string")
    _write_partitioned(result, f"{out}/_manifest", "run_date")
    return spark.read.parquet(f"{out}/_manifest").where(F.col("run_date") == F.lit(cfg.end_date)).select(
        "report", "run_date", "row_count", "path"
    )


# --------------------------------------------------------------------------
# Incremental ambient detection


def incremental_ambient_encounters(
    spark: SparkSession, location: str, output: str | None = None, cfg: ReportConfig | None = None
) -> DataFrame:
    """Keep the table of encounters with ambient evidence, updated from evidence that arrived since.

    New files are reduced to one row an encounter and appended; flags are OR-ed and the earliest time
    kept on reading, which gives the same table for any batches, for late rows and after a restart.
    """
    out = _output(spark, output, "incremental_ambient_encounters")
    seen = stream_evidence_into(spark, location, out, resolve(cfg))
    return seen.withColumnRenamed("first_evidence_time", "first_seen")
