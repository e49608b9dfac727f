"""Structured Streaming jobs over arriving extracts, evidence, charges and denials.

Each job reads its input tables as file streams and appends what it needs of every
micro-batch to a folder of plain Parquet files.  Reading merges the rows by key: latest versions
win, signals are OR-ed, repeated ids count once.  That gives the same table for any order of
arrival and any batches, also when a batch is written again after a failure, and a small batch
writes only its own rows.  Which files were read is kept by the query's checkpoint.

The jobs run the stream to the end of the available input (``Trigger.AvailableNow``) and return the
resulting table; in production the same query runs with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig, resolve
from ..functions import expressions as X
from ..operators import cohort as cohort_ops, signals
from ..operators.billing import distinct_transactions
from ..session import checkpoint_dir, work_dir
from ..sources.schema import SCHEMAS
from ..sources.tables import Tables, path_exists, table_path


def stream_table(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of table ``name`` with its declared schema.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as one file is picked out of its folder by name.
    """
    Tables(spark, location).get(name)  # checks the schema
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(location, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, on_batch, name: str) -> None:
    """Run ``on_batch(df, batch_id)`` over all available input, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_batches(stream: DataFrame, path: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame], name: str) -> None:
    """Append ``reduce`` of every micro-batch to the Parquet files under ``path``."""
    run_to_end(stream, checkpoint, lambda df, _: reduce(df).write.mode("append").parquet(path), name)


def appended_rows(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All rows appended under ``path`` so far, with the columns of ``like``; none before the first batch."""
    if not path_exists(spark, path):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(path)


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return (output or work_dir(spark, job)).rstrip("/")


# --------------------------------------------------------------------------
# Current encounters


def stream_encounters_into(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Take in the extracts that arrived since and return the current encounters."""
    path = f"{out}/encounter_versions"
    extracts = stream_table(spark, location, "encounters")
    append_batches(extracts, path, f"{out}/_checkpoints/encounters", cohort_ops.current_encounters, "encounter_upsert")
    return cohort_ops.current_encounters(appended_rows(spark, path, Tables(spark, location).encounters))


def streaming_encounter_upsert(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Current encounter table kept from the stream of extracts (latest ``extract_time`` wins)."""
    return stream_encounters_into(spark, location, _output(spark, output, "streaming_encounter_upsert"))


# --------------------------------------------------------------------------
# Ambient evidence


def signal_state(df: DataFrame) -> DataFrame:
    """Per encounter: flags OR-ed and the earliest firing time."""
    return df.groupBy("encounter_id").agg(
        *[F.max(s).cast("int").alias(s) for s in X.SIGNALS],
        F.min("first_evidence_time").alias("first_evidence_time"),
    )


def stream_evidence_into(spark: SparkSession, location: str, out: str, cfg: ReportConfig) -> DataFrame:
    """Take in the evidence that arrived since and return the signals seen so far of each encounter."""
    names = ("notes", "data_elements", "received_documents")
    arriving = SimpleNamespace(**{name: stream_table(spark, location, name) for name in names})

    def evidence(tables) -> DataFrame:
        return signals.evidence_rows(tables, cfg).withColumnRenamed("evidence_time", "first_evidence_time")

    path = f"{out}/ambient_evidence"
    append_batches(evidence(arriving), path, f"{out}/_checkpoints/evidence", signal_state, "ambient_evidence")
    return signal_state(appended_rows(spark, path, signal_state(evidence(Tables(spark, location)))))


def streaming_ambient_detection(
    spark: SparkSession, location: str, output: str | None = None, cfg: ReportConfig | None = None
) -> DataFrame:
    """Cohort encounters with ambient evidence, kept from the evidence streams, with the first evidence time."""
    cfg = resolve(cfg)
    seen = stream_evidence_into(spark, location, _output(spark, output, "streaming_ambient_detection"), cfg)
    current = cohort_ops.current_encounters(Tables(spark, location).encounters)
    population = cohort_ops.cohort(current, cfg).select("encounter_id")
    return population.join(seen, "encounter_id").select("encounter_id", *X.SIGNALS, "first_evidence_time")


def streaming_daily_adoption(
    spark: SparkSession, location: str, output: str | None = None, cfg: ReportConfig | None = None
) -> DataFrame:
    """Daily cohort totals and ambient counts from the extract stream and the evidence streams.

    The daily counts are a small aggregate over the current encounters and the signals seen, so a
    re-sent extract that moves an encounter out of the cohort removes it from its day.
    """
    cfg = resolve(cfg)
    out = _output(spark, output, "streaming_daily_adoption")
    population = cohort_ops.cohort(stream_encounters_into(spark, location, out), cfg)
    seen = stream_evidence_into(spark, location, out, cfg).select("encounter_id", F.lit(1).alias("_amb"))
    return (
        population.join(seen, "encounter_id", "left")
        .groupBy("contact_date")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count("_amb").alias("ambient_encounters"),
        )
        .withColumn("ambient_pct", X.pct("ambient_encounters", "total_encounters"))
    )


# --------------------------------------------------------------------------
# Billed work RVUs


def rvu_lines(transactions: DataFrame) -> DataFrame:
    """Lines that carry a work RVU for an encounter, each transaction id once."""
    lines = transactions.where(F.col("work_rvu").isNotNull() & F.col("encounter_id").isNotNull())
    return distinct_transactions(lines.select("transaction_id", "encounter_id", "work_rvu", "post_date"))


def streaming_transaction_rvu_totals(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Billed work RVU totals per encounter from the transaction stream, each transaction id once."""
    out = _output(spark, output, "streaming_transaction_rvu_totals")
    path = f"{out}/rvu_lines"
    append_batches(stream_table(spark, location, "transactions"), path, f"{out}/_checkpoints/transactions", rvu_lines, "rvu_totals")
    lines = rvu_lines(appended_rows(spark, path, rvu_lines(Tables(spark, location).transactions)))
    return lines.groupBy("encounter_id").agg(
        F.sum("work_rvu").cast(X.WRVU_SUM_TYPE).alias("work_rvu_total"),
        F.count(F.lit(1)).alias("lines"),
        F.max("post_date").alias("last_post_date"),
    )


# --------------------------------------------------------------------------
# Initial denials


def initial_denial_rows(denials: DataFrame) -> DataFrame:
    """Denials marked exactly ``'Y'``, each once."""
    marked = denials.where(F.col("initial_denial_yn") == "Y")
    return marked.select("denial_id", "invoice_id", "denial_date", "initial_denial_yn").dropDuplicates(["denial_id"])


def streaming_denial_alerts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """One row per encounter with an initial denial: its first one and their number, from the denial stream.

    All initial denials are kept, and their invoices and accounts are looked up whenever the result is
    built, so a denial that arrives before its invoice counts as soon as that is there.  Encounters that
    appear for the first time are appended to the log ``denial_alerts``, each once.
    """
    out = _output(spark, output, "streaming_denial_alerts")
    t = Tables(spark, location)
    path, alerts = f"{out}/initial_denials", f"{out}/denial_alerts"
    append_batches(stream_table(spark, location, "denials"), path, f"{out}/_checkpoints/denials", initial_denial_rows, "denial_alerts")
    denials = initial_denial_rows(appended_rows(spark, path, initial_denial_rows(t.denials)))
    accounts = t.accounts.select("account_id", F.col("primary_encounter_id").alias("encounter_id"))
    counting = denials.join(t.invoices.select("invoice_id", "account_id"), "invoice_id").join(accounts, "account_id")
    first = F.min(F.struct("denial_date", "denial_id"))
    state = (
        counting.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(first["denial_date"].alias("first_denial_date"), first["denial_id"].alias("first_denial_id"), F.count("*").alias("denials"))
    )
    checkpoint_dir(spark)
    state = state.checkpoint()
    fresh = state.drop("denials")
    known = appended_rows(spark, alerts, fresh).select("encounter_id")
    fresh.join(known, "encounter_id", "left_anti").checkpoint().write.mode("append").parquet(alerts)
    return state
