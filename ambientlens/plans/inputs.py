"""Shared inputs of one report run.

A :class:`ReportInputs` binds a resolved configuration to a table bundle and
builds, once, the frames every report reuses: current encounters, the cohort,
and per-encounter signal flags.  Reports composed in one run share them, and
Spark's exchange reuse removes repeated scans of the same plan.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig, resolve
from ..operators import billing, cohort as cohort_ops, signals
from ..operators.attribution import note_credit
from ..session import work_dir
from ..sources.schema import ENCOUNTER_REFERENCES
from ..sources.tables import Tables


# Encounter columns every cohort needs: key, window, type, status, provider
# filter and the version order.
COHORT_COLUMNS = (
    "encounter_id",
    "contact_date",
    "encounter_type_code",
    "appt_status_code",
    "visit_provider_id",
    "extract_time",
)


#: Windows of at most so many days cut notes, evidence and charges to their encounters first.
SHORT_WINDOW_DAYS = 92


class ReportInputs:
    """Tables and parameters of one run, and the frames its reports share.

    ``one_row_each`` says that the encounters table holds current rows only, one an encounter.

    No version is then picked, and the date window reaches the table's scan.
    """

    def __init__(
        self,
        tables: Tables,
        cfg: ReportConfig | None = None,
        provider_frame: DataFrame | None = None,
        one_row_each: bool = False,
    ):
        self.cfg = resolve(cfg)
        self.t = tables
        # Optional bounded frame of visit provider ids (column provider_id)
        # that restricts the cohort, e.g. the top providers by volume.
        self.provider_frame = provider_frame
        self.one_row_each = one_row_each
        self._current: dict = {}

    @classmethod
    def load(cls, spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> "ReportInputs":
        cfg = resolve(cfg)  # the window is validated before any table is read
        return cls(Tables(spark, location), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.t.spark

    @property
    def current(self) -> DataFrame:
        """Current state of every encounter, all columns."""
        return self.current_of(None)

    def current_of(self, columns=None) -> DataFrame:
        """Current encounters with only the cohort columns and ``columns``.

        The latest version is picked after the projection, so the scan reads
        only these columns (Catalyst cannot prune inside the aggregated row).
        """
        filtered = () if self.cfg.visit_types is None else ("visit_type_id",)
        wanted = None if columns is None else tuple(dict.fromkeys((*COHORT_COLUMNS, *filtered, *columns)))
        if wanted not in self._current:
            enc = self.t.encounters
            enc = enc if wanted is None else enc.select(*wanted)
            self._current[wanted] = enc if self.one_row_each else cohort_ops.current_encounters(enc)
        return self._current[wanted]

    def cohort(self, all_types: bool = False, strict: bool = False, columns=None) -> DataFrame:
        df = cohort_ops.cohort(self.current_of(columns), self.cfg, all_types=all_types, strict=strict)
        if self.provider_frame is not None:
            allowed = self.provider_frame.select(F.col("provider_id").alias("visit_provider_id"))
            df = df.join(allowed, "visit_provider_id", "left_semi")
        return df

    @cached_property
    def facts(self) -> Tables:
        """The tables, with rows that name an encounter cut to the window's encounters if the window is short.

        A short window's encounters are written first, so that Spark knows their size: it sends few of
        them to every task, and then only the window's notes and charges are shuffled.  Over a long
        window nearly all rows belong to it, and grouping them at once costs less.
        """
        if (self.cfg.end_date - self.cfg.start_date).days > SHORT_WINDOW_DAYS:
            return self.t
        path = work_dir(self.spark, "window_encounters")
        cohort_ops.filter_date_window(self.current_of(()), self.cfg).select("encounter_id").write.parquet(path)
        members = self.spark.read.parquet(path)
        tables = self.t
        for name in ("notes", "data_elements", "received_documents", "transactions", "accounts"):
            key = ENCOUNTER_REFERENCES[name]
            tables = tables.with_table(name, cohort_ops.restrict_to(self.t.get(name), members, key))
        return tables

    @cached_property
    def flags(self) -> DataFrame:
        """Signals of the window's encounters; others may be missing."""
        return signals.signal_flags(self.facts, self.cfg)

    @cached_property
    def credit(self) -> DataFrame:
        return note_credit(self.facts, self.cfg)

    @cached_property
    def transaction_rvus(self) -> DataFrame:
        return billing.transaction_rvus(self.facts.transactions, self.t.codes)

    @cached_property
    def initial_denials(self) -> DataFrame:
        return billing.initial_denials(self.facts.accounts, self.t.invoices, self.t.denials)

    def flagged_cohort(self, all_types: bool = False, strict: bool = False, columns=None) -> DataFrame:
        """Cohort encounters with the four signal flags and ``ambient_flag``."""
        return signals.with_signal_flags(self.cohort(all_types=all_types, strict=strict, columns=columns), self.flags)

    def for_providers(self, provider_ids=None, top_n: int = 10) -> "ReportInputs":
        """The same inputs with the cohort restricted to a list of visit providers.

        Without a list, the ``top_n`` visit providers by current encounters in
        the window are used.
        """
        if provider_ids is not None:
            ids = tuple(str(p) for p in provider_ids)
            return ReportInputs(self.t, replace(self.cfg, provider_ids=ids), one_row_each=self.one_row_each)
        busiest = top_visit_providers(self.current_of(()), self.cfg, top_n)
        return ReportInputs(self.t, self.cfg, busiest, self.one_row_each)


def top_visit_providers(current: DataFrame, cfg: ReportConfig, n: int = 10) -> DataFrame:
    """The ``n`` visit providers with the most current encounters in the window, ties to the smaller id."""
    return (
        cohort_ops.filter_date_window(current, cfg)
        .where(F.col("visit_provider_id").isNotNull())
        .groupBy("visit_provider_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("visit_provider_id").asc())
        .limit(n)
        .select(F.col("visit_provider_id").alias("provider_id"))
    )


def as_job(fn):
    """Wrap ``fn(inputs)`` as a job of ``(spark, location, cfg=None)`` that reads the tables itself."""

    def job(spark: SparkSession, location: str, cfg: ReportConfig | None = None) -> DataFrame:
        return fn(ReportInputs.load(spark, location, cfg))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = fn.__doc__
    return job
