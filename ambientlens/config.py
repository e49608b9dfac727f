"""Report parameters.

Every report shares one frozen configuration: the contact-date window, the
encounter types and appointment statuses of the cohort, optional lists of
visit providers and visit types, the structured data elements and attribution source that mark
ambient use, and the CPT-to-work-RVU table.  The run date ("today") is resolved
once per run by :meth:`ReportConfig.resolved`, and the window is validated
before any table is read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal
from types import MappingProxyType
from typing import Mapping

# Structured data elements filed by the ambient documentation tool.
AMBIENT_ELEMENT_IDS = (
    "SDE#8840101",
    "SDE#8840102",
    "SDE#8840103",
    "SDE#8840104",
    "SDE#8840105",
)

# Note attribution source code of the ambient documentation tool.
AMBIENT_ATTRIBUTION_SOURCE = 25

# Work RVUs of the office/outpatient evaluation-and-management CPT codes,
# new patients (99202-99205) then established patients (99211-99215).
DEFAULT_WRVU_BY_CODE = MappingProxyType(
    {
        99202: Decimal("0.93"),
        99203: Decimal("1.60"),
        99204: Decimal("2.60"),
        99205: Decimal("3.50"),
        99211: Decimal("0.18"),
        99212: Decimal("0.70"),
        99213: Decimal("1.30"),
        99214: Decimal("1.92"),
        99215: Decimal("2.80"),
    }
)

# Encounter types of the standard cohort: hospital, telemedicine, office visit.
DEFAULT_ENCOUNTER_TYPES = (3, 76, 101)

# Appointment statuses of the cohort: completed, arrived.
DEFAULT_STATUSES = (2, 6)

DEFAULT_START_DATE = dt.date(2024, 1, 1)

START_TIME_COLUMNS = ("checkin_time", "effective_time")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip()[:10])
    raise TypeError(f"not a date: {value!r}")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by all reports.

    ``end_date=None`` means the run date; call :meth:`resolved` once per run to
    bind it, so that every report of a run uses the same window.
    """

    start_date: dt.date = DEFAULT_START_DATE
    end_date: dt.date | None = None
    encounter_types: tuple[int, ...] = DEFAULT_ENCOUNTER_TYPES
    statuses: tuple[int, ...] = DEFAULT_STATUSES
    provider_ids: tuple[str, ...] | None = None
    visit_types: tuple[str, ...] | None = None
    element_ids: tuple[str, ...] = AMBIENT_ELEMENT_IDS
    attribution_source: int = AMBIENT_ATTRIBUTION_SOURCE
    wrvu_by_code: Mapping[int, Decimal] = field(default=DEFAULT_WRVU_BY_CODE)
    start_time_column: str = "checkin_time"
    include_cid: bool = True

    def resolved(self, run_date: dt.date | str | None = None) -> "ReportConfig":
        """Bind the run date and validate every field; raises ``ValueError``."""
        start = _as_date(self.start_date)
        if self.end_date is not None:
            end = _as_date(self.end_date)
        elif run_date is not None:
            end = _as_date(run_date)
        else:
            end = dt.date.today()
        if start > end:
            raise ValueError(f"empty window: start_date {start} is after end_date {end}")
        if not self.encounter_types:
            raise ValueError("encounter_types must not be empty")
        if not self.element_ids:
            raise ValueError("element_ids must not be empty")
        if self.start_time_column not in START_TIME_COLUMNS:
            raise ValueError(f"start_time_column must be one of {START_TIME_COLUMNS}")
        providers = None if self.provider_ids is None else tuple(str(p) for p in self.provider_ids)
        visit_types = None if self.visit_types is None else tuple(str(v) for v in self.visit_types)
        return replace(
            self,
            start_date=start,
            end_date=end,
            encounter_types=tuple(int(t) for t in self.encounter_types),
            statuses=tuple(int(s) for s in self.statuses),
            provider_ids=providers,
            visit_types=visit_types,
            element_ids=tuple(self.element_ids),
            wrvu_by_code=MappingProxyType({int(k): Decimal(v) for k, v in self.wrvu_by_code.items()}),
        )

    @property
    def is_resolved(self) -> bool:
        return self.end_date is not None


def resolve(cfg: ReportConfig | None, run_date=None) -> ReportConfig:
    """A validated config with its run date bound (the default config when ``cfg`` is None)."""
    return (cfg or ReportConfig()).resolved(run_date)
