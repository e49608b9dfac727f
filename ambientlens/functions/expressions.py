"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_WRVU_BY_CODE

SIGNALS = ("sde", "nas", "attr", "dxr")
SIGNAL_LABELS = {"sde": "SDE", "nas": "NAS", "attr": "ATTR", "dxr": "DXR"}

WRVU_TYPE = "decimal(18,2)"
WRVU_SUM_TYPE = "decimal(28,2)"

_DIGITS = r"^[0-9]+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def closure_hours(start, close) -> Column:
    """Clock-hour boundaries crossed between two times.

    Whole days between the calendar dates times 24, plus the difference of the
    hour fields: 10:59 to 11:00 the next day is 25 hours, 10:00 to 10:59 the
    next day is 24.  NULL when either time is NULL; negative when the close
    precedes the start.
    """
    start, close = col(start), col(close)
    return (
        F.datediff(F.to_date(close), F.to_date(start)) * F.lit(24) + F.hour(close) - F.hour(start)
    ).cast("int")


def elapsed_hours_floor(start, end) -> Column:
    """Whole hours of elapsed time from ``start`` to ``end``, rounded down (may be negative)."""
    seconds = F.unix_micros(F.to_timestamp(col(end))) - F.unix_micros(F.to_timestamp(col(start)))
    return F.floor(seconds / F.lit(3_600_000_000)).cast("bigint")


def trimmed_digits(code) -> Column:
    """True when the code, trimmed of blanks, is a non-empty run of digits."""
    return F.coalesce(F.trim(col(code)).rlike(_DIGITS), F.lit(False))


def parse_cpt_code(code) -> Column:
    """Integer value of a CPT code written with digits only (blanks trimmed), else NULL."""
    trimmed = F.trim(col(code))
    return F.when(trimmed_digits(code), trimmed.try_cast("int"))


def mapped_wrvu(code, wrvu_by_code: Mapping[int, Decimal] = DEFAULT_WRVU_BY_CODE) -> Column:
    """Work RVU of a level-of-service CPT code by the mapping table, 0 for any other code."""
    parsed = parse_cpt_code(code)
    expr = None
    for cpt, value in wrvu_by_code.items():
        branch = (parsed == F.lit(int(cpt)), F.lit(Decimal(value)).cast(WRVU_TYPE))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    zero = F.lit(Decimal("0.00")).cast(WRVU_TYPE)
    return zero if expr is None else expr.otherwise(zero).cast(WRVU_TYPE)


def detection_methods(sde, nas, attr, dxr) -> Column:
    """Names of the fired signals, each followed by ``', '``; ``''`` when none fired."""
    parts = []
    for flag, label in zip((sde, nas, attr, dxr), ("SDE", "NAS", "ATTR", "DXR")):
        parts.append(F.when(col(flag) == 1, F.lit(f"{label}, ")).otherwise(F.lit("")))
    return F.concat(*parts)


def ambient_label(flag) -> Column:
    return F.when(col(flag) == 1, F.lit("Ambient")).otherwise(F.lit("Non-Ambient"))


def pct(part, whole) -> Column:
    """``part * 100 / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    whole = col(whole)
    return F.when(whole != 0, col(part).cast("double") * F.lit(100.0) / whole.cast("double"))


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def week_start(d) -> Column:
    """Monday on or before the date."""
    return F.trunc(col(d), "week")


def flag(cond: Column) -> Column:
    """0/1 integer of a boolean condition, NULL counting as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def band(value, bounds: list[tuple[str, Column]], last: str) -> Column:
    """Label of the first ``(label, condition)`` pair that holds, else ``last``."""
    expr = None
    for label, cond in bounds:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last)) if expr is not None else F.lit(last)


def text_of(c, data_type: str) -> Column:
    """Text form of a value for change listings: timestamps with microseconds, lists in brackets."""
    c = col(c)
    if data_type.startswith("array"):
        return F.when(
            c.isNotNull(),
            F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ",", "NULL"), F.lit("]")),
        )
    if data_type.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")
