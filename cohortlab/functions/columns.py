"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Exact money type of every dollar column: cents are whole numbers, so two
# decimal places hold any dollar amount without rounding.
DOLLARS = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp (the time of day is dropped)."""
    return F.to_date(_col(ts))


def convert_zone(ts: Column | str, source_tz: str, target_tz: str) -> Column:
    """Reads a zone-less timestamp as ``source_tz`` wall time and returns ``target_tz`` wall time."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _col(ts))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, as a zone-less timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def calendar_day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed number of calendar-day boundaries from ``start`` to ``end``.

    Both sides are reduced to dates first, so 23:59 to 00:01 the next day is 1.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def cents_to_dollars(cents: Column | str) -> Column:
    """Exact dollars from an integer number of cents, as ``decimal(38,2)``."""
    return (_col(cents).cast("decimal(38,0)") / F.lit(100)).cast(DOLLARS)


def presence_flag(c: Column | str) -> Column:
    """1 if the value is not NULL, else 0; never NULL."""
    return _col(c).isNotNull().cast("int")


def any_presence_flag(*cols: Column | str) -> Column:
    """1 if any of the columns is not NULL, else 0."""
    return F.coalesce(*[_col(c) for c in cols]).isNotNull().cast("int")


def after_any_flag(event: Column | str, *milestones: Column | str) -> Column:
    """1 if ``event`` is strictly later than at least one non-NULL milestone, else 0.

    ``least`` skips NULLs, so a milestone that did not happen never satisfies
    its comparison, and a NULL event gives 0.
    """
    earliest = F.least(*[_col(m) for m in milestones]) if len(milestones) > 1 else _col(milestones[0])
    return F.when(_col(event) > earliest, 1).otherwise(0)


def threshold_flag(value: Column | str, limit: int) -> Column:
    """1 if the value is at most ``limit``; NULL gives 0."""
    return F.when(_col(value) <= F.lit(limit), 1).otherwise(0)


def ascii_ilike(c: Column | str, pattern: str) -> Column:
    """SQL LIKE with ASCII letter case ignored.

    Only A-Z are folded; other characters, blanks included, compare as they
    are.  ``_`` matches one character and ``%`` any run, as in LIKE.
    """
    return F.translate(_col(c), _UPPER, _LOWER).like(pattern.translate(str.maketrans(_UPPER, _LOWER)))
