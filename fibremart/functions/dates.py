"""Date expressions: the reporting calendar, month keys, whole months and business days.

All helpers return JVM-side Column expressions, so they stay inside whole-stage codegen.
The reporting day ``as_of`` is always an explicit argument: no job reads the clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of the reporting calendar; facts get NULL calendar parts before it.
CALENDAR_START = date(2020, 1, 1)

# A Monday, used as the origin of the business-day index.
_BUSINESS_EPOCH = date(1970, 1, 5)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_end(as_of: date) -> Column:
    """Last calendar day: one year after ``as_of``."""
    return F.add_months(F.lit(as_of), 12)


def in_calendar(d: Column | str, as_of: date) -> Column:
    """True when the date lies in the reporting calendar (NULL when the date is NULL)."""
    d = _col(d)
    return d.between(F.lit(CALENDAR_START), calendar_end(as_of))


def month_key(d: Column | str) -> Column:
    """'yyyy-MM' text key of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def calendar_parts(d: Column | str, prefix: str, as_of: date, ym_name: str | None = None) -> list[Column]:
    """Year, month, quarter and 'yyyy-MM' of a date, NULL outside the reporting calendar.

    Returns ``[prefix_year, prefix_month, prefix_quarter, prefix_ym]`` (the last name can be
    overridden with ``ym_name``).
    """
    d = _col(d)
    inside = in_calendar(d, as_of)
    return [
        F.when(inside, F.year(d)).alias(f"{prefix}_year"),
        F.when(inside, F.month(d)).alias(f"{prefix}_month"),
        F.when(inside, F.quarter(d)).alias(f"{prefix}_quarter"),
        F.when(inside, month_key(d)).alias(ym_name or f"{prefix}_ym"),
    ]


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed months from ``start`` to ``end``; a month counts once its day is reached.

    2024-01-31 to 2024-02-29 gives 0 and 2024-02-02 to 2024-04-30 gives 2.
    """
    return F.timestamp_diff("MONTH", _col(start), _col(end)).cast("int")


def business_day_index(d: Column | str) -> Column:
    """Number of Monday-to-Friday days from a fixed origin up to and including ``d``."""
    d = _col(d)
    weeks = F.floor(F.datediff(d, F.lit(_BUSINESS_EPOCH)) / 7)
    return (weeks * 5 + F.least(F.weekday(d) + 1, F.lit(5))).cast("long")


def _business_day_at(index: Column) -> Column:
    """The business day with zero-based ``index`` counted from the origin."""
    offset = F.floor(index / 5) * 7 + F.pmod(index, F.lit(5))
    return F.date_add(F.lit(_BUSINESS_EPOCH), offset.cast("int"))


def add_business_days(d: Column | str, k: Column | int) -> Column:
    """The k-th business day after ``d``; ``d`` itself when k <= 0."""
    d = _col(d)
    k = F.lit(k) if isinstance(k, int) else k
    return F.when(k <= 0, d).otherwise(_business_day_at(business_day_index(d) + k - 1))


def subtract_business_days(d: Column | str, k: Column | int) -> Column:
    """The k-th business day before ``d``; ``d`` itself when k <= 0."""
    d = _col(d)
    k = F.lit(k) if isinstance(k, int) else k
    return F.when(k <= 0, d).otherwise(_business_day_at(business_day_index(F.date_sub(d, 1)) - k))


def business_days_between(a: Column | str, b: Column | str) -> Column:
    """Monday-to-Friday days between two dates, both ends counted, in either order.

    NULL when either date is NULL (``least``/``greatest`` alone would skip the NULL).
    """
    a, b = _col(a), _col(b)
    hi, lo = F.greatest(a, b), F.least(a, b)
    count = business_day_index(hi) - business_day_index(F.date_sub(lo, 1))
    return F.when(a.isNotNull() & b.isNotNull(), count.cast("int"))
