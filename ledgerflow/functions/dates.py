"""Date parsing and calendar helpers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the source files.  Single pattern letters accept one or two
# digits, so "5-3-2018" and "05-03-2018" parse alike; impossible dates fail.
POSTING_DATE = "d-M-yyyy"
SNAPSHOT_DATE = "d.M.yyyy"
ISO_DATE = "yyyy-M-d"


def parse_date(col: Column | str, layout: str) -> Column:
    """Parse text with ``layout``; NULL when it does not parse (see ``checked``)."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, layout)


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def month_end(col: Column) -> Column:
    return F.last_day(col)


def days_between(start: date, end: date) -> list[date]:
    """Every day from ``start`` to ``end`` inclusive (a driver-side parameter list)."""
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def month_starts(start: date, end: date) -> list[date]:
    """First days of the calendar months that intersect ``[start, end]``."""
    out = []
    cur = date(start.year, start.month, 1)
    while cur <= end:
        out.append(cur)
        cur = date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def add_months(day: date, months: int) -> date:
    """Calendar month shift that clamps to the month end, as Spark's add_months does."""
    y, m = divmod(day.month - 1 + months, 12)
    y += day.year
    m += 1
    nxt = date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - timedelta(days=1)).day
    return date(y, m, min(day.day, last))


def report_period(on_date: date) -> tuple[date, date]:
    """Form 101 period for a report date: one month back to the day before."""
    return add_months(on_date, -1), on_date - timedelta(days=1)
