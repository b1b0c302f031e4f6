"""Validity tests for versioned rows (closed date intervals)."""

from __future__ import annotations

from pyspark.sql import Column


def valid_on(day: Column, start: Column, end: Column, open_when_null: bool = True) -> Column:
    """True when ``day`` lies in ``[start, end]``; a NULL end is open-ended unless told otherwise."""
    upper = (end >= day) | end.isNull() if open_when_null else (end >= day)
    return (start <= day) & upper


def overlaps(start: Column, end: Column, lo: Column, hi: Column, open_when_null: bool = True) -> Column:
    """True when ``[start, end]`` shares a day with ``[lo, hi]``.

    The chart-of-accounts lookup of the report passes ``open_when_null=False``:
    there a chart row with a NULL end never matches.
    """
    upper = (end >= lo) | end.isNull() if open_when_null else (end >= lo)
    return (start <= hi) & upper
