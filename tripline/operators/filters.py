"""Conditions on times and days."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions import date_bound, parse_timestamp


def _bound(value: str | Column) -> Column:
    return date_bound(value) if isinstance(value, str) else value


def closed_range(ts: Column | str, lo: str | Column, hi: str | Column) -> Column:
    """``lo <= ts <= hi``; a bare date means its midnight, so the closing midnight counts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.between(_bound(lo), _bound(hi))


def open_range(ts: Column | str, lo: str | Column, hi: str | Column) -> Column:
    """``lo < ts < hi``, both ends excluded."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c > _bound(lo)) & (c < _bound(hi))


def _bound_text(value: str) -> str:
    v = value.strip()
    if len(v) == 8 and v.isdigit():
        return f"{v[:4]}-{v[4:6]}-{v[6:]} 00:00:00"
    if len(v) == 10:
        return f"{v} 00:00:00"
    return v


def text_time_range(text: Column | str, lo: str, hi: str) -> Column:
    """Closed range on a ``yyyy-MM-dd HH:mm:ss`` text column, exact and pushable to the scan.

    For text of that fixed shape, string order is time order, so the text
    comparison (which Parquet statistics can use to skip row groups) selects
    the same rows as comparing parsed times; the parsed comparison is kept
    as well, so text of another shape never qualifies.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        (c >= F.lit(_bound_text(lo)))
        & (c <= F.lit(_bound_text(hi)))
        & closed_range(parse_timestamp(c, strict=False), lo, hi)
    )


def on_days(text: Column | str, days: Iterable[str]) -> Column:
    """Whether ``yyyy-MM-dd HH:mm:ss`` text names a time on one of ``days``; the text comparison reaches the scan."""
    c = F.col(text) if isinstance(text, str) else text
    named = F.lit(False)
    for day in days:
        named |= c.startswith(_bound_text(day)[:10])
    return named & parse_timestamp(c, strict=False).isNotNull()


def day_range(day: Column | str, lo: str, hi: str) -> Column:
    """Days whose dates lie between the dates of ``lo`` and ``hi``, both included.

    Added next to an exact time predicate on a day-partitioned table, it lets
    Spark prune every partition outside the range.
    """
    c = F.col(day) if isinstance(day, str) else day
    return c.between(F.to_date(_bound(lo)), F.to_date(_bound(hi)))
