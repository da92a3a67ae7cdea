"""Calendar columns derived from an invoice timestamp."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hour buckets of the day: (first hour not in the bucket, label), in order.
TIME_OF_DAY_BUCKETS = ((6, "EarlyMorn"), (12, "Morning"), (18, "Afternoon"), (24, "Evening"))
UNKNOWN_TIME = "Unknown"
NO_SPECIAL = "NoSpecial"


def time_of_day(ts: Column, buckets: Sequence[tuple[int, str]] = TIME_OF_DAY_BUCKETS) -> Column:
    """Label the hour of ``ts``; a null timestamp is ``Unknown``."""
    hour = F.hour(ts)
    expr = None
    for upper, label in buckets:
        cond = hour < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_TIME)


def day_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(ts, "EEEE")


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(ts, "MMMM")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, exact to the microsecond and free of any zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def special_date(ts: Column, periods: Iterable[tuple[str, dt.datetime, dt.datetime]], default: str = NO_SPECIAL) -> Column:
    """Label of the first period (in the given priority order) with
    ``start <= ts < end``; ``default`` when none matches.  An empty period
    (``start == end``) matches nothing."""
    expr = None
    for label, start, end in periods:
        if start >= end:
            continue
        cond = (ts >= ntz_literal(start)) & (ts < ntz_literal(end))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)
