"""Time arithmetic on ``timestamp_ntz`` values that does not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keel.functions.columns import col


def epoch_second(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp."""
    t = col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * 86400
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )


def second_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of second boundaries crossed from ``start`` to ``end``."""
    return epoch_second(end) - epoch_second(start)


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end`` (rounded down)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(3600 * 1000000)).cast("bigint")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed days as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(86400.0 * 1e6)
