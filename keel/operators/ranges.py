"""Range partitioning on one column.

A spec names the key, a unit (DAY, WEEK, MONTH, QUARTER, YEAR or INTEGER),
a start, an end and an interval.  Boundaries run from ``start`` while they
are ``<= end``, each stepped from the previous one (so a month-end start
drifts: Jan 31, Feb 29, Mar 29).  Every boundary starts a partition, so n
boundaries give n + 1 partitions; a row's partition number is 1 + the number
of boundaries ``<= key``, and a NULL key goes to partition 1.

Stored tables are partitioned by ``range_end``, the partition's exclusive
upper bound as a bigint (the integer itself, or microseconds since the epoch
for date and timestamp keys; the largest bigint for the open last
partition).  Upper bounds stay fixed when old boundaries are merged away,
whereas partition numbers shift, so numbers are only derived for reports.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR", "INTEGER")
OPEN_END = (1 << 63) - 1
_EPOCH = dt.datetime(1970, 1, 1)


def add_units(value, unit: str, n: int):
    """``value`` plus ``n`` units; months clamp to the end of the month."""
    if unit == "INTEGER":
        return value + n
    if unit == "DAY":
        return value + dt.timedelta(days=n)
    if unit == "WEEK":
        return value + dt.timedelta(weeks=n)
    months = {"MONTH": 1, "QUARTER": 3, "YEAR": 12}[unit] * n
    total = value.year * 12 + value.month - 1 + months
    year, month = divmod(total, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


@dataclass(frozen=True)
class RangeSpec:
    key: str
    unit: str
    start: object
    end: object
    interval: int = 1

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"unknown unit {self.unit!r}; expected one of {UNITS}")
        if self.interval < 1:
            raise ValueError("interval must be at least 1")
        integer = isinstance(self.start, int) and isinstance(self.end, int)
        if (self.unit == "INTEGER") != integer:
            raise ValueError("INTEGER needs integer bounds; calendar units need dates or timestamps")
        if not self.start < self.end:
            raise ValueError("start must be below end")

    def boundaries(self) -> list:
        out, b = [], self.start
        while b <= self.end:
            out.append(b)
            b = add_units(b, self.unit, self.interval)
        return out

    def check_key_type(self, data_type: T.DataType) -> None:
        integral = isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        temporal = isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType))
        if self.unit == "INTEGER" and not integral:
            raise ValueError(f"INTEGER partitioning needs an integer key, not {data_type.simpleString()}")
        if self.unit != "INTEGER" and not temporal:
            raise ValueError(f"{self.unit} partitioning needs a date or timestamp key, not {data_type.simpleString()}")

    def to_json(self) -> dict:
        def enc(v):
            return v if isinstance(v, int) else v.isoformat()
        return {"key": self.key, "unit": self.unit, "start": enc(self.start), "end": enc(self.end),
                "interval": self.interval}


def encode_bound(value) -> int:
    """A boundary as the bigint stored in ``range_end``."""
    if isinstance(value, bool):
        raise TypeError("boolean boundary")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        delta = value - _EPOCH
    else:
        delta = dt.datetime(value.year, value.month, value.day) - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def decode_bound(text, unit: str, key_type: T.DataType):
    """A boundary from its stored JSON form."""
    if unit == "INTEGER":
        return int(text)
    if isinstance(key_type, T.DateType):
        return dt.date.fromisoformat(str(text)[:10])
    return dt.datetime.fromisoformat(str(text))


def _literal(value, key_type: T.DataType) -> Column:
    if isinstance(value, int):
        return F.lit(value).cast(key_type)
    return F.lit(value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()).cast(key_type)


def _count_at_most(key: Column, lits: list[Column], lo: int, hi: int) -> Column:
    """Number of boundaries ``<= key`` as a balanced CASE tree over
    ``lits[lo:hi]``; depth log2(n), fully code-generated."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= lits[mid], _count_at_most(key, lits, mid + 1, hi)).otherwise(
        _count_at_most(key, lits, lo, mid)
    )


def boundaries_below(key: Column, bounds: list, key_type: T.DataType, spec: RangeSpec | None = None) -> Column:
    """Number of boundaries ``<= key`` (NULL key: 0)."""
    n = len(bounds)
    if spec is not None and spec.unit == "INTEGER" and bounds == spec.boundaries():
        # A regular integer grid has a closed form.
        steps = F.floor((key.cast("bigint") - F.lit(spec.start)) / F.lit(spec.interval)) + 1
        count = F.least(F.greatest(steps, F.lit(0)), F.lit(n)).cast("int")
    else:
        count = _count_at_most(key, [_literal(b, key_type) for b in bounds], 0, n)
    return F.when(key.isNull(), F.lit(0)).otherwise(count).cast("int")


def assign_ranges(df: DataFrame, key: str, bounds: list, spec: RangeSpec | None = None) -> DataFrame:
    """Add ``partition_number``, ``lower_bound``, ``upper_bound`` (typed as the
    key) and ``range_end`` to every row.  One projection: no join, no shuffle."""
    key_type = df.schema[key].dataType
    if spec is not None:
        spec.check_key_type(key_type)
    idx = boundaries_below(F.col(key), bounds, key_type, spec)
    n = len(bounds)
    lits = F.array(*[_literal(b, key_type) for b in bounds])
    ends = F.array(*[F.lit(encode_bound(b)).cast("bigint") for b in bounds], F.lit(OPEN_END).cast("bigint"))
    return (
        df.withColumn("_idx", idx)
        .withColumn("partition_number", (F.col("_idx") + 1).cast("int"))
        .withColumn("lower_bound", F.when(F.col("_idx") >= 1, F.try_element_at(lits, F.col("_idx"))))
        .withColumn("upper_bound", F.when(F.col("_idx") < n, F.try_element_at(lits, F.col("_idx") + 1)))
        .withColumn("range_end", F.try_element_at(ends, F.col("_idx") + 1))
        .drop("_idx")
    )


def range_partition_assign(df: DataFrame, spec: RangeSpec) -> DataFrame:
    """Every row of ``df`` with its partition number and bounds under ``spec``."""
    return assign_ranges(df, spec.key, spec.boundaries(), spec).drop("range_end")


def partition_number_of(range_end: Column, bounds: list) -> Column:
    """Partition number of a stored ``range_end`` under the current bounds."""
    ends = F.array(*[F.lit(encode_bound(b)).cast("bigint") for b in bounds])
    pos = F.array_position(ends, range_end)
    return F.when(pos > 0, pos).otherwise(F.lit(len(bounds) + 1)).cast("int")
