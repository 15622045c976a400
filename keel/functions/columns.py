"""Column helpers built only from ``pyspark.sql.functions``.

They stay inside whole-stage code generation: no Python UDF anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: str | Column, b: str | Column | int) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` on integers.

    ``a - a % b`` is an exact multiple of ``b``, so the division is exact.
    """
    a = col(a)
    b = F.lit(b) if isinstance(b, int) else col(b)
    return ((a - a % b) / b).cast("bigint")


def week_start(ts: str | Column) -> Column:
    """00:00 on the Monday on or before ``ts``, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(col(ts)), "week").cast("timestamp_ntz")


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'yyyy-MM-dd HH:mm:ss'`` text."""
    return F.lit(text).cast("timestamp_ntz")


def statement_slice(text: str | Column, start_offset: str | Column, end_offset: str | Column) -> Column:
    """The current statement of a batch, cut by UTF-16 byte offsets.

    The slice starts at code unit ``start/2`` and runs ``(end - start)/2 + 1``
    units (integer division), where an end of -1 means twice the text
    length; it is cut at the end of the text.  Slicing the UTF-16LE bytes
    counts a character outside the basic plane (an emoji) as two units, as
    the offsets do.  A cut through such a character leaves half of it at an
    edge of the slice; that half reads as U+FFFD instead of failing the
    decode.  NULL text gives NULL.
    """
    encoded = F.encode(col(text), "UTF-16LE")
    start, end = col(start_offset), col(end_offset)
    end_bytes = F.when(end == -1, F.octet_length(encoded)).otherwise(end)
    first_byte = idiv(start, 2) * 2 + 1
    length_bytes = (idiv(end_bytes - start, 2) + 1) * 2
    sliced = F.substring(encoded, first_byte, F.greatest(length_bytes, F.lit(0)))
    return F.decode(_replace_cut_surrogates(sliced), "UTF-16LE")


def _replace_cut_surrogates(utf16le: Column) -> Column:
    """Replace a low surrogate opening, or a high surrogate closing, UTF-16LE
    bytes by U+FFFD.  In little-endian order the second byte of a unit holds
    its high bits: DC..DF for a low surrogate, D8..DB for a high one."""
    replacement = F.unhex(F.lit("FDFF"))
    n = F.octet_length(utf16le)
    low_first = (n >= 2) & F.hex(utf16le.substr(F.lit(2), F.lit(1))).between("DC", "DF")
    b = F.when(low_first, F.concat(replacement, utf16le.substr(F.lit(3), n))).otherwise(utf16le)
    high_last = (n >= 2) & F.hex(b.substr(n, F.lit(1))).between("D8", "DB")
    return F.when(high_last, F.concat(b.substr(F.lit(1), n - 2), replacement)).otherwise(b)


def quote_name(name: str | Column) -> Column:
    """Wrap a name in brackets, doubling each ``]``; NULL stays NULL."""
    return F.concat(F.lit("["), F.replace(col(name), F.lit("]"), F.lit("]]")), F.lit("]"))


def quote_text(text: str | Column) -> Column:
    """A T-SQL Unicode literal, each ``'`` doubled; NULL gives the word NULL."""
    return F.coalesce(F.concat(F.lit("N'"), F.replace(col(text), F.lit("'"), F.lit("''")), F.lit("'")), F.lit("NULL"))


# Exact decimal conversions.  Each intermediate scale is large enough that
# rounding it half up to two places gives the same digits as rounding the
# exact quotient (pages / 128 needs 4 places, bytes / 2^20 needs 8 and
# bytes / 2^30 needs 11).

def pages_to_mb(pages: str | Column) -> Column:
    """8 KB pages as megabytes, ``decimal(18,2)`` rounded half up."""
    return (col(pages).cast("decimal(24,0)") / F.lit(128).cast("decimal(3,0)")).cast("decimal(18,2)")


def bytes_to_mb(b: str | Column) -> Column:
    """Bytes as megabytes, ``decimal(18,2)`` rounded half up."""
    return (col(b).cast("decimal(24,0)") / F.lit(1048576).cast("decimal(7,0)")).cast("decimal(18,2)")


def bytes_to_gb(b: str | Column) -> Column:
    """Bytes as gigabytes, ``decimal(18,2)`` rounded half up."""
    return (col(b).cast("decimal(24,0)") / F.lit(1073741824).cast("decimal(10,0)")).cast("decimal(18,2)")


def percent(part: str | Column, whole: str | Column, scale: str = "decimal(14,2)") -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0 or NULL."""
    p = col(part).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.try_divide(p, col(whole).cast("decimal(20,0)")).cast(scale)


def millis_to_seconds(ms: str | Column) -> Column:
    """Milliseconds as ``decimal(14,2)`` seconds, rounded half up."""
    return (col(ms).cast("decimal(20,0)") / F.lit(1000).cast("decimal(4,0)")).cast("decimal(14,2)")


def packed_date_time(run_date: str | Column, run_time: str | Column) -> Column:
    """A ``yyyymmdd`` and an ``hhmmss`` integer as a timestamp; NULL if either
    is missing or does not name a valid instant."""
    d, t = col(run_date), col(run_time)
    return F.try_make_timestamp_ntz(
        idiv(d, 10000).cast("int"), (idiv(d, 100) % 100).cast("int"), (d % 100).cast("int"),
        idiv(t, 10000).cast("int"), (idiv(t, 100) % 100).cast("int"), (t % 100).cast("int"),
    )


def packed_duration_seconds(duration: str | Column) -> Column:
    """Seconds of a packed ``hhmmss`` duration; hours may exceed 99."""
    d = col(duration).cast("bigint")
    return idiv(d, 10000) * 3600 + idiv(d, 100) % 100 * 60 + d % 100


def packed_duration_text(duration: str | Column) -> Column:
    """A packed ``hhmmss`` duration as ``HH:MM:SS``, printing every hour digit."""
    d = col(duration).cast("bigint")
    return F.when(d.isNotNull(), F.format_string("%02d:%02d:%02d", idiv(d, 10000), idiv(d, 100) % 100, d % 100))


def bool_text(flag: str | Column) -> Column:
    """``'true'`` / ``'false'``; NULL stays NULL."""
    return F.when(col(flag), F.lit("true")).when(~col(flag), F.lit("false"))
