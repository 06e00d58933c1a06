"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  None depends on the session time zone: timestamps are turned into
UTC dates and buckets through epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_key(c: str | Column = "sector") -> Column:
    """Sector name with case and edge spaces ignored; null stays null."""
    return F.upper(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    """Missing numbers are null in this library; NaN from raw files becomes null."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def log_return(ret: str | Column = "ret") -> Column:
    """ln(1 + r); null for a null return or a total loss (r = -1)."""
    return F.log(F.lit(1.0) + col(ret))


def return_signal(ret: str | Column = "ret") -> Column:
    """First match wins: >1% strong_up, >0 weak_up, >-1% weak_down, else strong_down.

    Zero is weak_down and a null return falls through to strong_down.
    """
    r = col(ret)
    return (F.when(r > 0.01, "strong_up")
            .when(r > 0, "weak_up")
            .when(r > -0.01, "weak_down")
            .otherwise("strong_down"))


def parse_decimal_text(c: str | Column) -> Column:
    """Text volume such as ' 250000' to double; '5MM+' and other non-numbers to null.

    Only leading and trailing white space is removed; a plain decimal number is
    an optional sign, digits with an optional fraction (or a fraction alone).
    """
    t = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    plain = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, t.try_cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_timestamp(ts: str | Column, width_seconds: int) -> Column:
    """Timestamp floored to a fixed width counted from UTC midnight."""
    w = int(width_seconds) * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / w) * w)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    x = col(d)
    return F.year(x) * 12 + F.month(x) - 1


def compound(ret: str | Column) -> Column:
    """Aggregate: product of (1 + r) over non-null r, minus 1; null if none.

    A -100% return gives -1 exactly (a product, not a sum of logs).
    """
    r = col(ret)
    return F.when(F.count(r) > 0, F.product(F.lit(1.0) + r) - 1.0)
