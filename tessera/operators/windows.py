"""Window operators on panels keyed by (ids, date).

Every operator partitions by the entity ids and orders by the date (plus a
tie-breaker), so Spark plans one hash exchange on the ids and a sort within
partitions; several windows over the same ids share that exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def entity_window(ids: str | Sequence[str], order: str | Sequence[str]):
    return Window.partitionBy(*_as_list(ids)).orderBy(*_as_list(order))


def guarded_rolling(stat: Callable[[Column], Column], value: str | Column,
                    ids: str | Sequence[str], order: str | Sequence[str], n: int) -> Column:
    """A rolling statistic over the current row and n - 1 preceding rows.

    Null unless all n rows exist and all n values are non-null (the warm-up
    rule of fixed-size rolling windows).  ``count`` skips nulls, so one
    comparison checks both conditions.
    """
    frame = entity_window(ids, order).rowsBetween(-(n - 1), 0)
    v = col(value)
    return F.when(F.count(v).over(frame) == n, stat(v).over(frame))


def rolling_mean(value, ids, order, n: int) -> Column:
    return guarded_rolling(F.avg, value, ids, order, n)


def rolling_std(value, ids, order, n: int) -> Column:
    return guarded_rolling(F.stddev_samp, value, ids, order, n)


def calendar_dates(df: DataFrame, date_col: str = "date", lags: int = 1) -> DataFrame:
    """Distinct dates of a table with the date ``lags`` steps earlier on that calendar.

    The calendar has one row per distinct date, so its size is bounded by the
    number of days spanned, not by the number of rows; the single-partition
    window over it is cheap and the result is small enough to broadcast.
    """
    cal = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.orderBy(date_col)
    shifted = F.lag(date_col, lags).over(w) if lags > 0 else F.lead(date_col, -lags).over(w)
    return cal.withColumn("_cal_target", shifted)


def with_calendar_lags(df: DataFrame, columns: Sequence[str], ids: str | Sequence[str],
                       lags: int = 1, date_col: str = "date", prefix: str = "L",
                       calendar: DataFrame | None = None) -> DataFrame:
    """Attach each entity's values from ``lags`` steps earlier on the table's calendar.

    The calendar is the sorted distinct dates of ``df`` (or the given one).  A
    value is taken only when the entity has a row on exactly that calendar
    date; a date absent for every entity is skipped rather than treated as a
    gap.  Negative ``lags`` look forward.  Requires unique (ids, date).

    Plan: the calendar target date is attached with a broadcast join (the
    calendar is at most a few thousand rows per decade), then one window over
    the ids compares the neighbouring rows' dates with the target, so the
    panel is shuffled once.
    """
    ids = _as_list(ids)
    k = abs(int(lags))
    cal = calendar if calendar is not None else calendar_dates(df, date_col, lags)
    cal = cal.select(F.col(date_col).alias("_cal_date"), "_cal_target")
    out = df.join(F.broadcast(cal), F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")
    w = entity_window(ids, date_col)
    shift = (lambda c, j: F.lag(c, j).over(w)) if lags > 0 else (lambda c, j: F.lead(c, j).over(w))
    exprs = {}
    for c in columns:
        name = f"{prefix}{lags}_{c}"
        if k == 0:
            exprs[name] = F.col(c)
            continue
        # The row on the target date, if any, is one of the k neighbouring rows.
        exprs[name] = F.coalesce(*[
            F.when(shift(date_col, j) == F.col("_cal_target"), shift(c, j)) for j in range(1, k + 1)
        ]) if k > 1 else F.when(shift(date_col, 1) == F.col("_cal_target"), shift(c, 1))
    return out.withColumns(exprs).drop("_cal_target")


def average_rank(value: str, by: str | Sequence[str], descending: bool = True) -> Column:
    """Rank within groups where tied values share the mean of the ranks they span.

    Nulls get a null rank and do not count.  Both windows use the same
    partitioning, so only one exchange is planned.
    """
    by = _as_list(by)
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    ties = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return F.when(v.isNotNull(), F.rank().over(w) + (ties - 1) / 2.0)


def first_valid_rebase(value: Column, valid_value: Column, ids, order, base: float = 100.0) -> Column:
    """Scale a series to ``base`` at its first valid observation.

    ``valid_value`` is the value where an observation may serve as the base and
    null elsewhere; rows before the first such observation get null.
    """
    w = entity_window(ids, order).rowsBetween(Window.unboundedPreceding, 0)
    first = F.first(valid_value, ignorenulls=True).over(w)
    return F.try_divide(F.lit(base) * value, first)
