"""Aggregation operators: weighted averages, group statistics put back on rows,
exact quantile breakpoints and clipping.

All of them aggregate first (with Spark's partial, map-side aggregation, so a
hot group is pre-combined on every executor) and join the small per-group
result back.  The join is a plain equi-join: adaptive execution turns it into
a broadcast join at run time when the measured per-group result is small, and
keeps a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col


def _as_list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def weighted_mean_expr(value: str | Column, weight: str | Column) -> Column:
    """Aggregate: sum(w*x)/sum(w) over rows where both are non-null.

    Null when no complete pair exists or the weights sum to zero.
    """
    x, w = col(value), col(weight)
    both = x.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(both, w * x)), F.sum(F.when(both, w)))


def weighted_average(df: DataFrame, value: str | Column, weight: str | Column,
                     by: str | Sequence[str] | None = None, name: str = "wavg") -> DataFrame:
    """Weighted average of ``value`` per group (or overall), skipping incomplete pairs."""
    keys = _as_list(by)
    agg = weighted_mean_expr(value, weight).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join where a null key matches a null key (a null group is a group)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def group_stat_over(df: DataFrame, by: str | Sequence[str], stats: dict[str, Column]) -> DataFrame:
    """Put per-group aggregates on every row (null group keys form their own group)."""
    keys = _as_list(by)
    per_group = df.groupBy(*keys).agg(*[e.alias(n) for n, e in stats.items()])
    return null_safe_join(df, per_group, keys, "left")


def group_percentiles(df: DataFrame, value: str, by: str | Sequence[str],
                      probs: dict[str, float], where: Column | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group.

    ``percentile`` is exact (it interpolates between order statistics like
    the continuous quantile of SQL engines); rows with a null value are left
    out.  The result has one row per group with one column per name.
    """
    keys = _as_list(by)
    src = df.where(F.col(value).isNotNull())
    if where is not None:
        src = src.where(where)
    exprs = [F.percentile(F.col(value), F.lit(p)).alias(n) for n, p in probs.items()]
    exprs.append(F.count(F.col(value)).alias(f"n_{value}"))
    return src.groupBy(*keys).agg(*exprs)


def clip(value: Column, lo: Column, hi: Column) -> Column:
    """min(max(x, lo), hi), with null x staying null."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, lo), hi))
