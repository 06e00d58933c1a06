"""Point-in-time joins.

``asof_join`` attaches to every left row the latest right row of the same
keys that is known at the left row's time.  It is a union of both sides and
one running ``last(..., ignorenulls)`` window, so it never compares a left row
with more than its predecessors in sort order (no range-join blow-up).

To keep a very busy key (say one symbol holding a third of all rows) from
becoming one task, the window can be partitioned by a time bucket as well.
The few left rows whose match lies in an earlier bucket are completed from a
small table of each (key, bucket)'s last right row, carried forward over
buckets.  The result is exact.

``interval_join`` attaches rows whose validity range contains a date, with an
equality key so that Spark plans a hash or sort-merge join plus a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, (str, Column)) else list(x)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str],
              left_order: Sequence[Column], right_order: Sequence[Column],
              right_values: dict[str, Column], *,
              bucket_left: Column | None = None, bucket_right: Column | None = None,
              prefix: str = "", fieldwise: bool = False) -> DataFrame:
    """Latest right row at or before each left row, per key.

    ``left_order`` and ``right_order`` are equally long lists of sort
    expressions; the right row matches when its tuple is <= the left row's
    tuple (ties go to the right row, i.e. "at or before").  ``right_values``
    names the columns taken from the matched right row; they are null when
    there is none.  ``bucket_left``/``bucket_right`` optionally split the
    window by a monotone time bucket (the same function of the order's first
    component on both sides).  With ``fieldwise`` each value is the latest
    non-null one of its own column (right rows may carry some fields only).
    """
    if fieldwise:
        assert bucket_left is None, "fieldwise matching does not combine with buckets"
    by = list(by)
    nk = len(left_order)
    assert nk == len(right_order) and nk > 0
    keys = [f"_ak{i}" for i in range(nk)]
    payload_fields = list(right_values)
    lcols = left.columns
    L = left.select(*[F.col(c) for c in lcols],
                    *[e.alias(k) for e, k in zip(left_order, keys)],
                    F.lit(1).alias("_aside"),
                    (bucket_left if bucket_left is not None else F.lit(0)).alias("_abkt"))
    R = right.select(*[F.col(b) for b in by],
                     *[e.alias(k) for e, k in zip(right_order, keys)],
                     F.lit(0).alias("_aside"),
                     (bucket_right if bucket_right is not None else F.lit(0)).alias("_abkt"),
                     F.struct(*[e.alias(n) for n, e in right_values.items()]).alias("_apay"))
    u = L.unionByName(R, allowMissingColumns=True)
    w = (Window.partitionBy(*by, "_abkt").orderBy(*keys, "_aside")
         .rowsBetween(Window.unboundedPreceding, 0))
    if fieldwise:
        u = u.withColumn("_amatch", F.struct(*[
            F.last(F.col(f"_apay.{n}"), ignorenulls=True).over(w).alias(n) for n in payload_fields]))
    else:
        u = u.withColumn("_amatch", F.last("_apay", ignorenulls=True).over(w))
    u = u.where(F.col("_aside") == 1)
    if bucket_left is not None:
        # carry the last right row of earlier buckets into buckets without a match
        last_r = (R.groupBy(*by, "_abkt")
                  .agg(F.max_by("_apay", F.struct(*keys)).alias("_apay")))
        left_b = L.select(*by, "_abkt").distinct()
        bw = Window.partitionBy(*by).orderBy("_abkt").rowsBetween(Window.unboundedPreceding, -1)
        carry = (left_b.unionByName(last_r, allowMissingColumns=True)
                 .groupBy(*by, "_abkt").agg(F.max("_apay").alias("_apay"))
                 .withColumn("_acarry", F.last("_apay", ignorenulls=True).over(bw))
                 .select(*by, "_abkt", "_acarry"))
        u = (u.join(carry, [*by, "_abkt"], "left")
             .withColumn("_amatch", F.coalesce("_amatch", "_acarry")).drop("_acarry"))
    return u.select(*[F.col(c) for c in lcols],
                    *[F.col(f"_amatch.{n}").alias(f"{prefix}{n}") for n in payload_fields])


def interval_join(facts: DataFrame, spans: DataFrame, key: str | Sequence[str], date: Column,
                  start: str, end: str, how: str = "inner") -> DataFrame:
    """Attach span rows whose [start, end] contains the fact's date (null end = open)."""
    keys = _as_list(key)
    cond = None
    for k in keys:
        c = facts[k] == spans[k]
        cond = c if cond is None else cond & c
    cond = cond & (spans[start] <= date) & (spans[end].isNull() | (date <= spans[end]))
    out = facts.join(spans, cond, how)
    for k in keys:
        out = out.drop(spans[k])
    return out
