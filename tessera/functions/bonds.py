"""Bond math as Spark column expressions.

Coupon schedules are generated with ``sequence``/``add_months`` and yields are
solved with a fixed-step bisection written as an ``aggregate`` over a short
array, so everything stays inside the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coupon frequencies accepted as given; anything else is treated as semiannual.
VALID_FREQUENCIES = (1, 2, 4, 12)


def coupon_frequency(freq: Column) -> Column:
    return F.when(freq.isin(*VALID_FREQUENCIES), freq).otherwise(F.lit(2))


def coupon_dates_after(maturity: Column, freq: Column, after: Column) -> Column:
    """Array of coupon dates strictly after ``after`` and up to maturity, latest first.

    Dates step back from maturity by 12/f calendar months; a day that does not
    exist in the target month becomes that month's last day.
    """
    step = F.lit(12) / freq
    n_max = (F.floor(F.months_between(maturity, after) / step) + 2).cast("int")
    ks = F.sequence(F.lit(0), F.greatest(n_max, F.lit(0)))
    dates = F.transform(ks, lambda k: F.add_months(maturity, -(k * (F.lit(12) / freq)).cast("int")))
    return F.filter(dates, lambda d: d > after)


def annuity_price(y: Column, c: Column, f: Column, n: Column, first: Column | None = None, face: float = 100.0) -> Column:
    """Price per 100 of n coupons c/f (c in percent of face) plus face, at yield y compounded f times.

    ``first`` is the part of a period left until the next coupon; without it a whole period is left.
    """
    r = y / f
    v_n = F.pow(1.0 / (1.0 + r), n)
    coupons = F.when(F.abs(r) < 1e-12, n * c / f).otherwise((c / f) * (1.0 - v_n) / r)
    whole = coupons + F.lit(face) * v_n
    return whole if first is None else whole * F.pow(1.0 + r, 1.0 - first)


def bisect_yield(price: Column, c: Column, f: Column, n: Column, first: Column | None = None,
                 lo: float = -0.5, hi: float = 2.0, iterations: int = 40) -> Column:
    """Yield in [lo, hi] that reprices ``price``; null when no root lies in the range.

    The price is decreasing in the yield, so a root exists when
    P(lo) >= price >= P(hi).  Forty halvings of the 2.5-wide range leave an
    error far below 1e-6.
    """
    init = F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        above = annuity_price(mid, c, f, n, first) > price
        return F.struct(F.when(above, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(above, acc["hi"]).otherwise(mid).alias("hi"))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step)
    root = (res["lo"] + res["hi"]) / 2.0
    ok = (annuity_price(F.lit(lo), c, f, n, first) >= price) & (annuity_price(F.lit(hi), c, f, n, first) <= price)
    return F.when(price.isNotNull() & c.isNotNull() & (n > 0) & ok, root)


def year_fraction(start: Column, end: Column, day_count: Column, period_days: Column, freq: Column) -> Column:
    """Accrual year fraction from ``start`` to ``end`` under a day-count convention.

    30/360 (US), ACT/360 and ACT/365 use their fixed denominators; ACT/ACT
    uses the actual days of the coupon period (ICMA), i.e. days / (f * period
    days).  Unknown conventions fall back to 30/360.
    """
    d1 = F.least(F.dayofmonth(start), F.lit(30))
    d2 = F.when((F.dayofmonth(end) == 31) & (d1 == 30), F.lit(30)).otherwise(F.dayofmonth(end))
    thirty = (360 * (F.year(end) - F.year(start)) + 30 * (F.month(end) - F.month(start)) + (d2 - d1)) / 360.0
    act = F.datediff(end, start).cast("double")
    return (F.when(day_count == "ACT/360", act / 360.0)
            .when(day_count == "ACT/365", act / 365.0)
            .when(day_count == "ACT/ACT", F.try_divide(act, period_days * freq))
            .otherwise(thirty))


def coupon_count_after(maturity: Column, freq: Column, after: Column) -> Column:
    """Number of coupon dates strictly after ``after`` and up to maturity, without building arrays.

    The dates step back from maturity by 12/f months, so the count is one
    more than the largest k with add_months(maturity, -k*12/f) > after; that
    k lies within two of months_between / step, and the candidates are
    checked exactly.
    """
    step = (F.lit(12) / freq).cast("int")
    k0 = F.floor(F.months_between(maturity, after) / step).cast("int")

    def later(k):
        return F.add_months(maturity, -(k * step)) > after

    kstar = (F.when(later(k0 + 1), k0 + 1).when(later(k0), k0).when(later(k0 - 1), k0 - 1)
             .when(later(k0 - 2), k0 - 2).otherwise(F.lit(0)))
    return F.when(maturity > after, kstar + 1).otherwise(F.lit(0))


def with_yield(df: DataFrame, price: str, coupon: str, freq: str, periods: str, out: str = "ytm", first: str | None = None,
               lo: float = -0.5, hi: float = 2.0, iterations: int = 8, tol: float = 1e-6) -> DataFrame:
    """Add the yield that reprices ``price``: Newton steps, verified, with bisection as fallback.

    Newton starts from the usual approximate yield and is kept inside
    [lo, hi]; the iteration is one ``aggregate`` over a short array, so the
    expression stays small.  A row whose result does not bracket the root
    within ``tol`` (P(y - tol) >= price >= P(y + tol)) is solved by bisection
    instead.  Rows without a root in [lo, hi] get null.  ``first`` names the
    part of a period left until the next coupon, for a price with accrued interest.
    """
    p, c, f, n = F.col(price), F.col(coupon), F.col(freq), F.col(periods)
    left = None if first is None else F.col(first)
    worth = lambda rate: annuity_price(rate, c, f, n, left)
    years = n / f
    guess = F.try_divide(c + F.try_divide(F.lit(100.0) - p, years), (F.lit(100.0) + p) / 2.0)
    h = 1e-7

    def clamp(e):
        return F.least(F.greatest(e, F.lit(lo)), F.lit(hi))

    def step(y, _):
        fy = worth(y) - p
        dfy = (worth(y + h) - worth(y - h)) / (2 * h)
        return clamp(F.coalesce(y - F.try_divide(fy, dfy), y))

    start = clamp(F.coalesce(guess, F.lit(0.05))).cast("double")
    d = df.withColumn("_y", F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step))
    y = F.col("_y")
    exists = p.isNotNull() & c.isNotNull() & (n > 0) & (worth(F.lit(lo)) >= p) & (worth(F.lit(hi)) <= p)
    close = (worth(y - tol) >= p) & (worth(y + tol) <= p)
    return d.withColumn(out, F.when(exists, F.when(close, y).otherwise(bisect_yield(p, c, f, n, left, lo, hi)))).drop("_y")
