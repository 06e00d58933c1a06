"""Statistical column expressions.

Spark SQL has no error function, so the standard normal distribution function
is computed with the double-precision rational approximation of Hart (1968)
in the form published by West (2005), "Better approximations to cumulative
normal functions"; its absolute error is below 1e-14.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Hart (1968) rational approximation coefficients, numerator then denominator,
# highest power first, for |x| below 7.07106781186547.
HART_NUMERATOR = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
                  112.079291497871, 221.213596169931, 220.206867912376)
HART_DENOMINATOR = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
                    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)


def _horner(x: Column, coefs) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x)."""
    a = F.abs(x)
    e = F.exp(-a * a / 2.0)
    near = e * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    cf = a + 0.65
    cf = a + 4.0 / cf
    cf = a + 3.0 / cf
    cf = a + 2.0 / cf
    cf = a + 1.0 / cf
    far = e / cf / SQRT_2PI
    tail = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: correlation over the rows that have both values; null if either does not vary."""
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_samp(F.when(both, x)) * F.stddev_samp(F.when(both, y))
    return F.try_divide(F.covar_samp(x, y), spread)


def norm_pdf(x: Column) -> Column:
    return F.exp(-x * x / 2.0) / SQRT_2PI


def norm_cdf_sql(x: str) -> str:
    """The same approximation as a SQL expression (for SQL statements of the same results)."""
    a = f"abs({x})"
    num = str(HART_NUMERATOR[0])
    for c in HART_NUMERATOR[1:]:
        num = f"({num}) * {a} + {c}"
    den = str(HART_DENOMINATOR[0])
    for c in HART_DENOMINATOR[1:]:
        den = f"({den}) * {a} + {c}"
    e = f"exp(-{a} * {a} / 2.0)"
    cf = f"{a} + 0.65"
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = f"{a} + {k} / ({cf})"
    tail = (f"(CASE WHEN {a} > 37.0 THEN 0.0 WHEN {a} < 7.07106781186547 THEN {e} * ({num}) / ({den}) "
            f"ELSE {e} / ({cf}) / {SQRT_2PI} END)")
    return f"(CASE WHEN {x} > 0 THEN 1.0 - {tail} ELSE {tail} END)"
