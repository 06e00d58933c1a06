"""Per-security monthly characteristics and series checks built on the monthly
security file: trailing dividend yield, forward returns, past-only volatility
scaling, winsorised returns, summary statistics, reconciliation, the
year-by-month return table and characteristic-sorted long-short portfolios.

All windows are keyed by ``permno`` and ordered by a month number, so a range
frame such as ``rangeBetween(1, 12)`` means calendar months, and missing
months are handled without any densification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import correlation
from ..functions.columns import compound, month_index, month_start
from ..operators.aggregates import clip, group_percentiles, weighted_mean_expr
from ..sources.tables import read_table
from .equity import (financial_ratios_frame, MONTHLY_CTE, SCREEN_CTE, book_equity_frame, book_to_market_frame,
                     firm_market_equity_frame, monthly_file_table, monthly_stock_file, monthly_stock_file_frame,
                     screen_universe, screen_universe_frame, with_prior_month)

# Distribution codes of ordinary quarterly and extra cash dividends.
CASH_DIVIDEND_CODES = (1232, 1272)


def _by_month(ids: str = "permno"):
    return Window.partitionBy(ids).orderBy(month_index("month"))


# --------------------------------------------------------------------------- #
# Dividend yield and forward returns
# --------------------------------------------------------------------------- #

def trailing_dividends(events: DataFrame, months: int = 12) -> DataFrame:
    """Cash dividends summed over the trailing ``months`` months ending at each month.

    Each month's dividend total is spread to the ``months`` months whose
    trailing window contains it (a fixed fan-out of ``months`` rows), then
    summed; the result joins the monthly file on (permno, month) with no
    range join.
    """
    dv = (events.distinct()
          .where((F.col("event") == "DIST") & F.col("distcd").isin(list(CASH_DIVIDEND_CODES)))
          .groupBy("permno", month_start("exdt").alias("m0")).agg(F.sum("divamt").alias("d")))
    spread = dv.select("permno", "d", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"),
                       "m0").select("permno", F.add_months("m0", F.col("k")).alias("month"), "d")
    return spread.groupBy("permno", "month").agg(F.sum("d").alias("div12"))


def trailing_dividend_yield_frame(monthly: DataFrame, events: DataFrame) -> DataFrame:
    m = monthly.select("permno", "month", "prc").join(trailing_dividends(events), ["permno", "month"], "left")
    div12 = F.coalesce(F.col("div12"), F.lit(0.0))
    return m.select("permno", "month", div12.alias("div12"), F.try_divide(div12, F.col("prc")).alias("dy"))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month cash dividends over month-end price."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return trailing_dividend_yield_frame(monthly_stock_file_frame(daily, events), events)


DY_CTE = MONTHLY_CTE + """,
dv AS (SELECT DISTINCT * FROM stock_events WHERE event = 'DIST' AND distcd IN (1232, 1272)),
dy AS (
  SELECT m.permno, m.month, coalesce(sum(dv.divamt), 0) AS div12,
         coalesce(sum(dv.divamt), 0) / NULLIF(any_value(m.prc), 0) AS dy
  FROM msf m LEFT JOIN dv ON dv.permno = m.permno
   AND date_trunc('month', dv.exdt) BETWEEN m.month - INTERVAL 11 MONTH AND m.month
  GROUP BY m.permno, m.month)"""

TRAILING_DIVIDEND_YIELD_SQL = f"WITH {DY_CTE}\nSELECT * FROM dy"


def forward_compounded(ret: str, h: int) -> F.Column:
    """Compounded return over the next h calendar months; null unless all h exist."""
    frame = _by_month().rangeBetween(1, h)
    return F.when(F.count(ret).over(frame) == h, F.product(1.0 + F.col(ret)).over(frame) - 1.0)


def forward_returns_frame(monthly: DataFrame, horizons=(1, 3, 12)) -> DataFrame:
    return monthly.select("permno", "month",
                          *[forward_compounded("ret", h).alias(f"fwd_{h}") for h in horizons])


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded returns over the next one, three and twelve months."""
    return forward_returns_frame(monthly_stock_file(spark, data_dir))


FWD_CTE = MONTHLY_CTE + """,
fw AS (
  SELECT permno, month,
    CASE WHEN count(ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) = 1
         THEN product(1 + ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) - 1 END AS fwd_1,
    CASE WHEN count(ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) = 3
         THEN product(1 + ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING) - 1 END AS fwd_3,
    CASE WHEN count(ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING) = 12
         THEN product(1 + ret) OVER (PARTITION BY permno ORDER BY mi RANGE BETWEEN 1 FOLLOWING AND 12 FOLLOWING) - 1 END AS fwd_12
  FROM (SELECT *, year(month) * 12 + month(month) - 1 AS mi FROM msf))"""

FORWARD_RETURNS_SQL = f"WITH {FWD_CTE}\nSELECT * FROM fw"


# --------------------------------------------------------------------------- #
# Volatility scaling, winsorising, summary statistics
# --------------------------------------------------------------------------- #

def vol_standardize_frame(monthly: DataFrame, min_periods: int = 12) -> DataFrame:
    """Return over the deviation of strictly earlier returns (past-only, so no look-ahead)."""
    past = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    pv = F.when(F.count("ret").over(past) >= min_periods, F.stddev_samp("ret").over(past))
    return (monthly.select("permno", "month", "ret", pv.alias("past_vol"))
            .select("permno", "month", "past_vol", F.try_divide(F.col("ret"), F.col("past_vol")).alias("z")))


def vol_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return divided by past-only volatility."""
    return vol_standardize_frame(monthly_stock_file(spark, data_dir))


VOL_STANDARDIZE_SQL = f"""WITH {MONTHLY_CTE},
pv AS (
  SELECT permno, month, ret,
    CASE WHEN count(ret) OVER w >= 12 THEN stddev_samp(ret) OVER w END AS past_vol
  FROM msf WINDOW w AS (PARTITION BY permno ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT permno, month, past_vol, ret / NULLIF(past_vol, 0) AS z FROM pv
"""


def winsorize_frame(screen: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip each monthly return to that month's cross-sectional percentiles."""
    q = group_percentiles(screen, "ret", "month", {"lo": lo, "hi": hi}).drop("n_ret")
    j = screen.select("permno", "month", "ret").join(q, "month", "left")
    return j.select("permno", "month", clip(F.col("ret"), F.col("lo"), F.col("hi")).alias("ret_w"))


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns clipped to each month's 1st and 99th percentiles."""
    return winsorize_frame(screen_universe(spark, data_dir))


WINSORIZE_SQL = f"""WITH {SCREEN_CTE},
q AS (SELECT month, quantile_cont(ret, 0.01) AS lo, quantile_cont(ret, 0.99) AS hi
      FROM scr WHERE ret IS NOT NULL GROUP BY month)
SELECT s.permno, s.month, CASE WHEN s.ret IS NOT NULL THEN least(greatest(s.ret, q.lo), q.hi) END AS ret_w
FROM scr s LEFT JOIN q ON q.month = s.month
"""


def summary_stats_frame(monthly: DataFrame) -> DataFrame:
    """Count, moments, percentiles and first-order autocorrelation of each security's returns."""
    m = with_prior_month(monthly.select("permno", "month", "ret"), {"ret": "ret_prev"})
    m = m.withColumn("_mean", F.avg("ret").over(Window.partitionBy("permno")))
    d = F.col("ret") - F.col("_mean")
    m2, m3 = F.avg(d * d), F.avg(d * d * d)
    pairs = F.count(F.when(F.col("ret_prev").isNotNull(), F.col("ret")))
    return (m.where(F.col("ret").isNotNull()).groupBy("permno")
            .agg(F.count("ret").alias("n"), F.avg("ret").alias("mean"),
                 F.stddev_samp("ret").alias("std"),
                 F.when(m2 > 0, m3 / F.pow(m2, 1.5)).alias("skew"),
                 F.percentile("ret", 0.05).alias("p05"), F.percentile("ret", 0.5).alias("p50"),
                 F.percentile("ret", 0.95).alias("p95"),
                 F.when(pairs >= 3, correlation(F.col("ret"), F.col("ret_prev"))).alias("ac1")))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-security summary statistics of monthly returns."""
    return summary_stats_frame(monthly_stock_file(spark, data_dir))


SUMMARY_STATS_SQL = f"""WITH {MONTHLY_CTE},
p AS (
  SELECT permno, month, ret,
    CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN lag(ret) OVER w END AS ret_prev
  FROM msf WINDOW w AS (PARTITION BY permno ORDER BY month)),
d AS (SELECT *, ret - avg(ret) OVER (PARTITION BY permno) AS dev FROM p WHERE ret IS NOT NULL)
SELECT permno, count(ret) AS n, avg(ret) AS mean, stddev_samp(ret) AS std,
  CASE WHEN avg(dev * dev) > 0 THEN avg(dev * dev * dev) / pow(avg(dev * dev), 1.5) END AS skew,
  quantile_cont(ret, 0.05) AS p05, quantile_cont(ret, 0.5) AS p50, quantile_cont(ret, 0.95) AS p95,
  CASE WHEN count(ret_prev) >= 3 THEN corr(ret, ret_prev) END AS ac1
FROM d GROUP BY permno
"""


def reconcile_frame(built: DataFrame, ref: DataFrame, keys=("permno",), on=("permno", "month"),
                    tol: float = 1e-4) -> DataFrame:
    """Coverage, correlation, largest error and out-of-tolerance count of two series.

    ``built`` and ``ref`` carry columns ``built`` and ``ref``; pairs are the
    keys present in either (a full outer join).
    """
    j = built.join(ref, list(on), "full_outer")
    both = F.col("built").isNotNull() & F.col("ref").isNotNull()
    diff = F.abs(F.col("built") - F.col("ref"))
    n_both = F.count(F.when(both, F.lit(1)))
    return (j.groupBy(*keys)
            .agg(F.count("built").alias("n_built"), F.count("ref").alias("n_ref"), n_both.alias("n_both"),
                 F.when(n_both >= 3, correlation(F.col("built"), F.col("ref"))).alias("corr"),
                 F.max(diff).alias("max_abs_diff"),
                 F.count(F.when(diff > tol, F.lit(1))).alias("n_out")))


def reconcile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare built price returns (retx) with returns recomputed from month-end prices."""
    m = monthly_stock_file(spark, data_dir)
    m = with_prior_month(m, {"prc": "prc_prev"})
    built = m.select("permno", "month", F.col("retx").alias("built"))
    ref = m.select("permno", "month",
                   (F.try_divide(F.abs("prc"), F.abs("prc_prev")) - 1.0).alias("ref"))
    return reconcile_frame(built, ref)


RECONCILE_SERIES_SQL = f"""WITH {MONTHLY_CTE},
p AS (
  SELECT permno, month, retx AS built,
    abs(prc) / NULLIF(abs(CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN lag(prc) OVER w END), 0) - 1 AS ref
  FROM msf WINDOW w AS (PARTITION BY permno ORDER BY month))
SELECT permno, count(built) AS n_built, count(ref) AS n_ref,
  count(CASE WHEN built IS NOT NULL AND ref IS NOT NULL THEN 1 END) AS n_both,
  CASE WHEN count(CASE WHEN built IS NOT NULL AND ref IS NOT NULL THEN 1 END) >= 3 THEN corr(built, ref) END AS corr,
  max(abs(built - ref)) AS max_abs_diff,
  count(CASE WHEN abs(built - ref) > 1e-4 THEN 1 END) AS n_out
FROM p GROUP BY permno
"""


def period_returns_frame(monthly: DataFrame) -> DataFrame:
    """Year-by-month table of returns with the compounded year total."""
    cols = [F.max(F.when(F.month("month") == k, F.col("ret"))).alias(f"m{k:02d}") for k in range(1, 13)]
    return (monthly.groupBy("permno", F.year("month").alias("year"))
            .agg(*cols, compound("ret").alias("year_ret")))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-month table of compounded monthly returns per security."""
    return period_returns_frame(monthly_stock_file(spark, data_dir))


PERIOD_RETURNS_SQL = f"""WITH {MONTHLY_CTE}
SELECT permno, year(month) AS year,
""" + ",\n".join(f"  max(CASE WHEN month(month) = {k} THEN ret END) AS m{k:02d}" for k in range(1, 13)) + """,
  CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS year_ret
FROM msf GROUP BY permno, year(month)
"""


# --------------------------------------------------------------------------- #
# Characteristic-sorted long-short portfolios
# --------------------------------------------------------------------------- #

def known_characteristics(screen: DataFrame, bm: DataFrame) -> DataFrame:
    """(permno, month, w, size, mom, bm) as known when ``month`` begins.

    Market value (also the weight ``w``), the return over the eleven months
    before the last one, and the book-to-market of the latest June, all
    measured at the end of the month before.
    """
    w = _by_month()
    s = screen.select("permno", "month", "ret", "me").withColumn(
        "mom", F.when(F.count("ret").over(w.rangeBetween(-11, -1)) == 11,
                      F.product(1.0 + F.col("ret")).over(w.rangeBetween(-11, -1)) - 1.0))
    # latest book-to-market whose June is at or before the month
    cutoff = F.when(F.month("month") >= 6, F.year("month")).otherwise(F.year("month") - 1)
    bm_asof = (s.select("permno", "month", cutoff.alias("_cut"))
               .join(bm.select("permno", F.col("year").alias("_y"), "bm"), "permno")
               .where(F.col("_y") <= F.col("_cut"))
               .groupBy("permno", "month").agg(F.max_by("bm", "_y").alias("bm")))
    s = s.join(bm_asof, ["permno", "month"], "left")
    return s.select("permno", F.add_months("month", 1).alias("month"), F.col("me").alias("w"), F.col("me").alias("size"), "mom", "bm")


def long_short_frame(screen: DataFrame, bm: DataFrame) -> DataFrame:
    """Tercile legs and high-minus-low spreads for size, momentum and book-to-market.

    Characteristics are measured at month-end t-1 and applied to month-t
    returns, value-weighted by t-1 market value.  Breakpoints are exact
    interpolated tercile cuts per (characteristic, month).
    """
    chars = (known_characteristics(screen, bm)
             .unpivot(["permno", "month", "w"], ["size", "mom", "bm"], "characteristic", "value")
             .where(F.col("value").isNotNull() & F.col("w").isNotNull()))
    return tercile_legs(chars, screen).drop("n_stocks")


def tercile_legs(values: DataFrame, screen: DataFrame) -> DataFrame:
    """Value-weighted terciles and their high-minus-low spreads.

    ``values`` has (characteristic, permno, month, value, w): what was known
    before ``month`` began, and the market value then.
    """
    bp = values.groupBy("characteristic", "month").agg(
        F.percentile("value", 1.0 / 3).alias("p1"), F.percentile("value", 2.0 / 3).alias("p2"))
    leg = (F.when(F.col("value") <= F.col("p1"), "low")
           .when(F.col("value") <= F.col("p2"), "mid").otherwise("high"))
    members = (values.join(bp, ["characteristic", "month"]).withColumn("leg", leg)
               .join(screen.select("permno", "month", "ret").where(F.col("ret").isNotNull()), ["permno", "month"]))
    legs = members.groupBy("characteristic", "month", "leg").agg(
        weighted_mean_expr("ret", "w").alias("ret"), F.count(F.lit(1)).alias("n_stocks"))
    of = lambda name, column: F.max(F.when(F.col("leg") == name, F.col(column)))
    spread = legs.groupBy("characteristic", "month").agg(
        (of("high", "ret") - of("low", "ret")).alias("ret"), (of("high", "n_stocks") + of("low", "n_stocks")).alias("n_stocks"))
    return legs.unionByName(spread.select("characteristic", "month", F.lit("spread").alias("leg"), "ret", "n_stocks"))


def long_short_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tercile legs and spreads for size, momentum and book-to-market."""
    fund, links = read_table(spark, data_dir, "fundamentals"), read_table(spark, data_dir, "ccm_links")
    screen = screen_universe_frame(monthly_file_table(spark, data_dir))
    fme = firm_market_equity_frame(screen)
    bm = book_to_market_frame(fme, book_equity_frame(fund), links)
    return long_short_frame(screen, bm)


def default_characteristics(screen_months: DataFrame, events: DataFrame, fund: DataFrame, bm: DataFrame) -> DataFrame:
    """(characteristic, permno, month, value) of dividend yield and four statement ratios.

    Ratios of the fiscal year before a June hold from that June to the next May.
    """
    dy = trailing_dividend_yield_frame(screen_months, events).select(F.lit("dy").alias("characteristic"), "permno", "month", F.col("dy").alias("value"))
    names = ["roa", "roe", "leverage", "payout"]
    ratios = financial_ratios_frame(fund).withColumn("year", F.col("fyear") + 1)
    held = (bm.select("permno", "gvkey", "year").join(ratios, ["gvkey", "year"])
            .unpivot(["permno", "year"], names, "characteristic", "value").where(F.col("value").isNotNull())
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(11)))))
    june = F.make_date(F.col("year"), F.lit(6), F.lit(1))
    return dy.unionByName(held.select("characteristic", "permno", F.add_months(june, F.col("k")).alias("month"), "value"))


def characteristic_portfolios_frame(values: DataFrame, screen: DataFrame) -> DataFrame:
    """Tercile legs and spreads for any characteristics given as rows (characteristic, permno, month, value)."""
    known = (values.where(F.col("value").isNotNull())
             .join(screen.where(F.col("me").isNotNull()).select("permno", "month", F.col("me").alias("w")), ["permno", "month"])
             .withColumn("month", F.add_months("month", 1)))
    return tercile_legs(known, screen).where(F.col("ret").isNotNull())


def characteristic_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios by dividend yield, return on assets and equity, leverage and payout."""
    fund, links, events = (read_table(spark, data_dir, t) for t in ("fundamentals", "ccm_links", "stock_events"))
    monthly = monthly_file_table(spark, data_dir)
    screen = screen_universe_frame(monthly)
    bm = book_to_market_frame(firm_market_equity_frame(screen), book_equity_frame(fund), links)
    return characteristic_portfolios_frame(default_characteristics(monthly, events, fund, bm), screen)
