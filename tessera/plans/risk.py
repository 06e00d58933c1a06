"""Performance and risk reports computed for every security of the panel at once:
performance ratios against the market, drawdowns, rolling risk, value at risk
and pairwise return covariance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import correlation
from ..sources.tables import read_table
from .equity import (MARKET_CTE, SCREEN_CTE, market_index_frame, monthly_file_table, monthly_stock_file_frame,
                     screen_universe_frame)

# 95% one-sided standard normal quantile.
Z_95 = 1.6448536269514722


def performance_summary_frame(screen: DataFrame, market: DataFrame) -> DataFrame:
    """Growth rate, volatility, Sharpe, Sortino, beta, correlation and information ratio.

    The market series (one row per month) joins on month; risk-free rate 0.
    One aggregation by security computes every ratio.
    """
    j = (screen.select("permno", "month", F.col("ret").alias("r"))
         .join(market.select("month", F.col("vwret").alias("m")), "month", "left"))
    r, m = F.col("r"), F.col("m")
    both = r.isNotNull() & m.isNotNull()
    n = F.count(r)
    s12 = math.sqrt(12.0)
    std = F.stddev_samp(r)
    downside = F.sqrt(F.avg(F.when(r.isNotNull(), F.pow(F.least(r, F.lit(0.0)), 2))))
    out = j.groupBy("permno").agg(
        n.alias("n"),
        (F.pow(F.product(1.0 + r), F.lit(12.0) / n) - 1.0).alias("cagr"),
        (std * s12).alias("vol"),
        (F.try_divide(F.avg(r), std) * s12).alias("sharpe"),
        (F.try_divide(F.avg(r), downside) * s12).alias("sortino"),
        F.try_divide(F.covar_samp(r, m), F.var_samp(F.when(both, m))).alias("beta"),
        correlation(r, m).alias("corr"),
        (F.try_divide(F.avg(r - m), F.stddev_samp(r - m)) * s12).alias("info_ratio"))
    return out.where(F.col("n") >= 12)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-security performance ratios of monthly returns against the value-weighted market."""
    screen = screen_universe_frame(monthly_file_table(spark, data_dir))
    return performance_summary_frame(screen, market_index_frame(screen))


PERFORMANCE_SUMMARY_SQL = f"""WITH {MARKET_CTE},
j AS (SELECT s.permno, s.ret AS r, mkt.vwret AS m FROM scr s LEFT JOIN mkt ON mkt.month = s.month)
SELECT permno, count(r) AS n,
  pow(product(1 + r), 12.0 / count(r)) - 1 AS cagr,
  stddev_samp(r) * sqrt(12) AS vol,
  avg(r) / NULLIF(stddev_samp(r), 0) * sqrt(12) AS sharpe,
  avg(r) / NULLIF(sqrt(avg(CASE WHEN r IS NOT NULL THEN pow(least(r, 0), 2) END)), 0) * sqrt(12) AS sortino,
  covar_samp(r, m) / NULLIF(var_samp(CASE WHEN r IS NOT NULL THEN m END), 0) AS beta,
  corr(r, m) AS corr,
  avg(r - m) / NULLIF(stddev_samp(r - m), 0) * sqrt(12) AS info_ratio
FROM j GROUP BY permno HAVING count(r) >= 12
"""


def drawdowns_frame(daily: DataFrame) -> DataFrame:
    """Cumulative wealth (start 1), fall from the running peak, and the date of that peak.

    Two running windows over (permno, date) share one exchange: the running
    product of gross returns, then the running peak and its latest date.
    """
    w = Window.partitionBy("permno").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = daily.select("permno", "date",
                     F.product(1.0 + F.coalesce(F.col("ret"), F.lit(0.0))).over(w).alias("wealth"))
    d = d.withColumn("_runmax", F.max("wealth").over(w))
    d = d.withColumn("_pd", F.last(F.when(F.col("wealth") == F.col("_runmax"), F.col("date")),
                                   ignorenulls=True).over(w))
    peak = F.greatest(F.lit(1.0), F.col("_runmax"))
    return d.select("permno", "date", "wealth", (F.col("wealth") / peak - 1.0).alias("drawdown"),
                    F.when(F.col("_runmax") > 1.0, F.col("_pd")).alias("peak_date"))


def drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth, drawdown and peak date for every security-day."""
    return drawdowns_frame(read_table(spark, data_dir, "stock_daily"))


DRAWDOWNS_SQL = """
WITH w AS (
  SELECT permno, date, product(1 + coalesce(ret, 0)) OVER r AS wealth
  FROM stock_daily WINDOW r AS (PARTITION BY permno ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT *, max(wealth) OVER r AS runmax
  FROM w WINDOW r AS (PARTITION BY permno ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (
  SELECT *, last(CASE WHEN wealth = runmax THEN date END IGNORE NULLS) OVER r AS pd
  FROM m WINDOW r AS (PARTITION BY permno ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT permno, date, wealth, wealth / greatest(1.0, runmax) - 1 AS drawdown,
       CASE WHEN runmax > 1.0 THEN pd END AS peak_date
FROM p
"""


def rolling_risk_frame(daily: DataFrame, n: int = 126, periods: int = 252) -> DataFrame:
    """Annualised rolling volatility and Sharpe ratio over n rows, null until n returns exist."""
    f = Window.partitionBy("permno").orderBy("date").rowsBetween(-(n - 1), 0)
    full = F.count("ret").over(f) == n
    std = F.stddev_samp("ret").over(f)
    k = math.sqrt(periods)
    return daily.select("permno", "date",
                        F.when(full, std * k).alias("roll_vol"),
                        F.when(full, F.try_divide(F.avg("ret").over(f), std) * k).alias("roll_sharpe"))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """126-day rolling annualised volatility and Sharpe ratio."""
    return rolling_risk_frame(read_table(spark, data_dir, "stock_daily"))


ROLLING_RISK_SQL = """
SELECT permno, date,
  CASE WHEN count(ret) OVER f = 126 THEN stddev_samp(ret) OVER f * sqrt(252) END AS roll_vol,
  CASE WHEN count(ret) OVER f = 126 THEN avg(ret) OVER f / NULLIF(stddev_samp(ret) OVER f, 0) * sqrt(252) END AS roll_sharpe
FROM stock_daily WINDOW f AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)
"""


def value_at_risk_frame(daily: DataFrame, level: float = 0.05, min_obs: int = 20) -> DataFrame:
    """Historical and normal one-day VaR and expected shortfall (positive = loss).

    The tail cut-off per security is an exact percentile; the shortfall is a
    second aggregation after joining that cut-off back.
    """
    r = daily.select("permno", "ret").where(F.col("ret").isNotNull())
    q = r.groupBy("permno").agg(F.count("ret").alias("n"), F.percentile("ret", level).alias("q"),
                                F.avg("ret").alias("mu"), F.stddev_samp("ret").alias("sd"))
    q = q.where(F.col("n") >= min_obs)
    tail = (r.join(q.select("permno", "q"), "permno")
            .groupBy("permno").agg(F.avg(F.when(F.col("ret") <= F.col("q"), F.col("ret"))).alias("es")))
    return q.join(tail, "permno").select(
        "permno", "n", (-F.col("q")).alias("var_hist"),
        (-(F.col("mu") - Z_95 * F.col("sd"))).alias("var_normal"), (-F.col("es")).alias("cvar"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% historical and normal value at risk and expected shortfall per security."""
    return value_at_risk_frame(read_table(spark, data_dir, "stock_daily"))


VALUE_AT_RISK_SQL = """
WITH r AS (SELECT permno, ret FROM stock_daily WHERE ret IS NOT NULL),
q AS (SELECT permno, count(ret) AS n, quantile_cont(ret, 0.05) AS q, avg(ret) AS mu, stddev_samp(ret) AS sd
      FROM r GROUP BY permno HAVING count(ret) >= 20)
SELECT q.permno, q.n, -q.q AS var_hist, -(q.mu - 1.6448536269514722 * q.sd) AS var_normal,
       -avg(CASE WHEN r.ret <= q.q THEN r.ret END) AS cvar
FROM q JOIN r ON r.permno = q.permno GROUP BY q.permno, q.n, q.q, q.mu, q.sd
"""


# --------------------------------------------------------------------------- #
# Pairwise covariance through blocked Gram sums
# --------------------------------------------------------------------------- #

_GRAM_SCHEMA = T.StructType([
    T.StructField("permno_a", T.LongType()), T.StructField("permno_b", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("cov", T.DoubleType()),
    T.StructField("corr", T.DoubleType())])


def _block_pair_moments(min_obs: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        # one block pair; rows are months with the two blocks' return vectors
        ids_a, ids_b = np.asarray(pdf["ids_a"].iloc[0]), np.asarray(pdf["ids_b"].iloc[0])
        na, nb = len(ids_a), len(ids_b)
        ma_rows, mb_rows = np.zeros((len(pdf), na)), np.zeros((len(pdf), nb))
        xa_rows, xb_rows = np.zeros((len(pdf), na)), np.zeros((len(pdf), nb))
        for i, (pa, ra, pb, rb) in enumerate(zip(pdf["pos_a"], pdf["ret_a"], pdf["pos_b"], pdf["ret_b"])):
            pa, pb = np.asarray(pa, dtype=np.int64), np.asarray(pb, dtype=np.int64)
            ma_rows[i, pa], xa_rows[i, pa] = 1.0, np.asarray(ra, dtype=float)
            mb_rows[i, pb], xb_rows[i, pb] = 1.0, np.asarray(rb, dtype=float)
        n = ma_rows.T @ mb_rows
        sa = xa_rows.T @ mb_rows
        sb = ma_rows.T @ xb_rows
        sab = xa_rows.T @ xb_rows
        saa = (xa_rows ** 2).T @ mb_rows
        sbb = ma_rows.T @ (xb_rows ** 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = (sab - sa * sb / n) / (n - 1)
            va = (saa - sa * sa / n) / (n - 1)
            vb = (sbb - sb * sb / n) / (n - 1)
            corr = cov / np.sqrt(va * vb)
        ia, ib = np.meshgrid(np.arange(na), np.arange(nb), indexing="ij")
        pa_ids, pb_ids = ids_a[ia], ids_b[ib]
        keep = (pa_ids < pb_ids) & (n >= min_obs)
        corr = np.where((va > 0) & (vb > 0), corr, np.nan)
        return pd.DataFrame({"permno_a": pa_ids[keep], "permno_b": pb_ids[keep],
                             "n": n[keep].astype(np.int64), "cov": cov[keep], "corr": corr[keep]})
    return fn


def return_covariance_frame(returns: DataFrame, min_obs: int = 24, block: int = 256) -> DataFrame:
    """Pairwise covariance and correlation of returns over common months.

    Securities are numbered and cut into blocks of ``block``; each month's
    returns become one short vector per block.  Block pairs (a <= b) are
    joined on month and every block pair's Gram sums are accumulated in one
    pandas task, so no row per security pair and month is ever produced: the
    work is a distributed blocked matrix product whose only per-pair rows are
    the output itself.  The numbering is a window over the distinct
    securities, which is bounded by the size of the security master.
    """
    r = returns.select("permno", "month", "ret").where(F.col("ret").isNotNull())
    ids = r.select("permno").distinct().withColumn("_i", F.row_number().over(Window.orderBy("permno")) - 1)
    ids = ids.select("permno", (F.col("_i") / block).cast("int").alias("blk"),
                     (F.col("_i") % block).cast("int").alias("pos"))
    members = ids.groupBy("blk").agg(F.array_sort(F.collect_list(F.struct("pos", "permno"))).alias("m"))
    members = members.select("blk", F.transform("m", lambda s: s["permno"]).alias("ids"))
    vec = (r.join(ids, "permno").groupBy("blk", "month")
           .agg(F.collect_list(F.struct("pos", "ret")).alias("v")))
    vec = vec.select("blk", "month", F.transform("v", lambda s: s["pos"]).alias("pos"),
                     F.transform("v", lambda s: s["ret"]).alias("ret")).join(members, "blk")
    a = vec.select(F.col("blk").alias("blk_a"), "month", F.col("pos").alias("pos_a"),
                   F.col("ret").alias("ret_a"), F.col("ids").alias("ids_a"))
    b = vec.select(F.col("blk").alias("blk_b"), "month", F.col("pos").alias("pos_b"),
                   F.col("ret").alias("ret_b"), F.col("ids").alias("ids_b"))
    pairs = a.join(b, "month").where(F.col("blk_a") <= F.col("blk_b"))
    return (pairs.groupBy("blk_a", "blk_b")
            .applyInPandas(_block_pair_moments(min_obs), _GRAM_SCHEMA))


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise covariance and correlation of monthly returns across all securities."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return return_covariance_frame(screen_universe_frame(monthly_stock_file_frame(daily, events)))


RETURN_COVARIANCE_SQL = f"""WITH {SCREEN_CTE}
SELECT a.permno AS permno_a, b.permno AS permno_b, count(*) AS n,
       covar_samp(a.ret, b.ret) AS cov,
       CASE WHEN stddev_samp(a.ret) > 0 AND stddev_samp(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM scr a JOIN scr b ON a.month = b.month AND a.permno < b.permno
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY a.permno, b.permno HAVING count(*) >= 24
"""
