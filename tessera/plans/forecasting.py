"""Return-predictability and factor-model jobs on the monthly panel: factor
regressions, predictive regressions with Newey-West errors, recursive
out-of-sample forecasts, bias-adjusted slopes and principal components of the
size/value portfolios.

Every model is fitted per security in one distributed job.  Least squares
uses sufficient statistics (sums and cross-products) aggregated by Spark;
recursive (expanding-window) fits use running window sums, so a forecast
only ever sees earlier rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.regression import grouped_ols
from ..sources.store import materialize
from ..sources.tables import read_table
from .characteristics import DY_CTE, forward_returns_frame, trailing_dividend_yield_frame
from .equity import (SIZE_VALUE_PORTFOLIOS, investment_portfolios_frame, size_value_grid_frame, book_equity_frame, book_to_market_frame,
                     firm_market_equity_frame, market_index_frame, monthly_file_table,
                     screen_universe_frame, size_value_portfolios_frame, smb_hml_frame)


def _monthly_inputs(spark: SparkSession, data_dir: str):
    return monthly_file_table(spark, data_dir), read_table(spark, data_dir, "stock_events")


def _factor_inputs(spark: SparkSession, data_dir: str):
    fund, links = read_table(spark, data_dir, "fundamentals"), read_table(spark, data_dir, "ccm_links")
    screen = screen_universe_frame(monthly_file_table(spark, data_dir))
    fme = firm_market_equity_frame(screen)
    bm = book_to_market_frame(fme, book_equity_frame(fund), links)
    return screen, fme, bm


# --------------------------------------------------------------------------- #
# Factor regression
# --------------------------------------------------------------------------- #

def factor_regression_frame(screen: DataFrame, market: DataFrame, factors: DataFrame,
                            min_obs: int = 24) -> DataFrame:
    """Time-series regression of each security's return on market, size and value factors.

    The factor table has one row per month, so the join adds no rows; the
    regression is an aggregation of cross-products per security.
    """
    d = (screen.select("permno", "month", "ret")
         .join(market.select("month", F.col("vwret").alias("mkt")), "month")
         .join(factors.select("month", "smb", "hml"), "month"))
    return grouped_ols(d, ["permno"], "ret", ["mkt", "smb", "hml"], min_obs,
                       ["alpha", "b_mkt", "b_smb", "b_hml"], ["t_alpha", "t_mkt", "t_smb", "t_hml"])


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-security three-factor regression: alpha, betas, t-statistics, R-squared."""
    screen, fme, bm = _factor_inputs(spark, data_dir)
    factors = smb_hml_frame(size_value_portfolios_frame(screen, fme, bm))
    return factor_regression_frame(screen, market_index_frame(screen), factors)


# --------------------------------------------------------------------------- #
# Predictive regressions
# --------------------------------------------------------------------------- #

def _yield_pairs(monthly: DataFrame, events: DataFrame) -> DataFrame:
    """(permno, month, dy at t, ret at t+1, dy at t+1) from adjacent calendar months."""
    dy = trailing_dividend_yield_frame(monthly, events).select("permno", "month", "dy")
    m = monthly.select("permno", "month", "ret").join(dy, ["permno", "month"])
    w = Window.partitionBy("permno").orderBy("month")
    nxt = F.lead("month").over(w) == F.add_months("month", 1)
    return m.select("permno", "month", F.col("dy").alias("x"),
                    F.when(nxt, F.lead("ret").over(w)).alias("y"),
                    F.when(nxt, F.lead("dy").over(w)).alias("x_next"))


def predictive_regression_frame(monthly: DataFrame, events: DataFrame, horizons=(1, 3, 12),
                                min_obs: int = 36) -> DataFrame:
    """Regress future compounded returns on the current dividend yield, Newey-West t-statistics.

    Coefficients come from one aggregation of sums per (permno, horizon).
    The Newey-West long-run covariance needs residual products j pairs
    apart (j <= h); those are ``lag`` columns over the pair order, weighted by
    Bartlett weights, and summed in a second aggregation.
    """
    dy = trailing_dividend_yield_frame(monthly, events).select("permno", "month", F.col("dy").alias("x"))
    fw = forward_returns_frame(monthly, horizons)
    base = dy.join(fw, ["permno", "month"])
    longf = (base.unpivot(["permno", "month", "x"], [f"fwd_{h}" for h in horizons], "_h", "y")
             .withColumn("horizon", F.regexp_extract("_h", r"(\d+)$", 1).cast("int")).drop("_h")
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    g = ["permno", "horizon"]
    coef = (longf.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("b"),
                                  F.regr_intercept("y", "x").alias("a"), F.regr_r2("y", "x").alias("r2"),
                                  F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
            .where(F.col("n") >= min_obs))
    d = longf.join(coef.select(*g, "a", "b"), g).withColumn(
        "u", F.col("y") - F.col("a") - F.col("b") * F.col("x"))
    w = Window.partitionBy(*g).orderBy("month")
    hmax = max(horizons)
    s00 = F.col("u") * F.col("u")
    s01 = s00 * F.col("x")
    s11 = s01 * F.col("x")
    for j in range(1, hmax + 1):
        wj = F.when(F.col("horizon") >= j, 1.0 - j / (F.col("horizon") + 1.0)).otherwise(0.0)
        uu = F.coalesce(F.col("u") * F.lag("u", j).over(w), F.lit(0.0)) * wj
        xl = F.lag("x", j).over(w)
        s00 = s00 + 2.0 * uu
        s01 = s01 + F.coalesce(uu * (F.col("x") + xl), F.lit(0.0))
        s11 = s11 + F.coalesce(2.0 * uu * F.col("x") * xl, F.lit(0.0))
    d = d.select(*g, s00.alias("t00"), s01.alias("t01"), s11.alias("t11"))
    S = d.groupBy(*g).agg(F.sum("t00").alias("S00"), F.sum("t01").alias("S01"), F.sum("t11").alias("S11"))
    j = coef.join(S, g)
    # (X'X)^-1 for X = [1, x]: 1/det * [[sxx, -sx], [-sx, n]]
    det = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    i10, i11 = F.try_divide(-F.col("sx"), det), F.try_divide(F.col("n"), det)
    var_b = (i10 * i10 * F.col("S00") + 2 * i10 * i11 * F.col("S01") + i11 * i11 * F.col("S11"))
    return j.select("permno", "horizon", "n", "a", "b",
                    F.try_divide(F.col("b"), F.sqrt(var_b)).alias("t_nw"), "r2")


def predictive_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-horizon return regressions on dividend yield per security."""
    monthly, events = _monthly_inputs(spark, data_dir)
    return predictive_regression_frame(monthly, events)


def oos_forecast_frame(monthly: DataFrame, events: DataFrame, min_train: int = 60) -> DataFrame:
    """Recursive forecasts of next-month return from dividend yield against the historical mean.

    Pair k is forecast from a fit on pairs 1..k-1 only: running sums over
    ``rowsBetween(unboundedPreceding, -1)`` give the expanding-window slope and
    intercept in closed form.
    """
    p = _yield_pairs(monthly, events).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    w = Window.partitionBy("permno").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n = F.count(F.lit(1)).over(w)
    sx, sy = F.sum("x").over(w), F.sum("y").over(w)
    sxx, sxy = F.sum(F.col("x") * F.col("x")).over(w), F.sum(F.col("x") * F.col("y")).over(w)
    p = p.select("permno", "x", "y", n.alias("n"), sx.alias("sx"), sy.alias("sy"),
                 sxx.alias("sxx"), sxy.alias("sxy"))
    b = F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"),
                     F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    p = p.where(F.col("n") >= min_train).withColumn("b", b)
    # while the predictor has not varied there is no slope, and the mean is the forecast
    fitted = (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n") + F.col("b") * F.col("x")
    p = p.withColumn("m", F.col("sy") / F.col("n")).withColumn("f", F.coalesce(fitted, "m"))
    e_f = F.pow(F.col("y") - F.col("f"), 2)
    e_m = F.pow(F.col("y") - F.col("m"), 2)
    return (p.groupBy("permno")
            .agg(F.count(F.lit(1)).alias("n_oos"),
                 (1.0 - F.try_divide(F.sum(e_f), F.sum(e_m))).alias("oos_r2"),
                 (F.sum(e_m) - F.sum(e_f)).alias("csse_gap")))


def oos_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample R-squared of dividend-yield forecasts per security."""
    monthly, events = _monthly_inputs(spark, data_dir)
    return oos_forecast_frame(monthly, events)


PAIRS_CTE = DY_CTE + """,
pr AS (
  SELECT d.permno, d.month, d.dy AS x,
    CASE WHEN lead(m.month) OVER w = m.month + INTERVAL 1 MONTH THEN lead(m.ret) OVER w END AS y,
    CASE WHEN lead(m.month) OVER w = m.month + INTERVAL 1 MONTH THEN lead(d.dy) OVER w END AS x_next
  FROM msf m JOIN dy d ON d.permno = m.permno AND d.month = m.month
  WINDOW w AS (PARTITION BY m.permno ORDER BY m.month))"""

OOS_FORECAST_SQL = f"""WITH {PAIRS_CTE},
c AS (
  SELECT permno, month, x, y,
    count(*) OVER w AS n, sum(x) OVER w AS sx, sum(y) OVER w AS sy,
    sum(x * x) OVER w AS sxx, sum(x * y) OVER w AS sxy
  FROM pr WHERE x IS NOT NULL AND y IS NOT NULL
  WINDOW w AS (PARTITION BY permno ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (
  SELECT *, (n * sxy - sx * sy) / NULLIF(n * sxx - sx * sx, 0) AS b FROM c WHERE n >= 60),
e AS (SELECT permno, y, coalesce((sy - b * sx) / n + b * x, sy / n) AS fc, sy / n AS m FROM f)
SELECT permno, count(*) AS n_oos, 1 - sum((y - fc) ^ 2) / NULLIF(sum((y - m) ^ 2), 0) AS oos_r2,
       sum((y - m) ^ 2) - sum((y - fc) ^ 2) AS csse_gap
FROM e GROUP BY permno
"""


def bias_adjusted_slope_frame(monthly: DataFrame, events: DataFrame, min_obs: int = 36) -> DataFrame:
    """OLS, Stambaugh-adjusted and near-unit-root slopes of next-month return on dividend yield.

    With intercepts, the residual covariance of the two regressions is
    cov(y, z) - cov(x, y) cov(x, z) / var(x), so one aggregation of
    covariances per security gives every term without a second pass.
    """
    p = _yield_pairs(monthly, events).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("x_next").isNotNull())
    a = p.groupBy("permno").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("vx"), F.var_samp("x_next").alias("vz"),
        F.covar_samp("x", "y").alias("cxy"), F.covar_samp("x", "x_next").alias("cxz"),
        F.covar_samp("y", "x_next").alias("cyz")).where(F.col("n") >= min_obs)
    b = F.try_divide(F.col("cxy"), F.col("vx"))
    rho = F.try_divide(F.col("cxz"), F.col("vx"))
    cuv = F.col("cyz") - F.try_divide(F.col("cxy") * F.col("cxz"), F.col("vx"))
    vv = F.col("vz") - F.try_divide(F.col("cxz") * F.col("cxz"), F.col("vx"))
    a = a.select("permno", "n", b.alias("b_ols"), rho.alias("rho"), F.try_divide(cuv, vv).alias("gamma"))
    return a.select("permno", "n", "b_ols", "rho",
                    (F.col("b_ols") + F.col("gamma") * (1 + 3 * F.col("rho")) / F.col("n")).alias("b_stambaugh"),
                    (F.col("b_ols") - F.col("gamma") * (F.col("rho") - 0.9999)).alias("b_rho1"))


def bias_adjusted_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small-sample and near-unit-root adjusted predictive slopes per security."""
    monthly, events = _monthly_inputs(spark, data_dir)
    return bias_adjusted_slope_frame(monthly, events)


BIAS_ADJUSTED_SLOPE_SQL = f"""WITH {PAIRS_CTE},
r AS (
  SELECT p.permno, count(*) AS n,
    regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
    regr_slope(x_next, x) AS rho, regr_intercept(x_next, x) AS c
  FROM pr p WHERE x IS NOT NULL AND y IS NOT NULL AND x_next IS NOT NULL
  GROUP BY p.permno HAVING count(*) >= 36),
g AS (
  SELECT r.permno, any_value(r.n) AS n, any_value(r.b) AS b, any_value(r.rho) AS rho,
    sum((p.y - r.a - r.b * p.x) * (p.x_next - r.c - r.rho * p.x))
      / NULLIF(sum((p.x_next - r.c - r.rho * p.x) ^ 2), 0) AS gamma
  FROM r JOIN pr p ON p.permno = r.permno
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND p.x_next IS NOT NULL
  GROUP BY r.permno)
SELECT permno, n, b AS b_ols, rho, b + gamma * (1 + 3 * rho) / n AS b_stambaugh,
       b - gamma * (rho - 0.9999) AS b_rho1
FROM g
"""


# --------------------------------------------------------------------------- #
# Principal components of the size/value portfolios
# --------------------------------------------------------------------------- #

def principal_factors_frame(portfolios: DataFrame, k: int = 3) -> DataFrame:
    """Variance shares and factor series of the six portfolio returns.

    The 6x6 covariance matrix (a model-sized result) is aggregated by Spark
    and brought to the driver; its eigenvectors, signed so the largest
    loading is positive, become literal weights of a column expression that
    Spark applies to every month.
    """
    names = list(SIZE_VALUE_PORTFOLIOS)
    wide = portfolios.groupBy("month").agg(
        *[F.max(F.when(F.col("portfolio") == p, F.col("ret"))).alias(p) for p in names])
    cond = F.lit(True)
    for p in names:
        cond = cond & F.col(p).isNotNull()
    wide = wide.where(cond)
    aggs = [F.avg(p).alias(f"mu_{p}") for p in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}_{b}"))
    stats = wide.agg(*aggs).collect()[0]
    if any(stats[f"c_{a}_{a}"] is None for a in names):
        return wide.select("month", F.lit(None).cast("int").alias("component"),
                           F.lit(None).cast("double").alias("factor"),
                           F.lit(None).cast("double").alias("share")).where(F.lit(False))
    cov = np.zeros((6, 6))
    for i, a in enumerate(names):
        for j, b in enumerate(names[i:], start=i):
            cov[i, j] = cov[j, i] = stats[f"c_{a}_{b}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    comps = []
    for c in range(min(k, 6)):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        factor = sum((F.col(p) - float(stats[f"mu_{p}"])) * float(v[i]) for i, p in enumerate(names))
        comps.append(F.struct(F.lit(c + 1).alias("component"), factor.alias("factor"),
                              F.lit(float(vals[c] / total) if total else None).cast("double").alias("share")))
    return wide.select("month", F.explode(F.array(*comps)).alias("_c")).select(
        "month", "_c.component", "_c.factor", "_c.share")


def principal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the six size/value portfolio returns."""
    screen, fme, bm = _factor_inputs(spark, data_dir)
    return principal_factors_frame(size_value_portfolios_frame(screen, fme, bm))


FACTOR_MODELS = {"one": ("mkt",), "three": ("mkt", "smb", "hml")}


def portfolio_factor_regression_frame(portfolios: DataFrame, factors: DataFrame, models=None, min_obs: int = 24) -> DataFrame:
    """Regress portfolio returns (portfolio, month, ret) on each model's factors.

    ``factors`` has one row per month.  All models use the months where every
    factor exists, so that they compare on one sample.
    """
    models = models or FACTOR_MODELS
    names = list(dict.fromkeys(x for xs in models.values() for x in xs))
    rows = portfolios.join(factors.select("month", *names).dropna(), "month").where(F.col("ret").isNotNull())
    out = None
    for model, xs in models.items():
        fit = grouped_ols(rows, ["portfolio"], "ret", xs, min_obs, ["alpha", *[f"b_{x}" for x in xs]], ["t_alpha", *[f"t_{x}" for x in xs]])
        betas = [(F.col(f"b_{x}") if x in xs else F.lit(None).cast("double")).alias(f"b_{x}") for x in names]
        fit = fit.select("portfolio", F.lit(model).alias("model"), "alpha", *betas, "t_alpha", "r2", "n_obs")
        out = fit if out is None else out.unionByName(fit)
    return out


def portfolio_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphas and betas of the 25 size and value and the six investment portfolios under one and three factors."""
    fund, links = read_table(spark, data_dir, "fundamentals"), read_table(spark, data_dir, "ccm_links")
    screen, fme, bm = _factor_inputs(spark, data_dir)
    grid = size_value_grid_frame(screen, fme, bm).select(F.concat("size", "value").alias("portfolio"), "month", "ret")
    growth = investment_portfolios_frame(screen, fme, bm, fund, links).select("portfolio", "month", "ret")
    factors = smb_hml_frame(size_value_portfolios_frame(screen, fme, bm)).join(
        market_index_frame(screen).select("month", F.col("vwret").alias("mkt")), "month")
    return portfolio_factor_regression_frame(materialize(grid.unionByName(growth), "sorted-portfolios"), materialize(factors, "factors"))
