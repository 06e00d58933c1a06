"""Forecasting models run over many series at once: two-step regressions,
classical forecast baselines on a common holdout, rolling random-feature
ridge regressions, and a pooled elastic net with penalised group deviations.

Per-series numerical work (exponential smoothing, rolling ridge) is a
``groupBy(...).applyInPandas`` whose groups are single series, bounded by
the length of one security's monthly history.  Pooled models use
``pyspark.ml`` estimators, which aggregate over the whole panel on the
executors and bring only coefficients to the driver.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import month_index
from ..sources.tables import read_table
from .characteristics import trailing_dividend_yield_frame
from .equity import monthly_file_table, screen_universe_frame


def _monthly(spark: SparkSession, data_dir: str):
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return daily, events, monthly_file_table(spark, data_dir)


# --------------------------------------------------------------------------- #
# Two-step regression
# --------------------------------------------------------------------------- #

def two_step_frame(monthly: DataFrame, events: DataFrame, min_obs: int = 36) -> DataFrame:
    """First stage: dividend yield on its own lag; second stage: next-month return on the fitted yield.

    Both stages are ordinary per-security regressions computed with the
    built-in ``regr_*`` aggregates; the first stage's coefficients are joined
    back to form the fitted values.  Second-stage t-statistics are classical
    (residual variance SSR / (n - 2)).
    """
    dy = trailing_dividend_yield_frame(monthly, events).select("permno", "month", "dy")
    m = monthly.select("permno", "month", "ret").join(dy, ["permno", "month"])
    w = Window.partitionBy("permno").orderBy("month")
    adj_prev = F.lag("month").over(w) == F.add_months("month", -1)
    adj_next = F.lead("month").over(w) == F.add_months("month", 1)
    m = m.select("permno", "month", "dy", F.when(adj_prev, F.lag("dy").over(w)).alias("dy_lag"),
                 F.when(adj_next, F.lead("ret").over(w)).alias("ret_next"))
    m = m.where(F.col("dy").isNotNull() & F.col("dy_lag").isNotNull() & F.col("ret_next").isNotNull())
    first = m.groupBy("permno").agg(F.count(F.lit(1)).alias("n"), F.regr_slope("dy", "dy_lag").alias("first_slope"),
                                    F.regr_intercept("dy", "dy_lag").alias("first_intercept"),
                                    F.regr_r2("dy", "dy_lag").alias("first_r2")).where(F.col("n") >= min_obs)
    s = m.join(first, "permno").withColumn("dy_hat", F.col("first_intercept") + F.col("first_slope") * F.col("dy_lag"))
    second = s.groupBy("permno").agg(
        F.regr_slope("ret_next", "dy_hat").alias("second_slope"),
        F.regr_intercept("ret_next", "dy_hat").alias("second_intercept"),
        F.regr_r2("ret_next", "dy_hat").alias("second_r2"),
        F.regr_sxx("ret_next", "dy_hat").alias("_sxx"), F.regr_syy("ret_next", "dy_hat").alias("_syy"),
        F.regr_count("ret_next", "dy_hat").alias("_n"))
    ssr = F.col("_syy") * (1.0 - F.coalesce(F.col("second_r2"), F.lit(0.0)))
    se = F.sqrt(F.try_divide(ssr / (F.col("_n") - 2), F.col("_sxx")))
    return (first.join(second, "permno")
            .select("permno", "n", "first_slope", "first_r2", "second_intercept", "second_slope",
                    F.try_divide(F.col("second_slope"), se).alias("second_t"), "second_r2"))


def two_step_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-security regression of next-month return on the first-stage fitted dividend yield."""
    _, events, monthly = _monthly(spark, data_dir)
    return two_step_frame(monthly, events)


# --------------------------------------------------------------------------- #
# Forecast baselines on a common holdout
# --------------------------------------------------------------------------- #

FORECAST_METHODS = ("mean", "ar1", "ses", "theta")
_FC_SCHEMA = T.StructType([T.StructField("permno", T.LongType()), T.StructField("method", T.StringType()),
                           T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
                           T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType())])


def _ses(y: np.ndarray, alphas=np.linspace(0.05, 0.95, 19)) -> tuple[float, float]:
    """Simple exponential smoothing: the alpha with the least one-step squared error, and the final level."""
    best = (np.inf, 0.5, y[-1])
    for a in alphas:
        level, sse = y[0], 0.0
        for v in y[1:]:
            sse += (v - level) ** 2
            level = a * v + (1 - a) * level
        if sse < best[0]:
            best = (sse, a, level)
    return best[1], best[2]


def forecast_series(y_train: np.ndarray, h: int) -> dict[str, np.ndarray]:
    """h-step forecasts from the end of the training sample for each baseline."""
    n = len(y_train)
    out = {"mean": np.full(h, y_train.mean())}
    x, z = y_train[:-1], y_train[1:]
    if n >= 3 and np.ptp(x) > 0:
        b = np.cov(x, z, bias=True)[0, 1] / np.var(x)
        a = z.mean() - b * x.mean()
        f, last = [], y_train[-1]
        for _ in range(h):
            last = a + b * last
            f.append(last)
        out["ar1"] = np.array(f)
    else:
        out["ar1"] = np.full(h, y_train[-1])
    _, level = _ses(y_train)
    out["ses"] = np.full(h, level)
    # Theta(0, 2): average of the linear trend line and exponential smoothing of the doubled-curvature line
    t = np.arange(n)
    slope, intercept = (np.polyfit(t, y_train, 1) if n >= 2 else (0.0, y_train[0]))
    trend = intercept + slope * t
    _, level2 = _ses(2 * y_train - trend)
    out["theta"] = 0.5 * (intercept + slope * (n + np.arange(h))) + 0.5 * level2
    return out


#: Values that a series needs before the holdout to be forecast.
MIN_TRAINING_MONTHS = 12


def _backtest(holdout_start: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("mi")
        train = pdf[pdf["mi"] < holdout_start]["y"].to_numpy(float)
        test = pdf[pdf["mi"] >= holdout_start]
        names = [f.name for f in _FC_SCHEMA.fields]
        if test.empty:
            return pd.DataFrame(columns=names)
        if len(train) < MIN_TRAINING_MONTHS:
            return pd.DataFrame([(int(pdf["permno"].iloc[0]), m, len(train), len(test), None, None) for m in FORECAST_METHODS], columns=names)
        steps = (test["mi"].to_numpy() - holdout_start).astype(int)
        fc = forecast_series(train, int(steps.max()) + 1)
        rows = []
        for m in FORECAST_METHODS:
            e = test["y"].to_numpy(float) - fc[m][steps]
            rows.append((int(pdf["permno"].iloc[0]), m, len(train), len(test), float(np.mean(np.abs(e))),
                         float(np.sqrt(np.mean(e ** 2)))))
        return pd.DataFrame(rows, columns=names)
    return fn


def forecast_backtest_frame(series: DataFrame, holdout_months: int = 12) -> DataFrame:
    """Mean, AR(1), exponential smoothing and Theta forecasts scored on the last ``holdout_months``.

    ``series`` has (permno, month, y).  The holdout is common to all series:
    the final ``holdout_months`` calendar months of the panel (one small
    aggregate to find them).  A series with fewer than ``MIN_TRAINING_MONTHS``
    values before it has null scores, and one that ended before it has no row.
    """
    s = series.where(F.col("y").isNotNull()).withColumn("mi", month_index("month"))
    last = s.agg(F.max("mi")).first()[0]
    if last is None:
        return s.sparkSession.createDataFrame([], _FC_SCHEMA)
    start = int(last) - holdout_months + 1
    return s.select("permno", "mi", "y").groupBy("permno").applyInPandas(_backtest(start), _FC_SCHEMA)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast baselines for every security's month-end price, scored on a common 12-month holdout."""
    _, _, monthly = _monthly(spark, data_dir)
    return forecast_backtest_frame(monthly.select("permno", "month", F.col("prc").alias("y")))


# --------------------------------------------------------------------------- #
# Random Fourier feature ridge backtest
# --------------------------------------------------------------------------- #

RFF_PREDICTORS = ("dy", "mom12", "vol12")
#: Months of one security whose ridge fits are solved together.
MONTHS_AT_A_TIME = 128
_RFF_SCHEMA = T.StructType([T.StructField("permno", T.LongType()), T.StructField("seed", T.IntegerType()),
                            T.StructField("n_features", T.IntegerType()), T.StructField("shrinkage", T.DoubleType()),
                            T.StructField("n_oos", T.LongType()), T.StructField("r2", T.DoubleType()),
                            T.StructField("timing_sharpe", T.DoubleType())]
                           + [T.StructField(f"importance_{p}", T.DoubleType()) for p in RFF_PREDICTORS])


def _rff_predictions(X: np.ndarray, y: np.ndarray, W: np.ndarray, shrinkages, window: int) -> list[np.ndarray]:
    """For each shrinkage, out-of-sample predictions of y[t] from a ridge fit on the previous ``window`` rows.

    Up to ``MONTHS_AT_A_TIME`` months are solved together, in the smaller of
    the two equivalent forms: one unknown for each feature or for each row.
    """
    n, P = len(y), W.shape[1]
    preds = [np.full(n, np.nan) for _ in shrinkages]
    for first in range(window, n, MONTHS_AT_A_TIME):
        at = np.arange(first, min(first + MONTHS_AT_A_TIME, n))
        rows = at[:, None] + np.arange(-window, 1)
        past = X[rows[:, :-1]]
        mu, sd = past.mean(1, keepdims=True), past.std(1, keepdims=True)
        sd[sd == 0] = 1.0
        angles = (X[rows] - mu) / sd @ W
        features = np.concatenate([np.sin(angles), np.cos(angles)], axis=2) / np.sqrt(P)
        Z, z_now, target = features[:, :-1], features[:, -1:], y[rows[:, :-1]][:, :, None]
        Zt = Z.transpose(0, 2, 1)
        few = 2 * P < window
        K, right = (Zt @ Z, Zt @ target) if few else (Z @ Zt, target)
        for pred, z in zip(preds, shrinkages):
            found = np.linalg.solve(K + z * window * np.eye(K.shape[1]), right)
            pred[at] = (z_now @ (found if few else Zt @ found))[:, 0, 0]
    return preds


def _rff_group(sizes, shrinkages, window, gamma):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        X = pdf[list(RFF_PREDICTORS)].to_numpy(float)
        y = pdf["y"].to_numpy(float)
        permno, seed = int(pdf["permno"].iloc[0]), int(pdf["seed"].iloc[0])
        rows = []
        if len(y) <= window:
            return pd.DataFrame(rows, columns=[f.name for f in _RFF_SCHEMA.fields])

        def score(p):
            ok = ~np.isnan(p)
            r2 = 1 - np.sum((y[ok] - p[ok]) ** 2) / np.sum(y[ok] ** 2) if np.sum(y[ok] ** 2) > 0 else np.nan
            strat = p[ok] * y[ok]
            sharpe = strat.mean() / strat.std() * np.sqrt(12) if strat.std() > 0 else np.nan
            return r2, sharpe, int(ok.sum())
        rng = np.random.default_rng(seed)
        for P in sizes:
            W = rng.normal(0.0, gamma, size=(X.shape[1], P))
            def scores(Xin):
                return [score(p) for p in _rff_predictions(Xin, y, W, shrinkages, window)]
            full, without = scores(X), []
            for j in range(X.shape[1]):
                Xd = X.copy()
                Xd[:, j] = 0.0
                without.append(scores(Xd))
            for i, z in enumerate(shrinkages):
                r2, sharpe, n = full[i]
                rows.append((permno, seed, P, float(z), n, r2, sharpe, *[r2 - w[i][0] for w in without]))
        return pd.DataFrame(rows, columns=[f.name for f in _RFF_SCHEMA.fields])
    return fn


def random_feature_frame(panel: DataFrame, seeds=(1, 2), sizes=(2, 8, 32), shrinkages=(0.1, 1.0, 10.0),
                         window: int = 36, gamma: float = 1.0) -> DataFrame:
    """Rolling ridge on random Fourier features of lagged predictors, per security and seed.

    ``panel`` has (permno, month, y, predictors...) with predictors known at
    the start of the month.  For every grid cell: out-of-sample R-squared
    (against a zero forecast), the Sharpe ratio of the timing strategy
    forecast x return, and each predictor's drop-one importance (fall in
    R-squared when the predictor is zeroed).  Groups are (security, seed).
    """
    # each row is repeated once per seed (a fixed, short parameter list)
    p = panel.where(F.col("y").isNotNull()).withColumn(
        "seed", F.explode(F.array(*[F.lit(int(x)) for x in seeds])))
    return p.groupBy("permno", "seed").applyInPandas(_rff_group(sizes, shrinkages, window, gamma), _RFF_SCHEMA)


def return_predictors(monthly: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly return with start-of-month predictors: dividend yield, 12-month momentum and volatility."""
    dy = trailing_dividend_yield_frame(monthly, events).select("permno", "month", "dy")
    m = monthly.select("permno", "month", "ret").join(dy, ["permno", "month"], "left")
    w = Window.partitionBy("permno").orderBy(month_index("month"))
    past = w.rangeBetween(-12, -1)
    m = m.select("permno", "month", F.col("ret").alias("y"),
                 F.coalesce(F.lag("dy").over(w), F.lit(0.0)).alias("dy"),
                 F.coalesce(F.product(1.0 + F.col("ret")).over(past) - 1.0, F.lit(0.0)).alias("mom12"),
                 F.coalesce(F.stddev_samp("ret").over(past), F.lit(0.0)).alias("vol12"))
    return m


def random_feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-feature ridge backtest of monthly returns per security over a grid of sizes, shrinkages and seeds."""
    _, events, monthly = _monthly(spark, data_dir)
    return random_feature_frame(return_predictors(monthly, events))


# --------------------------------------------------------------------------- #
# Pooled elastic net with penalised group deviations
# --------------------------------------------------------------------------- #

GLM_FEATURES = ("log_me", "mom12", "vol12", "dy")


def global_local_frame(panel: DataFrame, cutoff: _dt.date, reg_global: float = 0.001,
                       reg_local: float = 0.01, elastic_net: float = 0.5) -> DataFrame:
    """Pooled elastic net of next-month return on characteristics plus ridge-penalised group deviations.

    Stage 1 fits one elastic net on all training rows (months before
    ``cutoff``).  Stage 2 fits the stage-1 residuals on group x feature
    interactions with a ridge penalty, so each group deviates from the
    global coefficients only as far as its data support.  Both fits are
    ``pyspark.ml`` linear regressions.  Out-of-sample R-squared (against a
    zero forecast) per group for the global and the global+local model.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, Interaction
    from pyspark.ml.regression import LinearRegression

    d = panel.where(F.col("y").isNotNull() & F.col("group").isNotNull())
    for c in GLM_FEATURES:
        d = d.where(F.col(c).isNotNull())
    train, test = d.where(F.col("month") < F.lit(cutoff)), d.where(F.col("month") >= F.lit(cutoff))
    va = VectorAssembler(inputCols=list(GLM_FEATURES), outputCol="x")
    g1 = LinearRegression(featuresCol="x", labelCol="y", regParam=reg_global, elasticNetParam=elastic_net,
                          standardization=True).fit(va.transform(train))
    si = StringIndexer(inputCol="group", outputCol="gi", handleInvalid="keep").fit(train)
    oh = OneHotEncoder(inputCols=["gi"], outputCols=["go"], dropLast=False, handleInvalid="keep").fit(si.transform(train))
    inter = Interaction(inputCols=["go", "x"], outputCol="gx")

    def stage(df):
        x = va.transform(df)
        x = g1.transform(x).withColumnRenamed("prediction", "p_global")
        x = inter.transform(oh.transform(si.transform(x)))
        return x.withColumn("resid", F.col("y") - F.col("p_global"))

    g2 = LinearRegression(featuresCol="gx", labelCol="resid", regParam=reg_local, elasticNetParam=0.0,
                          fitIntercept=False, standardization=False).fit(stage(train))
    scored = g2.transform(stage(test)).withColumn("p_local", F.col("p_global") + F.col("prediction"))
    return (scored.groupBy("group")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 (1 - F.try_divide(F.sum((F.col("y") - F.col("p_global")) ** 2), F.sum(F.col("y") ** 2)))
                 .alias("r2_global"),
                 (1 - F.try_divide(F.sum((F.col("y") - F.col("p_local")) ** 2), F.sum(F.col("y") ** 2)))
                 .alias("r2_global_local")))


def global_local_model(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2022, 1, 1)) -> DataFrame:
    """Pooled and sector-deviation return models, scored from ``cutoff`` on."""
    from .panels import monthly_sector
    daily, events, monthly = _monthly(spark, data_dir)
    screen = screen_universe_frame(monthly)
    w = Window.partitionBy("permno").orderBy("month")
    me_prev = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("me").over(w))
    p = return_predictors(monthly, events).join(
        screen.select("permno", "month", F.log(me_prev).alias("log_me")), ["permno", "month"])
    p = p.join(monthly_sector(daily).withColumnRenamed("sector", "group"), ["permno", "month"])
    return global_local_frame(p, cutoff)
