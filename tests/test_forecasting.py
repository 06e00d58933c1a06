import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import forecasting as fc
from tessera.plans.equity import (market_index_frame, monthly_stock_file_frame, size_value_portfolios_frame,
                                  smb_hml_frame)
from tessera.plans.characteristics import forward_returns_frame, trailing_dividend_yield_frame
from tessera.sources.tables import read_table
from compare import assert_same


@pytest.mark.parametrize("fn,sql", [(fc.oos_forecast, fc.OOS_FORECAST_SQL),
                                    (fc.bias_adjusted_slope, fc.BIAS_ADJUSTED_SLOPE_SQL)],
                         ids=["oos_forecast", "bias_adjusted_slope"])
@pytest.mark.parametrize("scale", ["small", "odd", "sf01"])
def test_matches_sql(spark, request, data_root, scale, fn, sql):
    data_dir = f"{data_root}/sf0.1" if scale == "sf01" else request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=["permno"], tol=1e-5)


def _ols(X, y):
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    return b, y - X @ b


def test_factor_regression_matches_lstsq(spark, data_root):
    d = f"{data_root}/sf0.1"
    daily, events = read_table(spark, d, "stock_daily"), read_table(spark, d, "stock_events")
    got = {r.permno: r for r in fc.factor_regression(spark, d).collect()}
    screen, fme, bm = fc._factor_inputs(spark, d)
    f = smb_hml_frame(size_value_portfolios_frame(screen, fme, bm))
    m = market_index_frame(screen)
    pdf = (screen.join(m.select("month", F.col("vwret").alias("mkt")), "month")
           .join(f, "month").where("ret is not null").toPandas())
    checked = 0
    for permno, g in pdf.groupby("permno"):
        if len(g) < 24:
            assert permno not in got
            continue
        X = np.column_stack([np.ones(len(g)), g.mkt, g.smb, g.hml])
        b, u = _ols(X, g.ret.to_numpy())
        n = len(g)
        s2 = (u @ u) / (n - 4)
        se = np.sqrt(s2 * np.diag(np.linalg.inv(X.T @ X)))
        r = got[permno]
        assert np.allclose([r.alpha, r.b_mkt, r.b_smb, r.b_hml], b, rtol=1e-6, atol=1e-9)
        assert np.allclose([r.t_alpha, r.t_mkt, r.t_smb, r.t_hml], b / se, rtol=1e-5)
        assert r.n_obs == n
        checked += 1
    assert checked == len(got)


def test_predictive_regression_matches_numpy(spark, data_root):
    d = f"{data_root}/sf0.1"
    daily, events = read_table(spark, d, "stock_daily"), read_table(spark, d, "stock_events")
    monthly = monthly_stock_file_frame(daily, events)
    got = {(r.permno, r.horizon): r for r in fc.predictive_regression_frame(monthly, events).collect()}
    dy = trailing_dividend_yield_frame(monthly, events)
    fw = forward_returns_frame(monthly)
    pdf = dy.join(fw, ["permno", "month"]).toPandas().sort_values(["permno", "month"])
    checked = 0
    for h in (1, 3, 12):
        for permno, g in pdf.groupby("permno"):
            g = g[g.dy.notna() & g[f"fwd_{h}"].notna()]
            if len(g) < 36:
                assert (permno, h) not in got
                continue
            r = got[(permno, h)]
            if np.ptp(g.dy.to_numpy()) == 0:
                assert r.b is None and r.t_nw is None
                checked += 1
                continue
            X = np.column_stack([np.ones(len(g)), g.dy])
            y = g[f"fwd_{h}"].to_numpy()
            b, u = _ols(X, y)
            S = (X * (u ** 2)[:, None]).T @ X
            for j in range(1, h + 1):
                w = 1 - j / (h + 1)
                G = (X[j:] * (u[j:] * u[:-j])[:, None]).T @ X[:-j]
                S += w * (G + G.T)
            inv = np.linalg.inv(X.T @ X)
            V = inv @ S @ inv
            assert np.isclose(r.b, b[1], rtol=1e-6) and np.isclose(r.a, b[0], rtol=1e-6, atol=1e-12)
            assert np.isclose(r.t_nw, b[1] / np.sqrt(V[1, 1]), rtol=1e-5)
            checked += 1
    assert checked == len(got)


def test_principal_factors_matches_numpy(spark, data_root):
    d = f"{data_root}/sf0.1"
    screen, fme, bm = fc._factor_inputs(spark, d)
    pf = size_value_portfolios_frame(screen, fme, bm)
    wide = pf.groupBy("month").pivot("portfolio", list(fc.SIZE_VALUE_PORTFOLIOS)).agg(F.first("ret")).dropna()
    pdf = wide.toPandas().sort_values("month")
    R = pdf[list(fc.SIZE_VALUE_PORTFOLIOS)].to_numpy()
    got = fc.principal_factors_frame(pf).toPandas()
    if len(R) < 2:
        assert len(got) == 0
        return
    C = np.cov(R, rowvar=False)
    vals, vecs = np.linalg.eigh(C)
    o = np.argsort(vals)[::-1]
    for c in range(3):
        v = vecs[:, o[c]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        f = (R - R.mean(0)) @ v
        g = got[got.component == c + 1].sort_values("month")
        assert np.allclose(g.factor.to_numpy(), f, atol=1e-9)
        assert np.allclose(g.share.to_numpy(), vals[o[c]] / vals.sum())
