import datetime as dt

import numpy as np
import pytest

from tessera.plans import models, panels
from compare import assert_same


@pytest.mark.parametrize("fn,sql,key", [(panels.splice_series, panels.SPLICE_SERIES_SQL, ["permno", "date"]),
                                        (panels.constituent_index, panels.CONSTITUENT_INDEX_SQL, ["index_name", "date"])],
                         ids=["splice_series", "constituent_index"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    d = request.getfixturevalue(scale)
    assert_same(fn(spark, d), sql, d, key=key)


def test_brinson_effects_add_up(spark, data_root):
    d = f"{data_root}/sf0.1"
    b = panels.brinson_attribution(spark, d).toPandas()
    assert len(b) > 0
    for _, g in b.groupby("month"):
        rp = (g.wp * g.rp.fillna(0)).sum()
        rb = (g.wb * g.rb.fillna(0)).sum()
        assert np.isclose(g.wp.sum(), 1) and np.isclose(g.wb.sum(), 1)
        assert np.isclose((g.allocation + g.selection + g.interaction).sum(), rp - rb, atol=1e-12)


def test_two_step_matches_numpy(spark, data_root):
    d = f"{data_root}/sf0.1"
    _, events, monthly = models._monthly(spark, d)
    got = {r.permno: r for r in models.two_step_frame(monthly, events, min_obs=24).collect()}
    assert got
    from tessera.plans.characteristics import trailing_dividend_yield_frame
    pdf = (monthly.select("permno", "month", "ret").join(trailing_dividend_yield_frame(monthly, events), ["permno", "month"])
           .toPandas().sort_values(["permno", "month"]))
    for permno, r in got.items():
        g = pdf[pdf.permno == permno].reset_index(drop=True)
        mi = g.month.map(lambda m: m.year * 12 + m.month)
        rows = []
        for i in range(1, len(g) - 1):
            if mi[i] - mi[i - 1] == 1 and mi[i + 1] - mi[i] == 1 and not np.isnan(g.ret[i + 1]):
                rows.append((g.dy[i - 1], g.dy[i], g.ret[i + 1]))
        a = np.array(rows)
        if np.ptp(a[:, 0]) == 0:
            continue
        b1 = np.polyfit(a[:, 0], a[:, 1], 1)
        fitted = np.polyval(b1, a[:, 0])
        if np.ptp(fitted) == 0:
            continue
        b2 = np.polyfit(fitted, a[:, 2], 1)
        assert np.isclose(r.first_slope, b1[0], rtol=1e-6) and np.isclose(r.second_slope, b2[0], rtol=1e-5)


def test_forecast_baselines_literal():
    y = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    f = models.forecast_series(y, 2)
    assert np.allclose(f["mean"], 3.5)
    assert np.allclose(f["ar1"], [7.0, 8.0])
    assert np.allclose(f["theta"], [6.5, 7.0], atol=0.6)


def test_forecast_and_model_jobs_run(spark, data_root):
    d = f"{data_root}/sf0.1"
    fb = models.forecast_backtest(spark, d).toPandas()
    assert set(fb.method) == set(models.FORECAST_METHODS) and (fb.n_test > 0).all()
    rf = models.random_feature_backtest(spark, f"{data_root}/sf0.01").toPandas()
    assert len(rf) > 0 and rf.r2.notna().any()
    gl = models.global_local_model(spark, d).toPandas()
    assert len(gl) > 0 and gl.r2_global.notna().all()


def test_short_series_have_no_scores(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = [(1, d, 10.0 + i) for i, d in enumerate(months)] + [(2, d, 5.0) for d in months[20:]] + [(3, d, 5.0) for d in months[:20]]
    got = models.forecast_backtest_frame(spark.createDataFrame(rows, "permno bigint, month date, y double")).collect()
    assert sorted({(r.permno, r.n_train, r.n_test, r.rmse is None) for r in got}) == [(1, 24, 12, False), (2, 4, 12, True)]


def test_random_feature_forecasts_equal_single_ridge_fits():
    rng = np.random.default_rng(5)
    X, y, window = rng.normal(size=(200, 3)), rng.normal(size=200), 36
    for P in (2, 32):
        W = rng.normal(size=(3, P))
        got = models._rff_predictions(X, y, W, (0.1, 10.0), window)
        for z, pred in zip((0.1, 10.0), got):
            assert np.isnan(pred[:window]).all()
            for t in (window, 170, 199):
                past = X[t - window:t]
                features = lambda x: np.hstack([np.sin(x @ W), np.cos(x @ W)]) / np.sqrt(P)
                Z, now = features((past - past.mean(0)) / past.std(0)), features((X[t] - past.mean(0)) / past.std(0))
                want = now @ np.linalg.solve(Z.T @ Z + z * window * np.eye(2 * P), Z.T @ y[t - window:t])
                assert abs(pred[t] - want) < 1e-9
