"""Sorted portfolios, factor models of portfolios, and jobs on index options and government bonds."""

import numpy as np
import pytest

from tessera.plans import characteristics, forecasting


def test_portfolios_on_one_and_three_factors(spark, data_root):
    # smaller tables have no month in which all six factor portfolios hold a stock
    fits = forecasting.portfolio_factor_regression(spark, f"{data_root}/sf0.1").toPandas().set_index(["portfolio", "model"])
    assert len(fits) and fits.index.is_unique
    one, three = fits.xs("one", level="model"), fits.xs("three", level="model")
    assert (one.n_obs == three.n_obs).all() and (three.r2 >= one.r2 - 1e-9).all() and one.b_smb.isna().all()


def test_planted_betas_and_collinear_factors(spark):
    draws = np.random.default_rng(0).normal(size=(30, 3))
    months = [f"20{10 + i // 12}-{i % 12 + 1:02d}-01" for i in range(30)]
    factors = spark.createDataFrame([(m, *map(float, x)) for m, x in zip(months, draws)], "month string, mkt double, smb double, hml double")
    returns = spark.createDataFrame([("a", m, float(0.5 + x @ [1, 2, 3])) for m, x in zip(months, draws)], "portfolio string, month string, ret double")
    fit = {r.model: r for r in forecasting.portfolio_factor_regression_frame(returns, factors).collect()}
    assert np.allclose([fit["three"].alpha, fit["three"].b_mkt, fit["three"].b_smb, fit["three"].b_hml], [0.5, 1, 2, 3])
    flat = forecasting.portfolio_factor_regression_frame(returns, factors.withColumn("hml", factors["smb"] * 2)).where("model = 'three'").collect()
    assert len(flat) == 1 and flat[0].alpha is None and flat[0].r2 is None and flat[0].n_obs == 30


def test_any_characteristic_forms_terciles(spark):
    screen = spark.createDataFrame([(i, m, float(i), 1.0) for i in range(1, 7) for m in ("2020-01-01", "2020-02-01")],
                                   "permno bigint, month string, ret double, me double").selectExpr("permno", "date(month) month", "ret", "me")
    values = screen.where("month = '2020-01-01'").selectExpr("'mine' characteristic", "permno", "month", "double(permno) value")
    got = {r.leg: (r.ret, r.n_stocks) for r in characteristics.characteristic_portfolios_frame(values, screen).collect()}
    assert got == {"low": (1.5, 2), "mid": (3.5, 2), "high": (5.5, 2), "spread": (4.0, 4)}


def test_characteristic_portfolios(spark, small):
    got = characteristics.characteristic_portfolios(spark, small).toPandas()
    assert set(got.characteristic) == {"dy", "roa", "roe", "leverage", "payout"}
    assert not got.duplicated(["characteristic", "month", "leg"]).any()
