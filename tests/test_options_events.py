import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import events as ev
from tessera.functions.stats import norm_cdf


def test_norm_cdf_precision(spark):
    xs = [-40.0, -8.0, -3.3, -1.0, -1e-9, 0.0, 0.5, 1.6448536269514722, 7.5, 12.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.p for r in df.select(norm_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        assert abs(p - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-14


def test_dividend_growth_literal(spark):
    import datetime as dt
    rows = [(1, "DIST", 1232, dt.date(2021, 2, 15), dt.date(2021, 1, 20), 135.3),
            (1, "DIST", 1232, dt.date(2022, 2, 15), dt.date(2022, 1, 20), 155.6)]
    df = spark.createDataFrame(rows, "permno long, event string, distcd int, exdt date, dclrdt date, divamt double")
    got = {r.dclrdt: r.growth for r in ev.daily_dividend_growth_frame(df).collect()}
    assert round(got[dt.date(2022, 1, 20)], 2) == 1.15


def test_hazard_scores_run(spark, data_root):
    hs = ev.hazard_scores(spark, f"{data_root}/sf0.1").toPandas()
    assert len(hs) > 0 and hs.score.between(0, 1).all()


def test_hazard_fit_survives_an_extreme_yield(spark):
    # made-up panel: events come with higher yields, and one of them with a yield of 100%
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(30)]
    rows = [(i, d, m % 6, (i * 7 + m) % 11 / 100, 1.0 if (i, m) == (0, 11) else (i * 5 + m) % 13 / 200, int((i * 5 + m) % 13 > 9 and (i + m) % 2))
            for i in range(40) for m, d in enumerate(months)]
    panel = spark.createDataFrame(rows, "permno bigint, month date, duration int, x_mom double, x_dy double, event int")
    got = ev.hazard_scores_frame(panel, dt.date(2022, 1, 1)).toPandas()
    assert len(got) == 40 * 6 and got.score.between(0, 1).all() and np.isfinite(got[["beta_x_mom", "beta_x_dy"]]).all(axis=None)
    usual = ev.fit_cox(panel.where("x_dy < 0.5"))
    assert usual[1] > 1
