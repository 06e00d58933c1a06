"""Returns around and after distributions, premia of characteristics, reversals, and trading costs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import return_patterns as rp
from tessera.plans import trading_costs as tc
from compare import assert_same

CASES = [
    (rp.event_study, rp.EVENT_STUDY_SQL, ["event_type", "day"]),
    (rp.anniversary_portfolios, rp.ANNIVERSARY_PORTFOLIOS_SQL, ["event_type", "month"]),
    (rp.reversal_returns, rp.REVERSAL_RETURNS_SQL, ["date"]),
    (tc.execution_costs, tc.EXECUTION_COSTS_SQL, ["symbol", "date"]),
    (tc.bond_illiquidity, tc.BOND_ILLIQUIDITY_SQL, ["bond_id", "month"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    rows = assert_same(fn(spark, data_dir), sql, data_dir, key=key)
    assert rows or scale == "odd"


def test_premia_equal_least_squares(spark):
    rng, months = np.random.default_rng(1), [dt.date(2020, m, 1) for m in range(1, 7)]
    rows, slopes = [], []
    for i, month in enumerate(months):
        n = 4 if i == 5 else 12  # the last month has too few stocks
        x = np.column_stack([np.exp(rng.normal(10, 2, n)), np.exp(rng.normal(0, 1, n)), rng.normal(0, 0.2, n)])
        if i == 4:
            x[:, 1] = x[:, 0] ** 2  # moves together with size
        ret = rng.normal(0, 0.1, n)
        rows += [(k, month, float(ret[k]), *map(float, x[k])) for k in range(n)]
        if i < 4:
            slopes.append(np.linalg.lstsq(np.column_stack([np.ones(n), np.log(x[:, :2]), x[:, 2]]), ret, rcond=None)[0][1:])
    d = spark.createDataFrame(rows, "permno int, month date, ret double, size double, bm double, mom double")
    got = {r.characteristic: r for r in rp.characteristic_premia_frame(d, d.drop("ret")).collect()}
    mean, sd = np.mean(slopes, axis=0), np.std(slopes, axis=0, ddof=1)
    for i, name in enumerate(("size", "bm", "mom")):
        assert got[name].n_months == 4
        assert np.allclose([got[name].premium, got[name].t_stat], [mean[i], mean[i] / (sd[i] / 2)])
    empty = rp.characteristic_premia_frame(d.limit(0), d.drop("ret")).collect()
    assert [(r.premium, r.t_stat, r.n_months) for r in empty] == [(None, None, 0)] * 3


def test_premia_of_the_tables(spark, data_root):
    got = rp.characteristic_premia(spark, f"{data_root}/sf0.1").toPandas()
    assert sorted(got.characteristic) == ["bm", "mom", "size"] and (got.n_months > 0).all()


def test_two_previous_prices_cross_days_but_not_months(spark):
    times = [("01-30", 1), ("01-30", 2), ("01-30", 3), ("01-31", 1), ("02-01", 1), ("02-03", 1), ("02-05", 1), ("02-05", 2)]
    rows = [(7, dt.date.fromisoformat(f"2020-{d}"), f"{t:02d}:00:00", i, float(i)) for i, (d, t) in enumerate(times)]
    t = spark.createDataFrame(rows, "bond_id int, trd_exctn_dt date, exctn_time string, msg_id int, logp double").withColumn("month", F.trunc("trd_exctn_dt", "month"))
    got = {r.msg_id: (r._p1, r._p2) for r in tc.with_two_previous(t).collect()}
    assert got == {0: (None, None), 1: (0, None), 2: (1, 0), 3: (2, 1), 4: (None, None), 5: (4, None), 6: (5, 4), 7: (6, 5)}


def _bouncing_trades(spark, bond, day, n=14):
    rows = [(bond, day, f"10:{i:02d}:00", i, 100.0 + i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "bond_id bigint, trd_exctn_dt date, exctn_time string, msg_id bigint, price double")


def test_illiquidity_reads_the_trades_once(spark):
    trades = _bouncing_trades(spark, 7, dt.date(2020, 1, 2))
    plan = tc.bond_illiquidity_frame(trades)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") == 1


def test_illiquidity_leaves_out_trades_without_bond_or_date(spark):
    day = dt.date(2020, 1, 2)
    trades = _bouncing_trades(spark, 7, day).union(_bouncing_trades(spark, 7, None)).union(_bouncing_trades(spark, None, day))
    assert [(r.bond_id, r.month, r.n_pairs) for r in tc.bond_illiquidity_frame(trades).collect()] == [(7, dt.date(2020, 1, 1), 12)]


def test_spread_splits_into_kept_part_and_impact(spark):
    at = lambda minute: dt.datetime(2024, 1, 2, 10, minute, tzinfo=dt.timezone.utc)
    trades = spark.createDataFrame([(2, "A", 1, at(1), 101.0, 10), (4, "A", 1, at(30), 99.0, 0)],
                                   "sequence bigint, symbol string, publisher_id int, ts_event timestamp, price double, size bigint")
    bbo = spark.createDataFrame([("A", at(0), 1, 99.0, 101.0), ("A", at(6), 3, 99.5, 101.5), ("A", at(7), 5, 50.0, 60.0)],
                                "symbol string, ts_event timestamp, sequence bigint, best_bid double, best_ask double")
    got = tc.execution_costs_frame(trades, bbo).collect()
    assert len(got) == 1 and got[0].n_trades == 1
    assert np.allclose([got[0].effective, got[0].realised, got[0].impact], [0.02, 0.01, 0.01])
