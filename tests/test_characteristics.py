import pytest
from pyspark.sql import functions as F

from tessera.plans import characteristics as ch
from compare import assert_same

CASES = [
    (ch.trailing_dividend_yield, ch.TRAILING_DIVIDEND_YIELD_SQL, ["permno", "month"]),
    (ch.forward_returns, ch.FORWARD_RETURNS_SQL, ["permno", "month"]),
    (ch.vol_standardize, ch.VOL_STANDARDIZE_SQL, ["permno", "month"]),
    (ch.winsorize, ch.WINSORIZE_SQL, ["permno", "month"]),
    (ch.summary_stats, ch.SUMMARY_STATS_SQL, ["permno"]),
    (ch.reconcile_series, ch.RECONCILE_SERIES_SQL, ["permno"]),
    (ch.period_returns, ch.PERIOD_RETURNS_SQL, ["permno", "year"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key)


def test_forward_total_loss_is_minus_one(spark):
    rows = [(1, "2020-01-01", 0.1), (1, "2020-02-01", -1.0), (1, "2020-03-01", 0.5)]
    df = spark.createDataFrame(rows, "permno bigint, m string, ret double").select(
        "permno", F.to_date("m").alias("month"), "ret")
    got = {str(r.month): r.fwd_1 for r in ch.forward_returns_frame(df, (1,)).collect()}
    assert got["2020-01-01"] == -1.0 and got["2020-03-01"] is None


def test_vol_standardize_ignores_future(spark, small):
    full = {(r.permno, r.month): (r.past_vol, r.z) for r in ch.vol_standardize(spark, small).collect()}
    from tessera.plans.equity import monthly_stock_file
    m = monthly_stock_file(spark, small)
    cut = m.agg(F.max("month")).collect()[0][0]
    part = ch.vol_standardize_frame(m.where(F.col("month") < cut))
    for r in part.collect():
        assert full[(r.permno, r.month)] == (r.past_vol, r.z)


def test_long_short_legs(spark, data_root):
    df = ch.long_short_portfolios(spark, f"{data_root}/sf0.1")
    legs = {r.leg for r in df.select("leg").distinct().collect()}
    assert legs <= {"low", "mid", "high", "spread"} and "spread" in legs
    assert df.groupBy("characteristic", "month", "leg").count().where("count > 1").count() == 0
