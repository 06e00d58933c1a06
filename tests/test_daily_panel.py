import pytest
from pyspark.sql import functions as F

from tessera.plans import daily_panel as dp
from tessera.operators.windows import with_calendar_lags, average_rank, rolling_mean
from tessera.operators.aggregates import weighted_average
from tessera.functions.columns import return_signal
from compare import assert_same

CASES = [
    (dp.sector_monthly_volatility, dp.SECTOR_MONTHLY_VOLATILITY_SQL, ["sector", "year_month"]),
    (dp.sector_log_returns, dp.SECTOR_LOG_RETURNS_SQL, ["sector"]),
    (dp.ticker_summary, dp.TICKER_SUMMARY_SQL, ["ticker"]),
    (dp.calendar_lagged_columns, dp.CALENDAR_LAGGED_COLUMNS_SQL, ["permno", "date"]),
    (dp.rolling_mean_std, dp.ROLLING_MEAN_STD_SQL, ["permno", "date"]),
    (dp.average_rank, dp.AVERAGE_RANK_SQL, ["permno", "date"]),
    (dp.group_mean_over, dp.GROUP_MEAN_OVER_SQL, ["permno", "date"]),
    (dp.return_signal, dp.RETURN_SIGNAL_SQL, ["permno", "date"]),
    (dp.weighted_average, dp.WEIGHTED_AVERAGE_SQL, ["date"]),
    (dp.rebase_index, dp.REBASE_INDEX_SQL, ["permno", "date"]),
    (dp.field_history, dp.FIELD_HISTORY_SQL, ["ticker", "date", "field"]),
    (dp.latest_value, dp.LATEST_VALUE_SQL, ["permno", "field"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key)


def test_sector_report_is_ordered(spark, small):
    rows = dp.sector_log_returns(spark, small).collect()
    vals = [r.avg_log_return for r in rows if r.avg_log_return is not None]
    assert vals == sorted(vals, reverse=True)


def test_weighted_average_literal(spark):
    df = spark.createDataFrame([(2, 100), (3, 200), (2, 100)], "rate bigint, amount bigint")
    assert weighted_average(df, "rate", "amount").collect()[0].wavg == 2.5
    # incomplete pairs are skipped; zero total weight gives null
    df2 = spark.createDataFrame([(1.0, None), (None, 5.0), (4.0, 0.0)], "x double, w double")
    assert weighted_average(df2, "x", "w").collect()[0].wavg is None


def _lag_case(spark, extra=()):
    rows = [(1, "1990-01-01", 1.0), (1, "1990-02-01", 2.0), (1, "1990-03-01", 3.0),
            (2, "1989-12-01", 3.0), (2, "1990-01-01", 3.0), (2, "1990-02-01", 4.0),
            (2, "1990-03-01", 5.5), (2, "1990-04-01", 5.0), (2, "1990-06-01", 6.0), *extra]
    df = spark.createDataFrame(rows, "id bigint, d string, value double").select(
        "id", F.to_date("d").alias("date"), "value")
    out = with_calendar_lags(df, ["value"], "id", lags=1)
    return {(r.id, str(r.date)): r.L1_value for r in out.collect()}


def test_calendar_lag_literal(spark):
    got = _lag_case(spark)
    assert got[(1, "1990-01-01")] is None and got[(1, "1990-02-01")] == 1.0
    assert got[(2, "1989-12-01")] is None and got[(2, "1990-06-01")] == 5.0
    assert got[(2, "1990-04-01")] == 5.5


def test_calendar_lag_skips_missing_entity_date(spark):
    got = _lag_case(spark, [(1, "1990-05-01", 9.0)])
    # May is now on the calendar: id 1 skipped April, id 2 skipped May
    assert got[(1, "1990-05-01")] is None
    assert got[(2, "1990-06-01")] is None


def test_calendar_lead_and_two_step(spark):
    rows = [(1, "2000-01-01", 1.0), (1, "2000-01-03", 3.0), (2, "2000-01-02", 20.0), (2, "2000-01-03", 30.0)]
    df = spark.createDataFrame(rows, "id bigint, d string, value double").select(
        "id", F.to_date("d").alias("date"), "value")
    lead = {(r.id, str(r.date)): r["L-1_value"] for r in with_calendar_lags(df, ["value"], "id", lags=-1).collect()}
    assert lead[(2, "2000-01-02")] == 30.0 and lead[(1, "2000-01-01")] is None
    two = {(r.id, str(r.date)): r.L2_value for r in with_calendar_lags(df, ["value"], "id", lags=2).collect()}
    assert two[(1, "2000-01-03")] == 1.0 and two[(2, "2000-01-03")] is None


def test_average_rank_literal(spark):
    df = spark.createDataFrame([(1, 30), (1, 20), (1, 20), (1, 10), (1, None)], "d int, v bigint")
    got = sorted([r.r for r in df.select(average_rank("v", "d").alias("r")).collect()],
                 key=lambda x: (x is None, x))
    assert got == [1.0, 2.5, 2.5, 4.0, None]


def test_rolling_warmup_literal(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 22)], "id int, t int, x double")
    got = [r.m for r in df.select("t", rolling_mean("x", "id", "t", 20).alias("m")).orderBy("t").collect()]
    assert got[:19] == [None] * 19 and got[19:] == [10.5, 11.5]


def test_return_signal_literal(spark):
    df = spark.createDataFrame([(0.02,), (0.01,), (0.0,), (-0.01,), (None,)], "ret double")
    got = [r.s for r in df.select(return_signal("ret").alias("s")).collect()]
    assert got == ["strong_up", "weak_up", "weak_down", "strong_down", "strong_down"]
