import pytest
from pyspark.sql import functions as F

from tessera.plans import risk
from compare import assert_same

CASES = [
    (risk.performance_summary, risk.PERFORMANCE_SUMMARY_SQL, ["permno"]),
    (risk.drawdowns, risk.DRAWDOWNS_SQL, ["permno", "date"]),
    (risk.rolling_risk, risk.ROLLING_RISK_SQL, ["permno", "date"]),
    (risk.value_at_risk, risk.VALUE_AT_RISK_SQL, ["permno"]),
    (risk.return_covariance, risk.RETURN_COVARIANCE_SQL, ["permno_a", "permno_b"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key)


def test_covariance_blocks_match_sql_at_larger_scale(spark, data_root):
    from tessera.plans.equity import monthly_stock_file_frame, screen_universe_frame
    from tessera.sources.tables import read_table
    d = f"{data_root}/sf0.1"
    screen = screen_universe_frame(monthly_stock_file_frame(read_table(spark, d, "stock_daily"),
                                                            read_table(spark, d, "stock_events")))
    # small blocks force many block pairs, including the diagonal ones
    n = assert_same(risk.return_covariance_frame(screen, block=4), risk.RETURN_COVARIANCE_SQL, d,
                    key=["permno_a", "permno_b"])
    assert n > 0


def test_drawdown_literal(spark):
    rows = [(1, "2020-01-01", -0.5), (1, "2020-01-02", 1.0), (1, "2020-01-03", -1.0)]
    df = spark.createDataFrame(rows, "permno bigint, d string, ret double").select(
        "permno", F.to_date("d").alias("date"), "ret")
    got = [r.drawdown for r in risk.drawdowns_frame(df).orderBy("date").collect()]
    assert got == [-0.5, 0.0, -1.0]
