"""Series that never change and values that are missing.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.stats import correlation
from tessera.plans import characteristics, panels, storage, ticks


def test_correlation(spark):
    rows = [("varies", 1.0, 2.0), ("varies", 2.0, 3.0), ("varies", 4.0, 4.0), ("varies", None, 9.0),
            ("constant", 1.0, 2.0), ("constant", 1.0, 3.0), ("constant", 1.0, 4.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double").groupBy("k").agg(correlation(F.col("x"), F.col("y")).alias("c"))
    got = {r.k: r.c for r in df.collect()}
    assert got["constant"] is None and got["varies"] == pytest.approx(0.9819805)


def test_reconciling_a_constant_series(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 6)]
    built = spark.createDataFrame([(1, m, 0.0) for m in months], "permno long, month date, built double")
    ref = spark.createDataFrame([(1, m, 0.1 * i) for i, m in enumerate(months)], "permno long, month date, ref double")
    assert characteristics.reconcile_frame(built, ref).first()["corr"] is None


def test_trades_without_a_price_end_the_one_before(spark):
    at = lambda s: dt.datetime(2023, 12, 11, 15, 0, s)
    rows = [("A", at(0), 1, 10.0, 5), ("A", at(20), 2, None, 7), ("A", at(50), 3, 20.0, 5), ("B", at(1), 4, None, 1)]
    got = {r.symbol: r for r in ticks.vwap_twap_frame(
        spark.createDataFrame(rows, "symbol string, ts_event timestamp, sequence long, price double, size long")).collect()}
    assert got["A"].vwap == 15 and got["A"].twap == pytest.approx((10 * 20 + 20 * 10) / 30)
    assert got["B"].vwap is None and got["B"].twap is None


def test_attribution_of_securities_without_a_sector(spark):
    schema = "month int, permno int, sector string, weight double, ret double"
    own = spark.createDataFrame([(1, 1, None, 0.5, 0.1), (1, 2, "x", 0.5, 0.0)], schema)
    market = spark.createDataFrame([(1, 1, None, 0.2, 0.1), (1, 2, "x", 0.8, 0.0)], schema)
    got = {r.sector: r for r in panels.brinson_frame(own, market).collect()}
    assert len(got) == 2 and got[None].allocation == pytest.approx(0.03) and got[None].selection == pytest.approx(0)


def test_failed_publication_leaves_the_table(spark):
    storage.publish_table(spark.range(3), "published.numbers")
    with pytest.raises(Exception):
        storage.publish_table(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), "published.numbers")
    assert spark.table("published.numbers").count() == 3
    storage.publish_table(spark.range(5), "published.numbers")
    assert spark.table("published.numbers").count() == 5
