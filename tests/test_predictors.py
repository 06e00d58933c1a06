"""Market predictors: a hand-worked month, the same result in SQL, and no look ahead.  The small market is made up."""

import datetime as dt
import math

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from tessera.plans import predictors
from tessera.sources.tables import SCHEMAS, read_table

TABLES = ("stock_daily", "stock_events", "fundamentals", "ccm_links")


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, table):
    folder = f"{data_root}/{table}"
    assert assert_same(predictors.market_predictors(spark, folder), predictors.MARKET_PREDICTORS_SQL, folder) > 60


def test_a_month_by_hand(spark):
    months = [dt.date(2018 + (m + 4) // 12, (m + 4) % 12 + 1, 28) for m in range(14)]  # May 2018 to June 2019
    stock = lambda permno, day, shares, ret: (permno, permno + 100, day, "T", "S", 1, 10, -10.0, ret, 0.0, 5, shares)
    daily = [stock(p, day, 110 if day == months[-1] else 100, 0.1 if p == 1 else 0.2) for day in months for p in (1, 2)]
    events = [(1, "DIST", 1232, day, None, None, 0.5, 0.0, None, None) for day in months if day.month != 1]
    standard = ("INDL", "STD", "D", "C")
    statements = [("a", dt.date(2018, 12, 31), 2018, *standard, 9.0, 1.0, 0.5, None, None, None, None, None, 0.05, 1.0, 0.0),
                  ("b", dt.date(2018, 12, 31), 2018, *standard, 9.0, 1.0, 0.7, None, None, None, None, None, None, 1.0, 0.0)]
    links = [(g, p, p + 100, "LU", "P", dt.date(2000, 1, 1), None) for g, p in (("a", 1), ("b", 2))]
    frames = [spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in zip(TABLES, (daily, events, statements, links))]
    rows = {r.month: r for r in predictors.market_predictors_frame(*frames).collect()}
    june, may, march = rows[dt.date(2019, 6, 1)], rows[dt.date(2019, 5, 1)], rows[dt.date(2019, 3, 1)]
    # eleven dividends of 0.5 on 100,000 shares, the last on 110,000; two stocks worth 10 a share
    paid = 10 * 50.0 + 55.0
    assert (june.dp, june.dy) == pytest.approx((math.log(paid / 2200), math.log(paid / 2000)))
    assert june.ntis == pytest.approx(200 / 2200) and june.svar == pytest.approx(0.15 ** 2)
    assert (june.bm, june.ep) == pytest.approx((1000 * 1.2 / 2200, 1000 * 0.05 / 1100))
    assert may.ntis == pytest.approx(0) and may.bm is None
    assert march.dp is None and march.ntis is None and rows[dt.date(2019, 4, 1)].dp == pytest.approx(math.log(550 / 2000)) and rows[dt.date(2019, 4, 1)].ntis is None


def test_later_data_changes_no_row(spark, small):
    end = dt.date(2021, 8, 31)
    daily, events, statements, links = (read_table(spark, small, t) for t in TABLES)
    whole = {r.month: tuple(r) for r in predictors.market_predictors_frame(daily, events, statements, links).collect() if r.month <= end}
    known = predictors.market_predictors_frame(daily.where(F.col("date") <= end), events.where(F.col("exdt") <= end), statements.where(F.col("datadate") <= end), links)
    cut = {r.month: tuple(r) for r in known.collect()}
    assert set(cut) == set(whole) and all(cut[m][1:] == pytest.approx(whole[m][1:], nan_ok=True) for m in cut if None not in cut[m])
    assert all([v is None for v in cut[m]] == [v is None for v in whole[m]] for m in cut)
