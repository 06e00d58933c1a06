import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import ticks as tk
from compare import assert_same

CASES = [
    (tk.tick_range, tk.TICK_RANGE_SQL, None, True),
    (tk.ohlcv_bars, tk.OHLCV_BARS_SQL, ["symbol", "bar_start"], False),
    (tk.vwap_twap, tk.VWAP_TWAP_SQL, ["symbol", "minute"], False),
    (tk.best_bid_offer, tk.BEST_BID_OFFER_SQL, ["sequence"], False),
    (tk.trade_quote_asof, tk.TRADE_QUOTE_ASOF_SQL, ["sequence"], False),
    (tk.classify_trades, tk.CLASSIFY_TRADES_SQL, ["sequence"], False),
    (tk.top_tickers_partition, tk.TOP_TICKERS_PARTITION_SQL, ["symbol"], False),
    (tk.large_trade_volume, tk.LARGE_TRADE_VOLUME_SQL, ["ticker"], False),
    (tk.sector_trade_stats, tk.SECTOR_TRADE_STATS_SQL, None, True),
]


@pytest.mark.parametrize("fn,sql,key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tiny", "small", "odd"])
def test_matches_sql(spark, request, scale, fn, sql, key, ordered):
    data_dir = request.getfixturevalue(scale)
    assert_same(fn(spark, data_dir), sql, data_dir, key=key, ordered=ordered)


def _trades(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, h, m, s, tzinfo=dt.timezone.utc), "X", seq, p) for h, m, s, seq, p in rows],
        "ts_event timestamp, symbol string, sequence long, price double")


def test_previous_different_price_crosses_hours(spark):
    rows = [(9, 59, 0, 1, 10.0), (9, 59, 30, 2, 11.0), (10, 0, 1, 3, 11.0), (10, 30, 0, 4, 11.0),
            (11, 0, 0, 5, 12.0), (12, 0, 0, 6, 12.0), (12, 0, 1, 7, 11.5)]
    got = {r.sequence: r.prev_diff for r in tk.previous_different_price(_trades(spark, rows)).collect()}
    assert got == {1: None, 2: 10.0, 3: 10.0, 4: 10.0, 5: 11.0, 6: 11.0, 7: 12.0}


def test_vwap_twap_hold_capped_at_minute_end(spark):
    t = _trades(spark, [(10, 0, 0, 1, 10.0), (10, 0, 30, 2, 20.0), (10, 1, 15, 3, 30.0)]).withColumn(
        "size", F.lit(1).cast("long"))
    got = {r.minute.minute: r.twap for r in tk.vwap_twap_frame(t).collect()}
    assert got[0] == 15.0 and got[1] == 30.0


def test_a_busy_symbol_is_cut_into_many_windows_without_changing_results(spark, monkeypatch):
    # made-up ticks: one symbol has most rows, all within an hour, with long gaps on one venue
    rng, start = random.Random(3), dt.datetime(2023, 12, 11, 15, 0, tzinfo=dt.timezone.utc)
    when = lambda: start + dt.timedelta(microseconds=rng.randrange(3_600_000_000))
    trades = spark.createDataFrame([(i, "A" if i % 5 else "B", 1, when(), float(rng.randint(1, 3)), 5) for i in range(600)],
                                   "sequence bigint, symbol string, publisher_id int, ts_event timestamp, price double, size bigint")
    quotes = spark.createDataFrame([(1_000 + i, "A" if i % 5 else "B", 1 + (i % 40 == 0), when(), rng.random() + 1, rng.random() + 2, 1, 1) for i in range(400)],
                                   "sequence bigint, symbol string, publisher_id int, ts_event timestamp, bid_px double, ask_px double, bid_sz bigint, ask_sz bigint")
    found = {}
    for seconds in (3_600, 300, 7):
        monkeypatch.setattr(tk, "SLICE_SECONDS", seconds)
        found[seconds] = [sorted(map(tuple, f.collect())) for f in (tk.classify_trades_frame(trades, quotes), tk.bbo_frame(quotes), tk.trade_quote_asof_frame(trades, quotes, 600))]
        windows = trades.where("symbol = 'A'").select(tk.time_slice("ts_event")).distinct().count()
        assert windows >= min(12, 3_600 / seconds)
    assert found[3_600] == found[300] == found[7]
