import datetime as dt
import os


from tessera.sources.tables import SCHEMAS
from tessera.streaming import ticks as st


def _land(spark, rows, landing, name):
    df = spark.createDataFrame(rows, SCHEMAS["ticks"])
    tmp = f"{landing}-stage-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{landing}/{name}.parquet")


def _tick(seq, sec, sym="X", price=10.0, action="T", hour=15):
    ts = dt.datetime(2024, 1, 2, hour, 0, sec, tzinfo=dt.timezone.utc)
    return (ts, ts, sym, 1, seq, action, "B", price, 5, None, None, None, None)


def test_ingest_restart_no_loss_no_repeat(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(landing)
    _land(spark, [_tick(1, 1), _tick(2, 2), _tick(2, 2), _tick(3, 3, action="Q")], landing, "a")
    st.run_trade_ingest(spark, landing, sink, ckpt)
    # a replay of sequence 2 arrives with new trades after the restart
    _land(spark, [_tick(2, 2), _tick(4, 4), _tick(5, 5, sym="Y")], landing, "b")
    st.run_trade_ingest(spark, landing, sink, ckpt)
    st.run_trade_ingest(spark, landing, sink, ckpt)
    got = sorted(r.sequence for r in st.read_trade_sink(spark, sink).collect())
    assert got == [1, 2, 4, 5]


def test_trades_hours_late_count_once(spark, tmp_path):
    landing, sink, out = (str(tmp_path / x) for x in ("in", "sink", "out"))
    os.makedirs(landing)
    for name, rows in (("a", [_tick(1, 1)]), ("b", [_tick(2, 2, hour=20)]), ("c", [_tick(3, 3, price=16.0), _tick(1, 1)])):
        _land(spark, rows, landing, name)
        st.run_trade_ingest(spark, landing, sink, str(tmp_path / "ck1"))
        st.run_group_stats(spark, landing, out, str(tmp_path / "ck2"))
    assert sorted(r.sequence for r in st.read_trade_sink(spark, sink).collect()) == [1, 2, 3]
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("X", 3, 15, 12.0)]


def test_bars_include_open_bars(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(landing)
    _land(spark, [_tick(1, 1, price=10.0), _tick(2, 30, price=12.0), _tick(3, 59, price=11.0)], landing, "a")
    st.run_stream_bars(spark, landing, out, ckpt)
    r = st.read_stream_bars(spark, out).collect()
    assert len(r) == 1 and (r[0].open, r[0].high, r[0].low, r[0].close, r[0].n_trades) == (10.0, 12.0, 10.0, 11.0, 3)


def test_totals_read_new_files_only(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ck"))
    os.makedirs(landing)
    _land(spark, [_tick(1, 1), _tick(2, 2)], landing, "a")
    st.run_group_stats(spark, landing, out, ckpt)
    _land(spark, [_tick(2, 2), _tick(3, 3, price=16.0)], landing, "b")
    query = st.run_group_stats(spark, landing, out, ckpt)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("X", 3, 15, 12.0)]


def _received(seq, event_minute, recv_second, price=10.0):
    at = lambda minute, second: dt.datetime(2024, 1, 2, 15, minute, second, tzinfo=dt.timezone.utc)
    return (at(event_minute, 0), at(50, recv_second), "X", 1, seq, "T", "B", price, 5, None, None, None, None)


def test_bars_drop_trades_late_within_and_across_batches(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ck"))
    os.makedirs(landing)
    # minute 10 arrives before minute 20 and stays; minute 14 arrives after it, six minutes late, and goes; 15 is just in time
    _land(spark, [_received(4, 15, 4), _received(3, 14, 3), _received(2, 20, 2), _received(1, 10, 1)], landing, "a")
    st.run_stream_bars(spark, landing, out, ckpt)
    # a replay and a late trade after a restart, and a second trade for a bar already written
    _land(spark, [_received(2, 20, 5), _received(5, 13, 6), _received(6, 20, 7, price=12.0)], landing, "b")
    st.run_stream_bars(spark, landing, out, ckpt)
    got = {r.bar_start.astimezone(dt.timezone.utc).minute: (r.n_trades, r.close) for r in st.read_stream_bars(spark, out).collect()}
    assert got == {10: (1, 10.0), 15: (1, 10.0), 20: (2, 12.0)}
