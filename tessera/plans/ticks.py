"""Intraday trade and quote jobs: range queries, bars, VWAP/TWAP, consolidated
best bid and offer, trade-quote as-of joins, trade signing, book depth and
the sector trade reports built from stored trades.

Tick data is dominated by a few busy symbols (one may hold a large share of
all rows), so no job partitions a window by symbol alone: windows are keyed
by (symbol, UTC day, time slice) or by the bar itself, and state that must cross a
bucket boundary (a venue's standing quote, the last price change) is carried
over from a small per-bucket summary.  Results are exact.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import floor_timestamp, sector_key, utc_date
from ..operators.joins import asof_join
from ..session import new_output_dir
from ..sources.store import materialize, read_csv, write_csv
from ..sources.tables import read_table

MAX_SEQUENCE = 9_223_372_036_854_775_807
#: Length of the stretches of a symbol's day that windows work on, in seconds; what stands at their borders is carried over.
SLICE_SECONDS = 300
TRADE_COLUMNS = ("sequence", "symbol", "publisher_id", "ts_event", "price", "size")
QUOTE_COLUMNS = ("sequence", "symbol", "publisher_id", "ts_event", "bid_px", "ask_px", "bid_sz", "ask_sz")


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Replayed rows removed (rows equal in sequence are copies).

    Copies are whole identical rows, so this is a hash aggregate on the row
    after one exchange on ``sequence``; select the needed columns first.
    """
    return ticks.repartition("sequence").distinct()


def trades_of(ticks: DataFrame) -> DataFrame:
    return distinct_ticks(ticks.where(F.col("action") == "T").select(*TRADE_COLUMNS))


def quotes_of(ticks: DataFrame) -> DataFrame:
    return distinct_ticks(ticks.where(F.col("action") == "Q").select(*QUOTE_COLUMNS))


def time_slice(ts: str | Column) -> Column:
    """Number of the ``SLICE_SECONDS`` stretch since the epoch that a timestamp lies in."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / (SLICE_SECONDS * 1_000_000)).cast("long")


# --------------------------------------------------------------------------- #
# Range query, bars, VWAP and TWAP
# --------------------------------------------------------------------------- #

TICK_RANGE_COLUMNS = ("ts_event", "symbol", "publisher_id", "sequence", "action", "price", "size",
                      "bid_px", "ask_px")


def tick_range(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
               start: _dt.datetime = _dt.datetime(2023, 12, 11, 14, 30, tzinfo=_dt.timezone.utc),
               end: _dt.datetime = _dt.datetime(2023, 12, 11, 15, 0, tzinfo=_dt.timezone.utc),
               limit: int = 10) -> DataFrame:
    """First ``limit`` records of a symbol set in [start, end), earliest first.

    The time range and symbol list are pushed to the scan; ``orderBy`` +
    ``limit`` is planned as a top-k, so only ``limit`` rows per task move.
    ``symbols=None`` keeps every symbol.
    """
    t = _ticks(spark, data_dir).where((F.col("ts_event") >= F.lit(start)) & (F.col("ts_event") < F.lit(end)))
    if symbols is not None:
        t = t.where(F.col("symbol").isin(list(symbols)))
    return distinct_ticks(t).select(*TICK_RANGE_COLUMNS).orderBy("ts_event", "sequence").limit(limit)


TICK_RANGE_SQL = """
SELECT ts_event, symbol, publisher_id, sequence, action, price, size, bid_px, ask_px
FROM (SELECT DISTINCT ON (sequence) * FROM ticks
      WHERE ts_event >= TIMESTAMPTZ '2023-12-11 14:30:00+00' AND ts_event < TIMESTAMPTZ '2023-12-11 15:00:00+00')
ORDER BY ts_event, sequence LIMIT 10
"""


def ohlcv_frame(trades: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Open, high, low, close, volume and count per symbol and bar.

    Open and close are ``min_by``/``max_by`` on (ts_event, sequence), which
    are ordinary aggregates: a busy symbol is pre-aggregated on every
    executor and split across its bars, so no task holds its whole history.
    """
    t = trades.where(F.col("price").isNotNull())
    order = F.struct("ts_event", "sequence")
    return (t.groupBy("symbol", floor_timestamp("ts_event", width_seconds).alias("bar_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"), F.count(F.lit(1)).alias("n_trades")))


def ohlcv_bars(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """OHLCV bars per symbol at a fixed width (default one minute)."""
    return ohlcv_frame(trades_of(_ticks(spark, data_dir)), width_seconds)


OHLCV_BARS_SQL = """
WITH t AS (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T')
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts_event) AS bar_start,
  arg_min(price, (ts_event, sequence)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts_event, sequence)) AS close, sum(size) AS volume, count(*) AS n_trades
FROM t WHERE price IS NOT NULL GROUP BY 1, 2
"""


def vwap_twap_frame(trades: DataFrame) -> DataFrame:
    """Volume- and time-weighted prices per symbol and minute.

    A trade's price holds until the next trade or the minute's end,
    whichever comes first, so only the next trade *within the same minute*
    matters: the window is keyed by (symbol, minute), never by symbol alone.
    A trade without a price ends the one before it and counts in neither sum.
    """
    t = trades.withColumn("minute", floor_timestamp("ts_event", 60))
    w = Window.partitionBy("symbol", "minute").orderBy("ts_event", "sequence")
    end = F.timestamp_micros(F.unix_micros("minute") + 60_000_000)
    nxt = F.coalesce(F.lead("ts_event").over(w), end)
    held = (F.unix_micros(F.least(nxt, end)) - F.unix_micros("ts_event")) / 1e6
    priced = F.col("price").isNotNull()
    t = t.withColumns({"held": F.when(priced, held), "size": F.when(priced, F.col("size"))})
    return (t.groupBy("symbol", "minute")
            .agg(F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("vwap"),
                 F.try_divide(F.sum(F.col("price") * F.col("held")), F.sum("held")).alias("twap")))


def vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP and TWAP per symbol and minute."""
    return vwap_twap_frame(trades_of(_ticks(spark, data_dir)))


VWAP_TWAP_SQL = """
WITH t AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts_event) AS minute
           FROM (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T')),
h AS (
  SELECT *, epoch_us(least(coalesce(lead(ts_event) OVER (PARTITION BY symbol ORDER BY ts_event, sequence),
                                    minute + INTERVAL 1 MINUTE), minute + INTERVAL 1 MINUTE))
            - epoch_us(ts_event) AS held_us
  FROM t)
SELECT symbol, minute, sum(price * size) / NULLIF(sum(size) FILTER (WHERE price IS NOT NULL), 0) AS vwap,
       sum(price * held_us / 1e6) / NULLIF(sum(held_us / 1e6) FILTER (WHERE price IS NOT NULL), 0) AS twap
FROM h GROUP BY symbol, minute
"""


# --------------------------------------------------------------------------- #
# Consolidated best bid and offer
# --------------------------------------------------------------------------- #

def _venues(quotes: DataFrame) -> list[int]:
    """Distinct venue ids (a handful of exchanges, so a tiny driver-side list).

    Replays change nothing here, so callers may pass quotes as delivered.
    """
    return sorted(r[0] for r in quotes.select("publisher_id").distinct().collect() if r[0] is not None)


def standing_quotes(quotes: DataFrame, venues: list[int]) -> DataFrame:
    """Each quote row with every venue's standing (bid, ask) at that quote, same UTC day.

    Phase 1: per (symbol, day, slice) a running ``last`` per venue.  Phase 2:
    venues whose latest quote lies in an earlier slice of the day take it
    from a per-(symbol, day, slice, venue) summary carried forward over slices.
    """
    q = quotes.withColumns({"day": utc_date("ts_event"), "slice": time_slice("ts_event")})
    w = (Window.partitionBy("symbol", "day", "slice").orderBy("ts_event", "sequence")
         .rowsBetween(Window.unboundedPreceding, 0))
    quote = F.struct("bid_px", "ask_px")
    q = q.withColumns({f"_v{v}": F.last(F.when(F.col("publisher_id") == v, quote), ignorenulls=True).over(w)
                       for v in venues})
    # last quote of each venue in each slice, then carried to later slices of the day
    last = (q.groupBy("symbol", "day", "slice", "publisher_id")
            .agg(F.max_by(quote, F.struct("ts_event", "sequence")).alias("_q")))
    slices = q.select("symbol", "day", "slice").distinct()
    grid = slices.withColumn("publisher_id", F.explode(F.array(*[F.lit(v) for v in venues])))
    cw = Window.partitionBy("symbol", "day", "publisher_id").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (grid.join(last, ["symbol", "day", "slice", "publisher_id"], "left")
             .withColumn("_c", F.last("_q", ignorenulls=True).over(cw))
             .groupBy("symbol", "day", "slice")
             .agg(*[F.max(F.when(F.col("publisher_id") == v, F.col("_c"))).alias(f"_c{v}") for v in venues]))
    q = q.join(carry, ["symbol", "day", "slice"], "left")
    return q.withColumns({f"_v{v}": F.coalesce(f"_v{v}", f"_c{v}") for v in venues}).drop(
        *[f"_c{v}" for v in venues])


def bbo_frame(quotes: DataFrame, venues: list[int] | None = None) -> DataFrame:
    """Best bid (max), best ask (min) and number of standing venues after every quote."""
    venues = venues if venues is not None else _venues(quotes)
    s = standing_quotes(quotes, venues)
    bids = [F.col(f"_v{v}.bid_px") for v in venues]
    asks = [F.col(f"_v{v}.ask_px") for v in venues]
    n = sum((F.col(f"_v{v}").isNotNull().cast("long") for v in venues), F.lit(0).cast("long"))
    return s.select("symbol", "ts_event", "sequence",
                    (F.greatest(*bids) if len(bids) > 1 else bids[0]).alias("best_bid"),
                    (F.least(*asks) if len(asks) > 1 else asks[0]).alias("best_ask"),
                    n.alias("n_venues"))


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated best bid and offer across venues after every quote."""
    ticks = _ticks(spark, data_dir)
    return bbo_frame(quotes_of(ticks), _venues(ticks.where(F.col("action") == "Q")))


BBO_CTE = """
q AS (SELECT *, CAST(timezone('UTC', ts_event) AS DATE) AS day
      FROM (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'Q')),
sq AS (
  SELECT q.symbol, q.ts_event, q.sequence, v.publisher_id AS venue,
    (SELECT arg_max((p.bid_px, p.ask_px), (p.ts_event, p.sequence)) FROM q p
     WHERE p.symbol = q.symbol AND p.day = q.day AND p.publisher_id = v.publisher_id
       AND (p.ts_event, p.sequence) <= (q.ts_event, q.sequence)) AS st
  FROM q, (SELECT DISTINCT publisher_id FROM q) v),
bbo AS (
  SELECT symbol, ts_event, sequence, max(st[1]) AS best_bid, min(st[2]) AS best_ask, count(st) AS n_venues
  FROM sq GROUP BY symbol, ts_event, sequence)"""

BEST_BID_OFFER_SQL = f"WITH {BBO_CTE}\nSELECT * FROM bbo"


# --------------------------------------------------------------------------- #
# Trade-quote as-of join and trade signing
# --------------------------------------------------------------------------- #

def trade_quote_asof_frame(trades: DataFrame, quotes: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Latest same-venue quote at or before each trade, no older than the tolerance."""
    left = trades.select("sequence", "symbol", "publisher_id", "ts_event", "price")
    j = asof_join(left, quotes, ["symbol", "publisher_id"],
                  [F.col("ts_event"), F.lit(MAX_SEQUENCE)], [F.col("ts_event"), F.col("sequence")],
                  {"quote_ts": F.col("ts_event"), "bid_px": F.col("bid_px"), "ask_px": F.col("ask_px")},
                  bucket_left=time_slice("ts_event"), bucket_right=time_slice("ts_event"))
    fresh = (F.unix_micros("ts_event") - F.unix_micros("quote_ts")) <= int(tolerance_seconds * 1e6)
    return j.select("sequence", "symbol", "ts_event", "price",
                    *[F.when(fresh, F.col(c)).alias(c) for c in ("quote_ts", "bid_px", "ask_px")])


def trade_quote_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade with the latest quote of its symbol and venue within one second."""
    t = _ticks(spark, data_dir)
    return trade_quote_asof_frame(trades_of(t), quotes_of(t))


TRADE_QUOTE_ASOF_SQL = """
WITH t AS (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T'),
q AS (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'Q'),
m AS (
  SELECT t.sequence, t.symbol, t.ts_event, t.price,
    (SELECT arg_max((q.ts_event, q.bid_px, q.ask_px), (q.ts_event, q.sequence)) FROM q
     WHERE q.symbol = t.symbol AND q.publisher_id = t.publisher_id AND q.ts_event <= t.ts_event
       AND q.ts_event >= t.ts_event - INTERVAL 1 SECOND) AS qq
  FROM t)
SELECT sequence, symbol, ts_event, price, qq[1] AS quote_ts, qq[2] AS bid_px, qq[3] AS ask_px FROM m
"""


def previous_different_price(trades: DataFrame) -> DataFrame:
    """Attach ``prev_diff``: price of the latest earlier trade (same symbol) with a different price.

    Runs of equal prices are found inside each (symbol, slice); a run that
    starts a slice is completed from a per-slice summary (first price, last
    price, last local change) scanned over the symbol's slices with
    ``last(ignorenulls)``.  Exact, and no window holds more than one slice of
    a symbol's trades.
    """
    t = trades.withColumn("slice", time_slice("ts_event"))
    w = Window.partitionBy("symbol", "slice").orderBy("ts_event", "sequence")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    lagp = F.lag("price").over(w)
    t = t.withColumn("_chg", F.when(F.col("price") != lagp, lagp))
    t = t.withColumn("_local", F.last("_chg", ignorenulls=True).over(run))
    order = F.struct("ts_event", "sequence")
    summ = (t.groupBy("symbol", "slice")
            .agg(F.min_by("price", order).alias("_first"), F.max_by("price", order).alias("_last"),
                 F.max_by("_local", order).alias("_end_local")))
    hw = Window.partitionBy("symbol").orderBy("slice")
    prev_last = F.lag("_last").over(hw)
    summ = summ.withColumn(
        "_bval", F.coalesce(F.col("_end_local"), F.when(F.col("_first") != prev_last, prev_last)))
    summ = summ.withColumns({
        "_start": F.when(F.col("_first") != prev_last, prev_last).otherwise(
            F.last("_bval", ignorenulls=True).over(hw.rowsBetween(Window.unboundedPreceding, -1)))})
    t = t.join(summ.select("symbol", "slice", "_start"), ["symbol", "slice"], "left")
    return t.withColumn("prev_diff", F.coalesce("_local", "_start")).drop("_chg", "_local", "_start", "slice")


def signed_trades(trades: DataFrame, bbo: DataFrame) -> DataFrame:
    """Priced trades with the midpoint ``mid`` that stood before them and their ``direction``.

    A trade above the midpoint was started by a buyer, one below it by a
    seller; at the midpoint, or without one, the last price change decides.
    """
    t = trades.where(F.col("price").isNotNull()).withColumn("day", utc_date("ts_event"))
    j = asof_join(t, bbo.withColumn("day", utc_date("ts_event")), ["symbol", "day"], [F.col("ts_event"), F.col("sequence")],
                  [F.col("ts_event"), F.col("sequence")],
                  {"mid": (F.col("best_bid") + F.col("best_ask")) / 2.0},
                  bucket_left=time_slice("ts_event"), bucket_right=time_slice("ts_event"))
    j = previous_different_price(j)
    direction = (F.when(F.col("price") > F.col("mid"), "buy").when(F.col("price") < F.col("mid"), "sell")
                 .when(F.col("price") > F.col("prev_diff"), "buy")
                 .when(F.col("price") < F.col("prev_diff"), "sell"))
    return j.withColumn("direction", direction).drop("day", "prev_diff")


def classify_trades_frame(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Buyer/seller-initiated sign by the prevailing midpoint, else by the last price change."""
    t = trades.select("sequence", "symbol", "ts_event", "price")
    return signed_trades(t, bbo_frame(quotes)).select("sequence", "symbol", "ts_event", "price", "mid", "direction")


def classify_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-midpoint and tick-test trade signs.

    Trades and quotes are each de-duplicated once and written to the shared
    folder, because the as-of join and the consolidated quote both read them
    in more than one branch.
    """
    t = _ticks(spark, data_dir)
    return classify_trades_frame(materialize(trades_of(t), "trades"), materialize(quotes_of(t), "quotes"))


CLASSIFY_TRADES_SQL = f"""WITH {BBO_CTE},
t AS (SELECT * FROM (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T') WHERE price IS NOT NULL),
m AS (
  SELECT t.sequence, t.symbol, t.ts_event, t.price,
    (SELECT arg_max((b.best_bid + b.best_ask) / 2, (b.ts_event, b.sequence)) FROM bbo b
     WHERE b.symbol = t.symbol AND CAST(timezone('UTC', b.ts_event) AS DATE) = CAST(timezone('UTC', t.ts_event) AS DATE)
       AND (b.ts_event, b.sequence) < (t.ts_event, t.sequence)) AS mid,
    (SELECT arg_max(p.price, (p.ts_event, p.sequence)) FROM t p
     WHERE p.symbol = t.symbol AND (p.ts_event, p.sequence) < (t.ts_event, t.sequence) AND p.price <> t.price) AS prev_diff
  FROM t)
SELECT sequence, symbol, ts_event, price, mid,
  CASE WHEN price > mid THEN 'buy' WHEN price < mid THEN 'sell'
       WHEN price > prev_diff THEN 'buy' WHEN price < prev_diff THEN 'sell' END AS direction
FROM m
"""


# --------------------------------------------------------------------------- #
# Book depth from venue quotes
# --------------------------------------------------------------------------- #

def book_depth_frame(quotes: DataFrame, width_seconds: int = 60, levels: int = 5, venues: list[int] | None = None) -> DataFrame:
    """Resting size at the best price levels at each interval end.

    Each venue's latest quote (top of its book) standing at an interval's end
    on the same UTC day contributes its bid and ask size at its price; sizes
    at equal prices add up across venues, and the best ``levels`` prices per
    side are kept (level 1 = best).  Intervals are those in which the symbol
    quoted; a venue's quote carries over later intervals of the day.
    """
    venues = venues if venues is not None else _venues(quotes)
    q = quotes.withColumns({"day": utc_date("ts_event"), "interval_end": F.timestamp_micros(
        F.unix_micros(floor_timestamp("ts_event", width_seconds)) + width_seconds * 1_000_000)})
    last = (q.groupBy("symbol", "day", "interval_end", "publisher_id")
            .agg(F.max_by(F.struct("bid_px", "bid_sz", "ask_px", "ask_sz"),
                          F.struct("ts_event", "sequence")).alias("_q")))
    grid = q.select("symbol", "day", "interval_end").distinct().withColumn(
        "publisher_id", F.explode(F.array(*[F.lit(v) for v in venues])))
    cw = Window.partitionBy("symbol", "day", "publisher_id").orderBy("interval_end").rowsBetween(
        Window.unboundedPreceding, 0)
    st = (grid.join(last, ["symbol", "day", "interval_end", "publisher_id"], "left")
          .withColumn("_s", F.last("_q", ignorenulls=True).over(cw)).where(F.col("_s").isNotNull()))
    sides = st.select("symbol", "interval_end", F.explode(F.array(
        F.struct(F.lit("bid").alias("side"), F.col("_s.bid_px").alias("price"), F.col("_s.bid_sz").alias("size")),
        F.struct(F.lit("ask").alias("side"), F.col("_s.ask_px").alias("price"), F.col("_s.ask_sz").alias("size")),
    )).alias("_l")).select("symbol", "interval_end", "_l.*").where(F.col("price").isNotNull())
    agg = sides.groupBy("symbol", "interval_end", "side", "price").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n_venues"))
    rank_order = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    lw = Window.partitionBy("symbol", "interval_end", "side").orderBy(rank_order)
    return (agg.withColumn("level", F.row_number().over(lw)).where(F.col("level") <= levels)
            .select("symbol", "interval_end", "side", "level", "price", "size", "n_venues"))


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five price levels per side at each one-minute interval end."""
    ticks = _ticks(spark, data_dir)
    return book_depth_frame(quotes_of(ticks), venues=_venues(ticks.where(F.col("action") == "Q")))


# --------------------------------------------------------------------------- #
# Trade reports by sector from stored trades
# --------------------------------------------------------------------------- #

def trades_with_sector(trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Each trade with the sector of its ticker's latest panel row on or before its UTC date.

    An as-of join keyed by ticker, bucketed by month so that a busy symbol
    is split; the carry from earlier months keeps it exact.
    """
    t = trades.withColumn("_d", utc_date("ts_event"))
    s = daily.select(F.col("ticker").alias("symbol"), "date", sector_key("sector").alias("sector"))
    mb = lambda c: F.year(c) * 12 + F.month(c)
    j = asof_join(t, s, ["symbol"], [F.col("_d")], [F.col("date")], {"sector": F.col("sector")},
                  bucket_left=mb(F.col("_d")), bucket_right=mb(F.col("date")))
    return j.drop("_d")


def top_tickers_partition(spark: SparkSession, data_dir: str, sector: str = "FINANCIALS") -> DataFrame:
    """Store trades partitioned by sector, read one sector's partition and rank its tickers."""
    t = trades_with_sector(trades_of(_ticks(spark, data_dir)), read_table(spark, data_dir, "stock_daily"))
    path = new_output_dir(spark, "trades-by-sector")
    (t.select("symbol", "ts_event", "price", "size", "sector")
     .hint("rebalance", "sector").write.partitionBy("sector").parquet(path))
    part = spark.read.parquet(path).where(F.col("sector") == sector)
    return (part.groupBy("symbol")
            .agg(F.avg("price").alias("avg_price"), F.sum("size").alias("total_qty"),
                 F.count(F.lit(1)).alias("num_trades"))
            .orderBy(F.col("total_qty").desc()))


SECTOR_TRADES_CTE = """
t AS (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T'),
ts AS (
  SELECT t.*, (SELECT arg_max(upper(trim(s.sector)), s.date) FROM stock_daily s
               WHERE s.ticker = t.symbol AND s.date <= CAST(timezone('UTC', t.ts_event) AS DATE)) AS sector
  FROM t)"""

TOP_TICKERS_PARTITION_SQL = f"""WITH {SECTOR_TRADES_CTE}
SELECT symbol, avg(price) AS avg_price, sum(size) AS total_qty, count(*) AS num_trades
FROM ts WHERE sector = 'FINANCIALS' GROUP BY symbol ORDER BY total_qty DESC
"""


TRADE_CSV_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("volume", T.LongType())])


def large_trade_volume(spark: SparkSession, data_dir: str, min_volume: int = 1000) -> DataFrame:
    """Export trades as CSV, read back with a declared schema, total large-trade volume per ticker."""
    t = trades_of(_ticks(spark, data_dir)).select(
        utc_date("ts_event").alias("date"), F.col("symbol").alias("ticker"), "price",
        F.col("size").alias("volume"))
    csv_path = new_output_dir(spark, "trades-csv")
    write_csv(t, csv_path)
    big = read_csv(spark, csv_path, TRADE_CSV_SCHEMA).where(F.col("volume") > min_volume)
    out = big.groupBy("ticker").agg(F.sum("volume").alias("total_volume"))
    path = new_output_dir(spark, "large-trade-volume")
    out.write.parquet(path)
    return spark.read.parquet(path)


LARGE_TRADE_VOLUME_SQL = """
SELECT symbol AS ticker, sum(size) AS total_volume
FROM (SELECT DISTINCT ON (sequence) * FROM ticks WHERE action = 'T') WHERE size > 1000 GROUP BY symbol
"""


def sector_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sector trade statistics sorted by sector, written to Parquet and read back."""
    t = trades_with_sector(trades_of(_ticks(spark, data_dir)), read_table(spark, data_dir, "stock_daily"))
    out = (t.groupBy("sector")
           .agg(F.avg("price").alias("avg_price"), F.sum("size").alias("total_qty"),
                F.count(F.lit(1)).alias("num_trades"))
           .orderBy(F.col("sector").asc_nulls_last()))
    path = new_output_dir(spark, "sector-trade-stats")
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path).orderBy(F.col("sector").asc_nulls_last())


SECTOR_TRADE_STATS_SQL = f"""WITH {SECTOR_TRADES_CTE}
SELECT sector, avg(price) AS avg_price, sum(size) AS total_qty, count(*) AS num_trades
FROM ts GROUP BY sector ORDER BY sector ASC NULLS LAST
"""
