"""What trading costs: spreads paid on stock trades and the price bounce of corporate bonds.

Neither job windows a busy symbol or bond as a whole.  Trades meet quotes in
five-minute slices, and bond trades are ordered month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, utc_date
from ..operators.joins import asof_join
from ..sources.store import materialize
from ..sources.tables import read_table
from .bonds import CLEAN_CTE, UNI_CTE, clean_bond_trades_frame
from .ticks import BBO_CTE, CLASSIFY_TRADES_SQL, MAX_SEQUENCE, bbo_frame, quotes_of, signed_trades, time_slice, trades_of


def execution_costs_frame(trades: DataFrame, bbo: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """Effective spread per symbol and UTC day, split into realised spread and price impact.

    The effective spread is what a trade paid over the midpoint before it.
    The midpoint ``horizon_seconds`` later tells how much of that the market
    maker kept (realised) and how much the price moved (impact).  Means are
    weighted by traded value.  Trades without a side, a size or a later
    midpoint on their day are left out.
    """
    signed = (signed_trades(trades, bbo).where(F.col("direction").isNotNull() & (F.col("mid") > 0) & (F.col("size") > 0))
              .withColumns({"day": utc_date("ts_event"), "_until": F.timestamp_micros(F.unix_micros("ts_event") + horizon_seconds * 1_000_000)}))
    later = asof_join(signed, bbo.withColumn("day", utc_date("ts_event")), ["symbol", "day"],
                      [F.col("_until"), F.lit(MAX_SEQUENCE)], [F.col("ts_event"), F.col("sequence")],
                      {"later_mid": (F.col("best_bid") + F.col("best_ask")) / 2.0},
                      bucket_left=time_slice("_until"), bucket_right=time_slice("ts_event"))
    side = F.when(F.col("direction") == "buy", 2.0).otherwise(-2.0) / F.col("mid")
    value = F.col("price") * F.col("size")
    mean = lambda cost: F.try_divide(F.sum(side * cost * value), F.sum(value))
    return (later.where(F.col("later_mid").isNotNull()).groupBy("symbol", F.col("day").alias("date"))
            .agg(mean(F.col("price") - F.col("mid")).alias("effective"),
                 mean(F.col("price") - F.col("later_mid")).alias("realised"),
                 mean(F.col("later_mid") - F.col("mid")).alias("impact"), F.count(F.lit(1)).alias("n_trades")))


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What traders paid per symbol and day, with the midpoint five minutes later.

    The consolidated quote is written once, as trades look it up twice.
    """
    ticks = read_table(spark, data_dir, "ticks")
    quotes = materialize(quotes_of(ticks), "quotes")
    return execution_costs_frame(materialize(trades_of(ticks), "trades"), materialize(bbo_frame(quotes), "best-quotes"))


EXECUTION_COSTS_SQL = f"""WITH {BBO_CTE},
signed AS ({CLASSIFY_TRADES_SQL}),
sized AS (SELECT DISTINCT sequence, size FROM ticks WHERE action = 'T' AND size > 0),
c AS (
  SELECT s.symbol, CAST(timezone('UTC', s.ts_event) AS DATE) AS date, s.price, s.mid, s.price * z.size AS value,
    CASE direction WHEN 'buy' THEN 1 ELSE -1 END AS d,
    (SELECT arg_max((b.best_bid + b.best_ask) / 2, (b.ts_event, b.sequence)) FROM bbo b
     WHERE b.symbol = s.symbol AND CAST(timezone('UTC', b.ts_event) AS DATE) = CAST(timezone('UTC', s.ts_event) AS DATE)
       AND b.ts_event <= s.ts_event + INTERVAL 5 MINUTE) AS later
  FROM signed s JOIN sized z ON z.sequence = s.sequence WHERE s.mid > 0 AND s.direction IS NOT NULL)
SELECT symbol, date, sum(2 * d * (price - mid) / mid * value) / sum(value) AS effective,
  sum(2 * d * (price - later) / mid * value) / sum(value) AS realised,
  sum(2 * d * (later - mid) / mid * value) / sum(value) AS impact, count(*) AS n_trades
FROM c WHERE later IS NOT NULL GROUP BY symbol, date
"""


def with_two_previous(trades: DataFrame) -> DataFrame:
    """Attach the log prices of a bond's two previous trades of the same month, ``_p1`` and ``_p2``.

    Trades without a bond or a date have no place in the order and are left out.
    """
    order = Window.partitionBy("bond_id", "month").orderBy("trd_exctn_dt", "exctn_time", "msg_id")
    return (trades.dropna(subset=["bond_id", "month", "trd_exctn_dt"])
            .withColumns({"_p1": F.lag("logp").over(order), "_p2": F.lag("logp", 2).over(order)}))


def bond_illiquidity_frame(clean: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Monthly illiquidity per bond: minus the covariance of successive price changes, in percent.

    Prices that bounce between bid and ask make it positive; ``spread`` is the
    bid-ask spread that would cause the bounce.  Bond-months with fewer than
    ``min_pairs`` pairs of changes are too thin to measure.
    """
    t = clean.where(F.col("price") > 0).select(
        "bond_id", month_start("trd_exctn_dt").alias("month"), "trd_exctn_dt", "exctn_time", "msg_id",
        (100.0 * F.log("price")).alias("logp"))
    change, before = F.col("logp") - F.col("_p1"), F.col("_p1") - F.col("_p2")
    g = (with_two_previous(t).where(F.col("_p2").isNotNull()).groupBy("bond_id", "month")
         .agg(F.count(F.lit(1)).alias("n_pairs"), (-F.covar_samp(before, change)).alias("gamma"))
         .where(F.col("n_pairs") >= min_pairs))
    return g.withColumns({"spread": F.when(F.col("gamma") >= 0, 2.0 * F.sqrt("gamma")),
                          "market_gamma": F.percentile("gamma", 0.5).over(Window.partitionBy("month"))})


def bond_illiquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illiquidity of every corporate bond and month from its cleaned trades, with the market's median."""
    return bond_illiquidity_frame(clean_bond_trades_frame(read_table(spark, data_dir, "bond_trades"), read_table(spark, data_dir, "bond_issues")))


BOND_ILLIQUIDITY_SQL = f"""WITH {UNI_CTE}, {CLEAN_CTE},
d AS (
  SELECT bond_id, date_trunc('month', trd_exctn_dt)::DATE AS month, trd_exctn_dt, exctn_time, msg_id,
    100 * ln(price) - lag(100 * ln(price)) OVER (PARTITION BY bond_id, date_trunc('month', trd_exctn_dt)
                                                 ORDER BY trd_exctn_dt, exctn_time, msg_id) AS change
  FROM clean WHERE price > 0),
p AS (SELECT *, lead(change) OVER (PARTITION BY bond_id, month ORDER BY trd_exctn_dt, exctn_time, msg_id) AS next FROM d),
g AS (SELECT bond_id, month, count(*) AS n_pairs, -covar_samp(change, next) AS gamma
      FROM p WHERE change IS NOT NULL AND next IS NOT NULL GROUP BY bond_id, month HAVING count(*) >= 10)
SELECT *, CASE WHEN gamma >= 0 THEN 2 * sqrt(gamma) END AS spread, median(gamma) OVER (PARTITION BY month) AS market_gamma FROM g
"""
