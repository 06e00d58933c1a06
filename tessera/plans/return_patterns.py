"""Patterns in stock returns: around announced distributions, a year after them,
by characteristics, and after last week's moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..sources.tables import read_table
from .characteristics import known_characteristics
from .equity import (COMMON_SHARE_CODES, MAIN_EXCHANGES, MARKET_CTE, book_equity_frame, book_to_market_frame,
                     firm_market_equity_frame, market_index_frame, monthly_file_table, screen_universe_frame)
from .events import DIST_CTE, distribution_events_frame, trading_day_numbers


def trading_calendar(daily: DataFrame) -> DataFrame:
    """(date, td_num): the panel's dates numbered from 1, one row per trading day."""
    return trading_day_numbers(daily, daily.select("date"))


# --------------------------------------------------------------------------- #
# Returns around announcements
# --------------------------------------------------------------------------- #

ANNOUNCED_TYPES = ("increase", "decrease", "special", "split")


def announcement_days(dist: DataFrame, events: DataFrame, daily: DataFrame) -> DataFrame:
    """(event_type, permno, distcd, exdt, day0): number of the first trading day at or after each announcement.

    Of several declaration dates of one distribution the earliest counts.
    Distributions never declared, or declared after the last trading day, are
    left out.
    """
    declared = (events.where(F.col("dclrdt").isNotNull()).groupBy("permno", "exdt", "distcd")
                .agg(F.date_sub(F.min("dclrdt"), 1).alias("date")))
    ev = dist.where(F.col("event_type").isin(*ANNOUNCED_TYPES)).join(declared, ["permno", "exdt", "distcd"])
    numbered = ev.join(trading_day_numbers(daily, declared), "date").withColumn("day0", F.col("td_num") + 1)
    days = trading_calendar(daily).select(F.col("td_num").alias("day0"))
    return numbered.join(days, "day0").select("event_type", "permno", "distcd", "exdt", "day0")


def event_study_frame(daily: DataFrame, announced: DataFrame, days: int = 10) -> DataFrame:
    """Mean return above the market's for every day from ``-days`` to ``days`` around events.

    Events (few) are spread over their days and joined with the panel on
    security and date, so the panel is shuffled once.
    """
    market = daily.groupBy("date").agg(F.avg("ret").alias("_mean"))
    calendar = trading_calendar(daily).join(market, "date")
    around = (announced.withColumn("day", F.explode(F.sequence(F.lit(-days), F.lit(days))))
              .withColumn("td_num", F.col("day0") + F.col("day")).join(calendar, "td_num")
              .select("event_type", "day", "permno", "date", "_mean"))
    per_day = (around.join(daily.where(F.col("ret").isNotNull()).select("permno", "date", "ret"), ["permno", "date"])
               .withColumn("_ab", F.col("ret") - F.col("_mean")).groupBy("event_type", "day")
               .agg(F.count("_ab").alias("n_events"), F.avg("_ab").alias("mean_abnormal"), F.stddev_samp("_ab").alias("_sd")))
    so_far = Window.partitionBy("event_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("event_type", "day", "n_events", "mean_abnormal",
                          F.when(F.col("_sd") > 0, F.col("mean_abnormal") / (F.col("_sd") / F.sqrt("n_events"))).alias("t_stat"),
                          F.sum("mean_abnormal").over(so_far).alias("cumulative"))


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average abnormal returns around announced dividend changes, special dividends and splits."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return event_study_frame(daily, announcement_days(distribution_events_frame(daily, events), events, daily))


EVENT_STUDY_SQL = f"""WITH {DIST_CTE},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM cal),
ann AS (
  SELECT d.permno, d.event_type, (SELECT min(n) FROM days WHERE days.date >= a.dclrdt) AS n0
  FROM dist d JOIN (SELECT permno, exdt, distcd, min(dclrdt) AS dclrdt FROM stock_events GROUP BY ALL) a
    ON a.permno = d.permno AND a.exdt = d.exdt AND a.distcd = d.distcd
  WHERE d.event_type IN ('increase', 'decrease', 'special', 'split') AND a.dclrdt IS NOT NULL),
ab AS (SELECT permno, n, ret - avg(ret) OVER (PARTITION BY date) AS ab FROM stock_daily JOIN days USING (date)),
e AS (
  SELECT event_type, CAST(ab.n - n0 AS INTEGER) AS day, count(ab) AS n_events, avg(ab) AS mean_abnormal, stddev_samp(ab) AS sd
  FROM ann JOIN ab ON ab.permno = ann.permno AND ab.n BETWEEN n0 - 10 AND n0 + 10 WHERE ab IS NOT NULL GROUP BY 1, 2)
SELECT event_type, day, n_events, mean_abnormal, CASE WHEN sd > 0 THEN mean_abnormal / (sd / sqrt(n_events)) END AS t_stat,
  sum(mean_abnormal) OVER (PARTITION BY event_type ORDER BY day) AS cumulative
FROM e
"""


# --------------------------------------------------------------------------- #
# Returns a year after a distribution
# --------------------------------------------------------------------------- #

def anniversary_portfolios_frame(monthly: DataFrame, dist: DataFrame, types=("increase", "special", "split")) -> DataFrame:
    """Equal-weighted returns of the stocks that made a distribution of a type twelve months before.

    Stocks must pass the universe screen at the end of the month before, so
    what is held is known in advance.  ``repeat_rate`` is the share that makes
    such a distribution again in the month itself.
    """
    screen = screen_universe_frame(monthly)
    ev = dist.where(F.col("event_type").isin(*types)).select("event_type", "permno", month_start("exdt").alias("month")).distinct()
    held = (ev.withColumn("month", F.add_months("month", 12))
            .join(screen.select("permno", F.add_months("month", 1).alias("month")), ["permno", "month"])
            .join(monthly.select("permno", "month", "ret"), ["permno", "month"])
            .join(ev.withColumn("_again", F.lit(1)), ["event_type", "permno", "month"], "left"))
    out = held.groupBy("event_type", "month").agg(F.count(F.lit(1)).alias("n_stocks"), F.avg("ret").alias("ret"),
                                                  (F.count("_again") / F.count(F.lit(1))).alias("repeat_rate"))
    return (out.join(market_index_frame(screen).select("month", "ewret"), "month", "left")
            .select("event_type", "month", "n_stocks", "ret", (F.col("ret") - F.col("ewret")).alias("excess"), "repeat_rate"))


def anniversary_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of stocks held because of a like distribution a year earlier."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return anniversary_portfolios_frame(monthly_file_table(spark, data_dir), distribution_events_frame(daily, events))


ANNIVERSARY_PORTFOLIOS_SQL = f"""WITH {MARKET_CTE}, {DIST_CTE},
ev AS (SELECT DISTINCT event_type, permno, date_trunc('month', exdt)::DATE AS month FROM dist
       WHERE event_type IN ('increase', 'special', 'split'))
SELECT ev.event_type, m.month, count(*) AS n_stocks, avg(m.ret) AS ret, avg(m.ret) - any_value(mkt.ewret) AS excess,
  count(again.permno) / count(*) AS repeat_rate
FROM ev JOIN msf m ON m.permno = ev.permno AND m.month = ev.month + INTERVAL 12 MONTH
JOIN scr ON scr.permno = m.permno AND scr.month = m.month - INTERVAL 1 MONTH
LEFT JOIN ev again ON again.permno = m.permno AND again.month = m.month AND again.event_type = ev.event_type
LEFT JOIN mkt ON mkt.month = m.month
GROUP BY ev.event_type, m.month
"""


# --------------------------------------------------------------------------- #
# Premia of characteristics
# --------------------------------------------------------------------------- #

def characteristic_premia_frame(screen: DataFrame, known: DataFrame, min_stocks: int = 5) -> DataFrame:
    """Mean monthly return premium of size, book-to-market and momentum, with its t-statistic.

    Each month's returns are regressed on the three characteristics known
    before it.  The slopes follow from that month's correlations, which are
    ordinary aggregates, so no month has to fit in one task.  A month whose
    characteristics are constant or move together has no slopes and is left out.
    """
    d = (screen.where(F.col("ret").isNotNull()).select("permno", "month", "ret").join(known, ["permno", "month"])
         .select("month", "ret", F.log("size").alias("size"), F.log("bm").alias("bm"), "mom").dropna())
    names = ["size", "bm", "mom"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:] + ["ret"]]
    m = (d.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *[F.covar_samp(a, b).alias(f"{a}_{b}") for a, b in pairs])
         .where(F.col("n") >= min_stocks))
    for x in names:
        m = m.where(F.col(f"{x}_{x}") > 1e-20)
    scale = lambda x: F.sqrt(f"{x}_{x}")
    r = {(a, b): F.col(f"{a}_{b}") / (scale(a) * scale(b)) for a, b in pairs if a != b and b != "ret"}
    m = m.select("month", *[(F.col(f"{x}_ret") / scale(x)).alias(f"y_{x}") for x in names], *[scale(x).alias(f"s_{x}") for x in names],
                 *[e.alias(f"{a}_{b}") for (a, b), e in r.items()])
    det = 1 + 2 * F.col("size_bm") * F.col("size_mom") * F.col("bm_mom") - F.col("size_bm") ** 2 - F.col("size_mom") ** 2 - F.col("bm_mom") ** 2
    corr = lambda a, b: F.col(f"{a}_{b}" if (a, b) in r else f"{b}_{a}")

    def slope(x: str, u: str, v: str):
        """Slope on ``x`` next to ``u`` and ``v``: its row of the inverse correlation matrix times the returns."""
        own = F.col(f"y_{x}") * (1 - corr(u, v) ** 2)
        others = sum(F.col(f"y_{a}") * (corr(x, b) * corr(u, v) - corr(x, a)) for a, b in ((u, v), (v, u)))
        return (own + others) / F.col("_det") / F.col(f"s_{x}")

    slopes = m.withColumn("_det", det).where(F.col("_det") > 1e-12).select(
        slope("size", "bm", "mom").alias("size"), slope("bm", "size", "mom").alias("bm"), slope("mom", "size", "bm").alias("mom"))
    total = slopes.agg(F.count(F.lit(1)).alias("n_months"),
                       *[f.alias(f"{k}_{x}") for x in names for k, f in (("mean", F.avg(x)), ("sd", F.stddev_samp(x)))])
    rows = F.array(*[F.struct(F.lit(x).alias("characteristic"), F.col(f"mean_{x}").alias("premium"),
                              F.when(F.col(f"sd_{x}") > 0, F.col(f"mean_{x}") / (F.col(f"sd_{x}") / F.sqrt("n_months"))).alias("t_stat"),
                              F.col("n_months")) for x in names])
    return total.select(F.inline(rows))


def characteristic_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premia of size, book-to-market and momentum from monthly cross-sectional regressions."""
    fund, links = read_table(spark, data_dir, "fundamentals"), read_table(spark, data_dir, "ccm_links")
    screen = screen_universe_frame(monthly_file_table(spark, data_dir))
    bm = book_to_market_frame(firm_market_equity_frame(screen), book_equity_frame(fund), links)
    return characteristic_premia_frame(screen, known_characteristics(screen, bm))


# --------------------------------------------------------------------------- #
# Reversal of last week's moves
# --------------------------------------------------------------------------- #

def reversal_returns_frame(daily: DataFrame, lags: int = 5) -> DataFrame:
    """Daily return of buying recent losers and selling recent winners.

    For each of the last ``lags`` trading days, stocks are held against their
    return of that day relative to the others, one unit long and one short;
    the result is the mean over the days.  A stock without a row on exactly
    that trading day is not held for it.
    """
    eligible = F.col("shrcd").isin(*COMMON_SHARE_CODES) & F.col("exchcd").isin(*MAIN_EXCHANGES)
    w = Window.partitionBy("permno").orderBy("td_num")
    moves = [f"x{k}" for k in range(1, lags + 1)]
    d = (daily.select("permno", "date", "ret", F.when(eligible, F.col("ret")).alias("_x")).join(trading_calendar(daily), "date")
         .withColumns({x: F.max("_x").over(w.rangeBetween(-k, -k)) for k, x in enumerate(moves, 1)})
         .where(F.col("ret").isNotNull()).select("date", "ret", *moves))
    # a day on which all moves are equal, or with a single stock, gives no portfolio
    means = d.groupBy("date").agg(*[F.when(F.min(x) < F.max(x), F.avg(x)).alias(f"m_{x}") for x in moves])
    d = d.join(means, "date").select("date", "ret", *[(F.col(x) - F.col(f"m_{x}")).alias(x) for x in moves])
    held = F.coalesce(*moves).isNotNull()
    out = d.groupBy("date").agg(F.count(F.when(held, 1)).alias("n_stocks"),
                                *[(-2.0 * F.sum(F.col(x) * F.col("ret")) / F.sum(F.abs(x))).alias(x) for x in moves])
    return out.where(F.col("n_stocks") > 0).select(
        "date", (sum(F.coalesce(x, F.lit(0.0)) for x in moves) / sum(F.col(x).isNotNull().cast("int") for x in moves)).alias("ret"), "n_stocks")


def reversal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of a market maker's strategy on the last five days' moves."""
    return reversal_returns_frame(read_table(spark, data_dir, "stock_daily"))


REVERSAL_RETURNS_SQL = """
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM stock_daily)),
d AS (SELECT * FROM stock_daily JOIN days USING (date) WHERE ret IS NOT NULL),
p AS (
  SELECT t.date, t.permno, t.n - s.n AS k, t.ret, s.ret AS x, s.ret - avg(s.ret) OVER (PARTITION BY t.date, t.n - s.n) AS e
  FROM d t JOIN d s ON s.permno = t.permno AND s.n BETWEEN t.n - 5 AND t.n - 1
  WHERE s.shrcd IN (10, 11) AND s.exchcd IN (1, 2, 3)),
l AS (SELECT date, k, -sum(e * ret) / (sum(abs(e)) / 2) AS ret FROM p GROUP BY date, k HAVING min(x) < max(x))
SELECT date, avg(l.ret) AS ret, any_value(n_stocks) AS n_stocks
FROM l JOIN (SELECT p.date, count(DISTINCT permno) AS n_stocks FROM p JOIN l USING (date, k) GROUP BY p.date) USING (date)
GROUP BY date
"""
