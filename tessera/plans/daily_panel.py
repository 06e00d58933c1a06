"""Jobs over the daily security panel (``stock_daily``).

Sector reports, rolling statistics, calendar lags, cross-sectional ranks,
signals, rebased indices and long field histories.  Every job takes the
folder holding the input tables and returns a DataFrame; parameters have the
defaults a routine report would use.

Each ``*_SQL`` constant states the same result in plain SQL over the input
tables; the tests run it with DuckDB and compare.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import log_return, return_signal as _signal, sector_key
from ..operators.aggregates import group_stat_over, weighted_average as _wavg
from ..operators.windows import (average_rank as _avg_rank, calendar_dates, first_valid_rebase, rolling_mean,
                                 rolling_std, with_calendar_lags)
from ..sources.tables import read_table

DEFAULT_START = _dt.date(2020, 1, 1)


def stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_daily")


# --------------------------------------------------------------------------- #
# Sector reports
# --------------------------------------------------------------------------- #

def sector_monthly_volatility_frame(panel: DataFrame, start: _dt.date = DEFAULT_START,
                                    window: int = 20) -> DataFrame:
    """Monthly sector averages of log return and rolling volatility.

    The date filter comes first (and is pushed into the scan), so the rolling
    warm-up restarts at ``start``.  The rolling deviation is taken per ticker
    over the current and ``window - 1`` preceding rows, null until all of them
    exist with a return.  Two exchanges: one on ticker for the window, one on
    (sector, month) for the final aggregate, which is combined map-side first.
    """
    df = (panel.where(F.col("date") >= F.lit(start))
          .select("permno", "ticker", "date", "vol",
                  sector_key("sector").alias("sector"),
                  log_return("ret").alias("log_return")))
    df = df.withColumn("rolling_vol",
                       rolling_std("log_return", "ticker", ["date", "permno"], window))
    return (df.groupBy("sector", F.date_format("date", "yyyy-MM").alias("year_month"))
            .agg(F.avg("log_return").alias("avg_return"),
                 F.avg("rolling_vol").alias("avg_vol"),
                 F.sum("vol").cast("bigint").alias("total_volume"),
                 F.count(F.lit(1)).alias("count")))


def sector_monthly_volatility(spark: SparkSession, data_dir: str,
                              start: _dt.date = DEFAULT_START) -> DataFrame:
    """Flagship report: monthly average log return, rolling volatility, volume and row count per sector."""
    return sector_monthly_volatility_frame(stock_daily(spark, data_dir), start)


SECTOR_MONTHLY_VOLATILITY_SQL = """
WITH f AS (
  SELECT permno, ticker, date, vol, upper(trim(sector)) AS sector,
         CASE WHEN 1 + ret > 0 THEN ln(1 + ret) END AS log_return
  FROM stock_daily WHERE date >= DATE '2020-01-01'),
r AS (
  SELECT *, CASE WHEN count(log_return) OVER w = 20 THEN stddev_samp(log_return) OVER w END AS rolling_vol
  FROM f WINDOW w AS (PARTITION BY ticker ORDER BY date, permno ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT sector, strftime(date, '%Y-%m') AS year_month, avg(log_return) AS avg_return,
       avg(rolling_vol) AS avg_vol, CAST(sum(vol) AS BIGINT) AS total_volume, count(*) AS count
FROM r GROUP BY 1, 2
"""


def sector_log_returns(spark: SparkSession, data_dir: str, max_abs_return: float = 0.05) -> DataFrame:
    """Mean log return, volume and count per sector over quiet days, best sector first."""
    df = stock_daily(spark, data_dir).where(F.abs("ret") < max_abs_return)
    return (df.groupBy(sector_key("sector").alias("sector"))
            .agg(F.avg(log_return("ret")).alias("avg_log_return"),
                 F.sum("vol").cast("bigint").alias("total_volume"),
                 F.count("ticker").alias("count"))
            .orderBy(F.col("avg_log_return").desc_nulls_last()))


SECTOR_LOG_RETURNS_SQL = """
SELECT upper(trim(sector)) AS sector,
       avg(CASE WHEN 1 + ret > 0 THEN ln(1 + ret) END) AS avg_log_return,
       CAST(sum(vol) AS BIGINT) AS total_volume, count(ticker) AS count
FROM stock_daily WHERE abs(ret) < 0.05
GROUP BY 1 ORDER BY avg_log_return DESC NULLS LAST
"""


def ticker_summary(spark: SparkSession, data_dir: str,
                   sector: str = "Information Technology") -> DataFrame:
    """Mean return and total volume per ticker of one sector (case and edge spaces ignored)."""
    df = stock_daily(spark, data_dir).where(sector_key("sector") == sector.strip().upper())
    return (df.groupBy("ticker")
            .agg(F.avg("ret").alias("avg_return"),
                 F.sum("vol").cast("bigint").alias("total_volume")))


TICKER_SUMMARY_SQL = """
SELECT ticker, avg(ret) AS avg_return, CAST(sum(vol) AS BIGINT) AS total_volume
FROM stock_daily WHERE upper(trim(sector)) = 'INFORMATION TECHNOLOGY'
GROUP BY ticker
"""


# --------------------------------------------------------------------------- #
# Row-level windows
# --------------------------------------------------------------------------- #

def calendar_lagged_columns(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("ret", "prc"),
                            lags: int = 1) -> DataFrame:
    """Each security's values from the previous date of the table's own calendar."""
    df = stock_daily(spark, data_dir).select("permno", "date", *columns)
    return with_calendar_lags(df, list(columns), "permno", lags=lags, date_col="date")


CALENDAR_LAGGED_COLUMNS_SQL = """
WITH cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date
             FROM (SELECT DISTINCT date FROM stock_daily))
SELECT s.permno, s.date, s.ret, s.prc, p.ret AS L1_ret, p.prc AS L1_prc
FROM stock_daily s JOIN cal ON s.date = cal.date
LEFT JOIN stock_daily p ON p.permno = s.permno AND p.date = cal.prev_date
"""


def rolling_mean_std(spark: SparkSession, data_dir: str, window: int = 20,
                     fast: int = 5, slow: int = 20) -> DataFrame:
    """Rolling mean and deviation of daily returns and a fast/slow moving-average pair of price."""
    df = stock_daily(spark, data_dir).select("permno", "date", "ret", F.abs("prc").alias("aprc"))
    return df.select(
        "permno", "date",
        rolling_mean("ret", "permno", "date", window).alias("rolling_mean"),
        rolling_std("ret", "permno", "date", window).alias("rolling_std"),
        rolling_mean("aprc", "permno", "date", fast).alias("ma_fast"),
        rolling_mean("aprc", "permno", "date", slow).alias("ma_slow"),
    )


ROLLING_MEAN_STD_SQL = """
SELECT permno, date,
  CASE WHEN count(ret) OVER w20 = 20 THEN avg(ret) OVER w20 END AS rolling_mean,
  CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS rolling_std,
  CASE WHEN count(abs(prc)) OVER w5 = 5 THEN avg(abs(prc)) OVER w5 END AS ma_fast,
  CASE WHEN count(abs(prc)) OVER w20 = 20 THEN avg(abs(prc)) OVER w20 END AS ma_slow
FROM stock_daily
WINDOW w20 AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional volume rank per date, largest first, ties sharing their mean rank."""
    df = stock_daily(spark, data_dir).select("permno", "date", "vol")
    return df.withColumn("volume_rank", _avg_rank("vol", "date", descending=True))


AVERAGE_RANK_SQL = """
SELECT permno, date, vol,
  CASE WHEN vol IS NOT NULL THEN
    (rank() OVER (PARTITION BY date ORDER BY vol DESC NULLS LAST))
    + (count(*) OVER (PARTITION BY date, vol) - 1) / 2.0 END AS volume_rank
FROM stock_daily
"""


def group_mean_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's mean return (over all dates) on every row."""
    df = stock_daily(spark, data_dir).select("permno", "date", sector_key("sector").alias("sector"), "ret")
    return group_stat_over(df, "sector", {"sector_avg": F.avg("ret")}).drop("ret")


GROUP_MEAN_OVER_SQL = """
SELECT permno, date, upper(trim(sector)) AS sector,
       avg(ret) OVER (PARTITION BY upper(trim(sector))) AS sector_avg
FROM stock_daily
"""


def return_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong/weak up/down label of each daily return."""
    return stock_daily(spark, data_dir).select("permno", "date", "ret", _signal("ret").alias("signal"))


RETURN_SIGNAL_SQL = """
SELECT permno, date, ret,
  CASE WHEN ret > 0.01 THEN 'strong_up' WHEN ret > 0 THEN 'weak_up'
       WHEN ret > -0.01 THEN 'weak_down' ELSE 'strong_down' END AS signal
FROM stock_daily
"""


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-value-weighted average daily return per date."""
    df = stock_daily(spark, data_dir).select(
        "date", "ret", (F.abs("prc") * F.col("shrout")).alias("w"))
    return _wavg(df, "ret", "w", by="date", name="wavg")


WEIGHTED_AVERAGE_SQL = """
SELECT date,
  sum(CASE WHEN ret IS NOT NULL AND prc IS NOT NULL THEN abs(prc) * shrout * ret END)
  / NULLIF(sum(CASE WHEN ret IS NOT NULL AND prc IS NOT NULL THEN abs(prc) * shrout END), 0) AS wavg
FROM stock_daily GROUP BY date
"""


def rebase_index(spark: SparkSession, data_dir: str, base: float = 100.0) -> DataFrame:
    """Each security's price scaled to ``base`` at its first valid observation."""
    df = stock_daily(spark, data_dir).select("permno", "date", "prc")
    valid = F.when(F.col("prc") != 0, F.abs("prc"))
    return df.select("permno", "date",
                     first_valid_rebase(F.abs("prc"), valid, "permno", "date", base).alias("index_level"))


REBASE_INDEX_SQL = """
WITH b AS (SELECT permno, arg_min(abs(prc), date) AS base, min(date) AS base_date
           FROM stock_daily WHERE prc IS NOT NULL AND prc <> 0 GROUP BY permno)
SELECT s.permno, s.date,
  CASE WHEN s.prc IS NOT NULL AND s.date >= b.base_date THEN 100 * abs(s.prc) / b.base END AS index_level
FROM stock_daily s LEFT JOIN b ON s.permno = b.permno
"""


# --------------------------------------------------------------------------- #
# Field histories and latest values
# --------------------------------------------------------------------------- #

PANEL_FIELDS = ("prc", "ret", "vol", "shrout")


def _long_fields(df: DataFrame, ids: Sequence[str], fields: Sequence[str]) -> DataFrame:
    wide = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in fields])
    return wide.unpivot(list(ids), list(fields), "field", "value").where(F.col("value").isNotNull())


def field_history(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                  fields: Sequence[str] = PANEL_FIELDS,
                  start: _dt.date = _dt.date(2020, 1, 1),
                  end: _dt.date = _dt.date(2021, 12, 31)) -> DataFrame:
    """History of chosen fields for chosen tickers over an inclusive date range, as long rows.

    ``tickers=None`` keeps every ticker.  The ticker list is applied as an
    ``IN`` filter, which Parquet pushes down together with the date range.
    """
    df = stock_daily(spark, data_dir).where(F.col("date").between(F.lit(start), F.lit(end)))
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return _long_fields(df, ["ticker", "date"], fields)


FIELD_HISTORY_SQL = """
SELECT * FROM (
  UNPIVOT (SELECT ticker, date, CAST(prc AS DOUBLE) AS prc, CAST(ret AS DOUBLE) AS ret,
                  CAST(vol AS DOUBLE) AS vol, CAST(shrout AS DOUBLE) AS shrout
           FROM stock_daily WHERE date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31')
  ON prc, ret, vol, shrout INTO NAME field VALUE value)
WHERE value IS NOT NULL
"""


def latest_value(spark: SparkSession, data_dir: str, fields: Sequence[str] = PANEL_FIELDS) -> DataFrame:
    """Latest non-null value of each field per security and the date it was observed.

    ``max_by`` is an ordinary aggregate, so it is pre-combined map-side and a
    security with a very long history does not concentrate in one task.
    """
    longf = _long_fields(stock_daily(spark, data_dir), ["permno", "date"], fields)
    return (longf.groupBy("permno", "field")
            .agg(F.max_by("value", "date").alias("value"), F.max("date").alias("as_of")))


LATEST_VALUE_SQL = """
SELECT permno, field, arg_max(value, date) AS value, max(date) AS as_of
FROM (UNPIVOT (SELECT permno, date, CAST(prc AS DOUBLE) AS prc, CAST(ret AS DOUBLE) AS ret,
                      CAST(vol AS DOUBLE) AS vol, CAST(shrout AS DOUBLE) AS shrout FROM stock_daily)
      ON prc, ret, vol, shrout INTO NAME field VALUE value)
WHERE value IS NOT NULL GROUP BY permno, field
"""


def create_lagged_columns(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("ret", "prc"),
                          lags: int = 1) -> DataFrame:
    """Every row moved ``lags`` steps forward on the table's own calendar, as a table to join back later.

    Rows moved off the calendar keep a null date.  The calendar is broadcast:
    it has one row per trading day.
    """
    df = stock_daily(spark, data_dir).select("permno", "date", *columns)
    steps = calendar_dates(df, "date", -lags)
    return df.join(F.broadcast(steps), "date", "left").select(
        "permno", F.col("_cal_target").alias("date"), *[F.col(c).alias(f"L{lags}_{c}") for c in columns])


CREATE_LAGGED_COLUMNS_SQL = """
WITH cal AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM stock_daily))
SELECT s.permno, cal.next_date AS date, s.ret AS L1_ret, s.prc AS L1_prc FROM stock_daily s JOIN cal USING (date)
"""
