"""Monthly predictors of the market return, built from prices, distributions and company statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_index, month_start
from ..operators.aggregates import weighted_mean_expr
from ..sources.store import materialize
from ..sources.tables import read_table
from .equity import (BM_CTE, book_equity_frame, book_to_market_frame, firm_market_equity_frame, market_index_frame, monthly_stock_file_frame,
                     screen_universe_frame, standard_statements)
from .events import monthly_dividends


def market_variance(daily: DataFrame, screen: DataFrame) -> DataFrame:
    """(month, svar): the sum of squared daily market returns over the stocks screened in that month, weighted by the day before's market value."""
    w = Window.partitionBy("permno").orderBy("date")
    returns = daily.select("permno", "date", "ret", F.lag(F.abs("prc") * F.col("shrout")).over(w).alias("w"), month_start("date").alias("month"))
    days = returns.join(screen.select("permno", "month"), ["permno", "month"], "left_semi").groupBy("month", "date").agg(weighted_mean_expr("ret", "w").alias("r"))
    return days.groupBy("month").agg(F.sum(F.col("r") * F.col("r")).alias("svar"))


def fundamental_ratios(firms: DataFrame, fundamentals: DataFrame, links: DataFrame) -> DataFrame:
    """(month, bm, ep): book equity and net income of the year before the latest June, over the same companies' market equity.

    ``firms`` is company market equity by month, in thousands; statements are in millions.
    """
    values = book_to_market_frame(firms, book_equity_frame(fundamentals), links).select("permno", "year", "gvkey", "be")
    june = firms.where(F.month("month") == 6).select("permno", "permco", F.year("month").alias("year"))
    income = standard_statements(fundamentals).select("gvkey", (F.col("fyear") + 1).alias("year"), "ni")
    companies = values.join(june, ["permno", "year"]).join(income, ["gvkey", "year"], "left").select("permco", "year", "be", "ni")
    held = firms.select("permco", "month", "me_firm", (F.year("month") - (F.month("month") < 6).cast("int")).alias("year")).join(companies, ["permco", "year"])
    earning = F.when(F.col("ni").isNotNull(), F.col("me_firm"))
    return held.groupBy("month").agg(F.try_divide(1000.0 * F.sum("be"), F.sum("me_firm")).alias("bm"), F.try_divide(1000.0 * F.sum("ni"), F.sum(earning)).alias("ep"))


def market_predictors_frame(daily: DataFrame, events: DataFrame, fundamentals: DataFrame, links: DataFrame) -> DataFrame:
    """One row per month of the screened universe, from what is known by its end.

    ``dp`` and ``dy`` are the logarithms of twelve months' ordinary dividends
    over the market value now and a month ago, ``bm`` and ``ep`` book equity
    and earnings over market value, ``svar`` the variance of daily returns and
    ``ntis`` the share of the market value that twelve months of net issuance
    added.  A sum over twelve months counts a month without dividends as 0,
    and is null if it would need a month before the first.
    """
    screen = materialize(screen_universe_frame(monthly_stock_file_frame(daily, events)), "screened-universe")
    months = (screen.groupBy("month").agg(F.sum("me").alias("me"))
              .join(market_index_frame(screen).select("month", "vwretx"), "month", "left")
              .join(monthly_dividends(daily, events).select("month", "ordinary"), "month", "full"))
    # a market-wide series has one row per month, so these windows are small
    calendar = Window.orderBy(month_index("month"))
    year, before = calendar.rangeBetween(-11, 0), F.max("me").over(calendar.rangeBetween(-1, -1))
    first = F.min(F.when(F.col("me").isNotNull(), month_index("month"))).over(calendar.rowsBetween(Window.unboundedPreceding, 0))
    dividends = F.when(month_index("month") - 11 >= first, F.sum(F.coalesce("ordinary", F.lit(0.0))).over(year) / 1000.0)
    months = months.withColumns({"before": before, "dividends": dividends, "issued": F.col("me") - before * (1 + F.col("vwretx"))})
    issued = F.when(F.count("issued").over(year) == 12, F.sum("issued").over(year))
    log = lambda ratio: F.when(ratio > 0, F.ln(ratio))
    over = lambda value, base: F.try_divide(F.col(value), F.col(base))
    series = months.withColumn("ntis", F.try_divide(issued, "me")).where("me is not null")
    firms = firm_market_equity_frame(screen)
    return (series.join(fundamental_ratios(firms, fundamentals, links), "month", "left").join(market_variance(daily, screen), "month", "left")
            .select("month", log(over("dividends", "me")).alias("dp"), log(over("dividends", "before")).alias("dy"), "bm", "ep", "svar", "ntis"))


def market_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dividend, book and earnings ratios, stock variance and net issuance of the whole market."""
    return market_predictors_frame(*(read_table(spark, data_dir, t) for t in ("stock_daily", "stock_events", "fundamentals", "ccm_links")))


MARKET_PREDICTORS_SQL = f"""WITH {BM_CTE},
me AS (SELECT month, sum(me) AS me, year(month) * 12 + month(month) AS k FROM scr GROUP BY month),
div AS (
  SELECT year(exdt) * 12 + month(exdt) AS k, sum(divamt * shrout) AS d FROM (
    SELECT d.*, (SELECT arg_max(s.shrout, s.date) FROM stock_daily s WHERE s.permno = d.permno AND s.date <= d.exdt) AS shrout
    FROM (SELECT DISTINCT * FROM stock_events WHERE event = 'DIST' AND distcd BETWEEN 1000 AND 1999) d) GROUP BY 1),
flow AS (SELECT me.k, me.me - p.me * (1 + vwretx) AS issued FROM me JOIN me p ON p.k = me.k - 1 JOIN mkt ON mkt.month = me.month),
year_sums AS (
  SELECT me.month, me.k, me.me, p.me AS before,
    CASE WHEN me.k - 11 >= (SELECT min(k) FROM me) THEN coalesce((SELECT sum(d) FROM div WHERE div.k BETWEEN me.k - 11 AND me.k), 0) END AS d,
    (SELECT CASE WHEN count(issued) = 12 THEN sum(issued) END FROM flow WHERE flow.k BETWEEN me.k - 11 AND me.k) AS issued
  FROM me LEFT JOIN me p ON p.k = me.k - 1),
firms AS (
  SELECT f.month, bm.be, f.me_firm, std.ni FROM fme f
  JOIN fme j ON j.permco = f.permco AND j.month = make_date(year(f.month) - (month(f.month) < 6)::INT, 6, 1)
  JOIN bm ON bm.permno = j.permno AND bm.year = year(j.month) LEFT JOIN std ON std.gvkey = bm.gvkey AND std.fyear = bm.year - 1),
ratios AS (
  SELECT month, 1000 * sum(be) / sum(me_firm) AS bm, 1000 * sum(ni) / NULLIF(sum(CASE WHEN ni IS NOT NULL THEN me_firm END), 0) AS ep FROM firms GROUP BY month),
days AS (
  SELECT d.date, sum(d.ret * d.w) / sum(CASE WHEN d.ret IS NOT NULL THEN d.w END) AS r
  FROM (SELECT *, lag(abs(prc) * shrout) OVER (PARTITION BY permno ORDER BY date) AS w FROM stock_daily) d
  JOIN scr ON scr.permno = d.permno AND scr.month = date_trunc('month', d.date) GROUP BY d.date),
var AS (SELECT date_trunc('month', date)::DATE AS month, sum(r * r) AS svar FROM days GROUP BY 1)
SELECT y.month, CASE WHEN d > 0 THEN ln(d / me) END AS dp, CASE WHEN d > 0 THEN ln(d / before) END AS dy, r.bm, r.ep, var.svar, issued / me AS ntis
FROM year_sums y LEFT JOIN ratios r ON r.month = y.month LEFT JOIN var ON var.month = y.month
"""
