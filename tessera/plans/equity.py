"""Monthly security file, market indices, book and market equity, sorted
portfolios and the size, value and investment factors.

The jobs form one dependency chain:

    stock_daily + stock_events -> monthly_stock_file -> screen_universe
        -> market_index_returns, firm_market_equity -> book_to_market
        -> nyse_breakpoints -> size_value_portfolios -> smb_hml_factors
    fundamentals -> book_equity, financial_ratios, investment_portfolios

Frame-level functions (``*_frame``) take DataFrames so callers can reuse one
materialised input; the ``(spark, data_dir)`` functions read the tables.

Partitioning: every monthly step is keyed by the security (``permno``) or the
month.  Cross-sectional steps (breakpoints, portfolio returns) aggregate by
month or year, and their small per-period outputs are joined back with plain
equi-joins that adaptive execution broadcasts once their measured size is
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import compound, month_start
from ..operators.aggregates import weighted_mean_expr
from ..sources.store import materialize
from ..sources.tables import read_table

# Share codes of common stock, and the three main exchanges.
COMMON_SHARE_CODES = (10, 11)
MAIN_EXCHANGES = (1, 2, 3)
# Usable link types and primary-link markers of company-security links.
USABLE_LINK_TYPES = ("LU", "LC")
USABLE_LINK_PRIM = ("P", "C")
# Standard presentation of annual statements.
STANDARD_ROW = {"indfmt": "INDL", "datafmt": "STD", "popsrc": "D", "consol": "C"}
SIZE_VALUE_PORTFOLIOS = ("SL", "SM", "SH", "BL", "BM", "BH")


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------- #
# Monthly security file and the screened universe
# --------------------------------------------------------------------------- #

def delisting_returns(events: DataFrame) -> DataFrame:
    """One delisting return per security (repeated rows count once; latest date wins)."""
    d = (events.where((F.col("event") == "DELIST") & F.col("dlret").isNotNull())
         .select("permno", "exdt", "dlret").distinct())
    return d.groupBy("permno").agg(F.max_by("dlret", "exdt").alias("dlret"))


def monthly_stock_file_frame(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Month-end security file with compounded returns and delisting returns folded in.

    One aggregation by (permno, month) with map-side combining; the last
    row's attributes come from ``max`` of a struct led by the date.  The
    delisting return (a small per-security table) is applied in each
    security's last month, found with a window on ``permno``.
    """
    last = F.max(F.struct("date", "permco", "ticker", "shrcd", "exchcd", "shrout"))
    last_prc = F.max(F.when(F.col("prc").isNotNull(), F.struct("date", "prc")))
    m = (daily.groupBy("permno", month_start("date").alias("month"))
         .agg(last.alias("_last"), last_prc.alias("_lp"),
              compound("ret").alias("ret"), compound("retx").alias("retx")))
    m = m.select("permno", "month", "_last.date", "_last.permco", "_last.ticker", "_last.shrcd",
                 "_last.exchcd", "ret", "retx", F.abs(F.col("_lp.prc")).alias("prc"),
                 "_last.shrout")
    m = m.withColumn("me", F.col("prc") * F.col("shrout"))
    last_month = F.max("month").over(Window.partitionBy("permno"))
    m = m.join(delisting_returns(events), "permno", "left")
    folded = F.when(F.col("ret").isNull(), F.col("dlret")).otherwise(
        (1.0 + F.col("ret")) * (1.0 + F.col("dlret")) - 1.0)
    m = m.withColumn("ret", F.when((F.col("month") == last_month) & F.col("dlret").isNotNull(), folded)
                     .otherwise(F.col("ret")))
    return m.select("permno", "month", "date", "permco", "ticker", "shrcd", "exchcd",
                    "ret", "retx", "prc", "shrout", "me")


def monthly_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly security file, written once to the shared folder and read back.

    Jobs that feed the monthly file into several branches (market weights,
    firm equity, breakpoints, portfolio returns) read this small table
    instead of re-aggregating the daily panel in every branch; the write
    also cuts the lineage back to the daily data.
    """
    daily, events = _inputs(spark, data_dir, "stock_daily", "stock_events")
    return materialize(monthly_stock_file_frame(daily, events), "monthly-stock-file")


def monthly_stock_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly security file: month-end attributes, compounded returns, delisting returns, positive prices."""
    daily, events = _inputs(spark, data_dir, "stock_daily", "stock_events")
    return monthly_stock_file_frame(daily, events)


MONTHLY_CTE = """
msf_base AS (
  SELECT permno, date_trunc('month', date)::DATE AS month,
         max(date) AS date,
         arg_max(permco, date) AS permco, arg_max(ticker, date) AS ticker,
         arg_max(shrcd, date) AS shrcd, arg_max(exchcd, date) AS exchcd,
         arg_max(shrout, date) AS shrout,
         CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS ret,
         CASE WHEN count(retx) > 0 THEN product(1 + retx) - 1 END AS retx,
         abs(arg_max(prc, date) FILTER (WHERE prc IS NOT NULL)) AS prc
  FROM stock_daily GROUP BY 1, 2),
dl AS (
  SELECT permno, arg_max(dlret, exdt) AS dlret
  FROM (SELECT DISTINCT permno, exdt, dlret FROM stock_events WHERE event = 'DELIST' AND dlret IS NOT NULL)
  GROUP BY permno),
msf AS (
  SELECT b.permno, b.month, b.date, b.permco, b.ticker, b.shrcd, b.exchcd,
         CASE WHEN dl.dlret IS NOT NULL AND b.month = max(b.month) OVER (PARTITION BY b.permno)
              THEN CASE WHEN b.ret IS NULL THEN dl.dlret ELSE (1 + b.ret) * (1 + dl.dlret) - 1 END
              ELSE b.ret END AS ret,
         b.retx, b.prc, b.shrout, b.prc * b.shrout AS me
  FROM msf_base b LEFT JOIN dl ON b.permno = dl.permno)"""

MONTHLY_STOCK_FILE_SQL = f"WITH {MONTHLY_CTE}\nSELECT * FROM msf"


def screen_universe_frame(monthly: DataFrame) -> DataFrame:
    """Common shares on the main exchanges with a positive price and share count."""
    return (monthly.where(F.col("shrcd").isin(list(COMMON_SHARE_CODES))
                          & F.col("exchcd").isin(list(MAIN_EXCHANGES))
                          & (F.col("prc") > 0) & (F.col("shrout") > 0))
            .select("permno", "month", "permco", "exchcd", "ret", "retx", "me"))


def screen_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened monthly universe: common shares, main exchanges, valid price and shares."""
    return screen_universe_frame(monthly_stock_file(spark, data_dir))


SCREEN_CTE = MONTHLY_CTE + """,
scr AS (
  SELECT permno, month, permco, exchcd, ret, retx, me FROM msf
  WHERE shrcd IN (10, 11) AND exchcd IN (1, 2, 3) AND prc > 0 AND shrout > 0)"""

SCREEN_UNIVERSE_SQL = f"WITH {SCREEN_CTE}\nSELECT * FROM scr"


def with_prior_month(df: DataFrame, cols: dict[str, str], ids: str = "permno") -> DataFrame:
    """Attach values of the entity's row in the immediately preceding calendar month.

    ``cols`` maps source column to new name.  A gap month gives null.
    """
    w = Window.partitionBy(ids).orderBy("month")
    prev_is_adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    return df.withColumns({new: F.when(prev_is_adjacent, F.lag(src).over(w))
                           for src, new in cols.items()})


def market_index_frame(screen: DataFrame) -> DataFrame:
    """Equal- and value-weighted monthly market returns, weights = prior-month market value."""
    s = with_prior_month(screen, {"me": "w"})
    out = (s.groupBy("month")
           .agg(weighted_mean_expr("ret", "w").alias("vwret"),
                weighted_mean_expr("retx", "w").alias("vwretx"),
                F.avg("ret").alias("ewret"), F.avg("retx").alias("ewretx"),
                F.count("ret").alias("n_stocks")))
    return out.where(F.col("n_stocks") > 0)


def market_index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly equal- and value-weighted market returns, with and without dividends."""
    return market_index_frame(screen_universe(spark, data_dir))


WEIGHTED_CTE = SCREEN_CTE + """,
scrw AS (
  SELECT *, CASE WHEN lag(month) OVER (PARTITION BY permno ORDER BY month) = month - INTERVAL 1 MONTH
                 THEN lag(me) OVER (PARTITION BY permno ORDER BY month) END AS w
  FROM scr)"""

MARKET_CTE = WEIGHTED_CTE + """,
mkt AS (
  SELECT month,
    sum(CASE WHEN ret IS NOT NULL AND w IS NOT NULL THEN w * ret END)
      / NULLIF(sum(CASE WHEN ret IS NOT NULL AND w IS NOT NULL THEN w END), 0) AS vwret,
    sum(CASE WHEN retx IS NOT NULL AND w IS NOT NULL THEN w * retx END)
      / NULLIF(sum(CASE WHEN retx IS NOT NULL AND w IS NOT NULL THEN w END), 0) AS vwretx,
    avg(ret) AS ewret, avg(retx) AS ewretx, count(ret) AS n_stocks
  FROM scrw GROUP BY month HAVING count(ret) > 0)"""

MARKET_INDEX_RETURNS_SQL = f"WITH {MARKET_CTE}\nSELECT * FROM mkt"


# --------------------------------------------------------------------------- #
# Book equity, ratios, market equity and book-to-market
# --------------------------------------------------------------------------- #

def standard_statements(fund: DataFrame) -> DataFrame:
    """One standard statement per (gvkey, fyear): latest datadate, then largest total assets."""
    cond = None
    for k, v in STANDARD_ROW.items():
        c = F.col(k) == v
        cond = c if cond is None else cond & c
    w = Window.partitionBy("gvkey", "fyear").orderBy(F.col("datadate").desc(), F.col("at").desc_nulls_last())
    return (fund.where(cond).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def book_equity_expr() -> F.Column:
    se = F.coalesce(F.col("seq"), F.col("ceq") + F.col("pstk"), F.col("at") - F.col("lt"))
    ps = F.coalesce(F.col("pstkrv"), F.col("pstkl"), F.col("pstk"), F.lit(0.0))
    return se + F.coalesce(F.col("txditc"), F.lit(0.0)) - ps


def book_equity_frame(fund: DataFrame) -> DataFrame:
    """Shareholders' equity + deferred taxes - preferred stock, positive values only."""
    s = standard_statements(fund).withColumn("be", book_equity_expr())
    return s.where(F.col("be") > 0).select("gvkey", "fyear", "datadate", "be")


def book_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book equity per company and fiscal year from the standard annual statements."""
    return book_equity_frame(read_table(spark, data_dir, "fundamentals"))


STANDARD_CTE = """
std AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gvkey, fyear ORDER BY datadate DESC, "at" DESC NULLS LAST) AS rn
    FROM fundamentals WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C')
  WHERE rn = 1),
bec AS (
  SELECT gvkey, fyear, datadate,
         coalesce(seq, ceq + pstk, "at" - lt) + coalesce(txditc, 0) - coalesce(pstkrv, pstkl, pstk, 0) AS be
  FROM std),
be AS (SELECT * FROM bec WHERE be > 0)"""

BOOK_EQUITY_SQL = f"WITH {STANDARD_CTE}\nSELECT gvkey, fyear, datadate, be FROM be"


def financial_ratios_frame(fund: DataFrame) -> DataFrame:
    """Return on assets and equity on opening balances, leverage and payout."""
    s = standard_statements(fund).withColumn("_be", book_equity_expr())
    s = s.withColumn("_be", F.when(F.col("_be") > 0, F.col("_be")))
    w = Window.partitionBy("gvkey").orderBy("fyear")
    prev = F.lag("fyear").over(w) == F.col("fyear") - 1
    s = s.withColumns({"_at0": F.when(prev, F.lag("at").over(w)),
                       "_be0": F.when(prev, F.lag("_be").over(w))})

    def ratio(num, den):
        return F.when(F.col(num).isNotNull() & (F.col(den) > 0), F.col(num) / F.col(den))

    return s.select("gvkey", "fyear", ratio("ni", "_at0").alias("roa"), ratio("ni", "_be0").alias("roe"),
                    ratio("lt", "at").alias("leverage"), ratio("dvt", "ni").alias("payout"))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement ratios per company and fiscal year."""
    return financial_ratios_frame(read_table(spark, data_dir, "fundamentals"))


FINANCIAL_RATIOS_SQL = f"""WITH {STANDARD_CTE}
SELECT s.gvkey, s.fyear,
  CASE WHEN s.ni IS NOT NULL AND p.at > 0 THEN s.ni / p.at END AS roa,
  CASE WHEN s.ni IS NOT NULL AND pb.be > 0 THEN s.ni / pb.be END AS roe,
  CASE WHEN s.lt IS NOT NULL AND s.at > 0 THEN s.lt / s.at END AS leverage,
  CASE WHEN s.dvt IS NOT NULL AND s.ni > 0 THEN s.dvt / s.ni END AS payout
FROM std s
LEFT JOIN std p ON p.gvkey = s.gvkey AND p.fyear = s.fyear - 1
LEFT JOIN be pb ON pb.gvkey = s.gvkey AND pb.fyear = s.fyear - 1
"""


def firm_market_equity_frame(screen: DataFrame) -> DataFrame:
    """Company market equity summed over share classes, assigned to the largest class."""
    s = screen.where(F.col("me").isNotNull())
    return (s.groupBy("permco", "month")
            .agg(F.max_by("permno", F.struct(F.col("me"), -F.col("permno"))).alias("permno"),
                 F.sum("me").alias("me_firm"), F.count("me").alias("n_classes"))
            .select("permco", "month", "permno", "me_firm", "n_classes"))


def firm_market_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-level market equity per month."""
    return firm_market_equity_frame(screen_universe(spark, data_dir))


FME_CTE = MARKET_CTE + """,
fme AS (
  SELECT permco, month, arg_max(permno, (me, -permno)) AS permno, sum(me) AS me_firm, count(me) AS n_classes
  FROM scr WHERE me IS NOT NULL GROUP BY permco, month)"""

FIRM_MARKET_EQUITY_SQL = f"WITH {FME_CTE}\nSELECT * FROM fme"


def usable_links(links: DataFrame) -> DataFrame:
    return (links.where(F.col("linktype").isin(list(USABLE_LINK_TYPES))
                        & F.col("linkprim").isin(list(USABLE_LINK_PRIM))
                        & F.col("lpermno").isNotNull())
            .select("gvkey", F.col("lpermno").alias("permno"), "linkdt", "linkenddt"))


def linked_june(fme: DataFrame, links: DataFrame) -> DataFrame:
    """June rows of company market equity with every gvkey validly linked at the end of June.

    An interval join: equality on permno plus the validity range, so no
    nested loop is needed.
    """
    june = (fme.where(F.month("month") == 6)
            .select("permno", "permco", F.year("month").alias("year"), "me_firm"))
    eoj = F.make_date(F.col("year"), F.lit(6), F.lit(30))
    return (june.join(usable_links(links), "permno")
            .where((F.col("linkdt") <= eoj)
                   & (F.col("linkenddt").isNull() | (eoj <= F.col("linkenddt"))))
            .drop("linkdt", "linkenddt"))


def book_to_market_frame(fme: DataFrame, be: DataFrame, links: DataFrame) -> DataFrame:
    """Book-to-market each June: book equity of fiscal year t-1 over December t-1 market equity."""
    j = linked_june(fme, links)
    bev = be.select("gvkey", (F.col("fyear") + 1).alias("year"), "be")
    dec = (fme.where(F.month("month") == 12)
           .select("permco", (F.year("month") + 1).alias("year"), F.col("me_firm").alias("me_dec")))
    c = (j.join(bev, ["gvkey", "year"]).join(dec, ["permco", "year"])
         .where(F.col("me_dec") > 0))
    return (c.groupBy("permno", "year")
            .agg(F.min_by(F.struct("gvkey", "be", "me_dec"), "gvkey").alias("_p"))
            .select("permno", "year", "_p.gvkey", "_p.be", "_p.me_dec",
                    (F.col("_p.be") / F.col("_p.me_dec")).alias("bm")))


def book_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-to-market at each June through valid company-security links."""
    fund, links = _inputs(spark, data_dir, "fundamentals", "ccm_links")
    fme = firm_market_equity_frame(screen_universe_frame(monthly_file_table(spark, data_dir)))
    return book_to_market_frame(fme, book_equity_frame(fund), links)


BM_CTE = FME_CTE + "," + STANDARD_CTE + """,
lnk AS (
  SELECT f.permno, f.permco, year(f.month) AS year, f.me_firm, l.gvkey
  FROM fme f JOIN ccm_links l ON l.lpermno = f.permno
  WHERE month(f.month) = 6 AND l.linktype IN ('LU', 'LC') AND l.linkprim IN ('P', 'C')
    AND l.linkdt <= make_date(year(f.month), 6, 30)
    AND (l.linkenddt IS NULL OR make_date(year(f.month), 6, 30) <= l.linkenddt)),
bmc AS (
  SELECT lnk.permno, lnk.year, lnk.gvkey, be.be, d.me_firm AS me_dec
  FROM lnk JOIN be ON be.gvkey = lnk.gvkey AND be.fyear = lnk.year - 1
  JOIN fme d ON d.permco = lnk.permco AND d.month = make_date(lnk.year - 1, 12, 1)
  WHERE d.me_firm > 0),
bm AS (
  SELECT permno, year, arg_min(gvkey, gvkey) AS gvkey, arg_min(be, gvkey) AS be,
         arg_min(me_dec, gvkey) AS me_dec, arg_min(be, gvkey) / arg_min(me_dec, gvkey) AS bm
  FROM bmc GROUP BY permno, year)"""

BOOK_TO_MARKET_SQL = f"WITH {BM_CTE}\nSELECT * FROM bm"


# --------------------------------------------------------------------------- #
# Breakpoints and sorted portfolios
# --------------------------------------------------------------------------- #

def june_exchange(screen: DataFrame) -> DataFrame:
    return (screen.where(F.month("month") == 6)
            .select("permno", F.year("month").alias("year"), "exchcd"))


def nyse_breakpoints_frame(fme: DataFrame, bm: DataFrame, screen: DataFrame) -> DataFrame:
    """Median size and 30th/70th book-to-market percentiles over exchange-1 stocks each June."""
    june = (fme.where(F.month("month") == 6)
            .select("permno", F.year("month").alias("year"), "me_firm")
            .join(june_exchange(screen).where(F.col("exchcd") == 1), ["permno", "year"]))
    bmj = june.join(bm.where(F.col("bm") > 0).select("permno", "year", "bm"), ["permno", "year"], "left")
    return (bmj.groupBy("year")
            .agg(F.percentile("me_firm", 0.5).alias("size_median"),
                 F.percentile("bm", 0.3).alias("bm_p30"),
                 F.percentile("bm", 0.7).alias("bm_p70"),
                 F.count("me_firm").alias("n_size"), F.count("bm").alias("n_bm")))


def _bm_chain(spark: SparkSession, data_dir: str):
    fund, links = _inputs(spark, data_dir, "fundamentals", "ccm_links")
    screen = screen_universe_frame(monthly_file_table(spark, data_dir))
    fme = firm_market_equity_frame(screen)
    be = book_equity_frame(fund)
    bm = book_to_market_frame(fme, be, links)
    return screen, fme, bm, fund, links


def nyse_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly size and book-to-market breakpoints from exchange-1 stocks."""
    screen, fme, bm, _, _ = _bm_chain(spark, data_dir)
    return nyse_breakpoints_frame(fme, bm, screen)


BP_CTE = BM_CTE + """,
bpj AS (
  SELECT f.permno, year(f.month) AS year, f.me_firm, b.bm
  FROM fme f JOIN scr s ON s.permno = f.permno AND s.month = f.month AND s.exchcd = 1
  LEFT JOIN (SELECT * FROM bm WHERE bm > 0) b ON b.permno = f.permno AND b.year = year(f.month)
  WHERE month(f.month) = 6),
bp AS (
  SELECT year, quantile_cont(me_firm, 0.5) AS size_median, quantile_cont(bm, 0.3) AS bm_p30,
         quantile_cont(bm, 0.7) AS bm_p70, count(me_firm) AS n_size, count(bm) AS n_bm
  FROM bpj GROUP BY year)"""

NYSE_BREAKPOINTS_SQL = f"WITH {BP_CTE}\nSELECT * FROM bp"


def holding_year(month_col: str = "month") -> F.Column:
    """Formation year of the July-to-June holding period containing a month."""
    m = F.col(month_col)
    return F.when(F.month(m) >= 7, F.year(m)).otherwise(F.year(m) - 1)


def portfolio_returns(screen: DataFrame, labels: DataFrame) -> DataFrame:
    """Value-weighted monthly returns of labelled portfolios held July t to June t+1.

    ``labels`` has (permno, year, portfolio).  Members need a return and the
    prior calendar month's market value as weight.
    """
    s = with_prior_month(screen, {"me": "w"}).where(F.col("ret").isNotNull() & F.col("w").isNotNull())
    s = s.withColumn("year", holding_year())
    return (s.join(labels, ["permno", "year"])
            .groupBy("month", "portfolio")
            .agg(weighted_mean_expr("ret", "w").alias("ret"), F.count(F.lit(1)).alias("n_stocks")))


def size_value_labels(fme: DataFrame, bm: DataFrame, bp: DataFrame) -> DataFrame:
    june = (fme.where(F.month("month") == 6)
            .select("permno", F.year("month").alias("year"), "me_firm"))
    j = (june.join(bm.where(F.col("bm") > 0).select("permno", "year", "bm"), ["permno", "year"])
         .join(bp.where(F.col("size_median").isNotNull() & F.col("bm_p30").isNotNull()), "year"))
    size = F.when(F.col("me_firm") <= F.col("size_median"), "S").otherwise("B")
    value = (F.when(F.col("bm") <= F.col("bm_p30"), "L")
             .when(F.col("bm") > F.col("bm_p70"), "H").otherwise("M"))
    return j.select("permno", "year", F.concat(size, value).alias("portfolio"))


def size_value_portfolios_frame(screen, fme, bm) -> DataFrame:
    bp = nyse_breakpoints_frame(fme, bm, screen)
    return portfolio_returns(screen, size_value_labels(fme, bm, bp))


def size_value_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six value-weighted size/book-to-market portfolios, formed each June."""
    screen, fme, bm, _, _ = _bm_chain(spark, data_dir)
    return size_value_portfolios_frame(screen, fme, bm)


SV_CTE = BP_CTE + """,
svl AS (
  SELECT f.permno, year(f.month) AS year,
    (CASE WHEN f.me_firm <= bp.size_median THEN 'S' ELSE 'B' END) ||
    (CASE WHEN b.bm <= bp.bm_p30 THEN 'L' WHEN b.bm > bp.bm_p70 THEN 'H' ELSE 'M' END) AS portfolio
  FROM fme f JOIN bm b ON b.permno = f.permno AND b.year = year(f.month) AND b.bm > 0
  JOIN bp ON bp.year = year(f.month) AND bp.size_median IS NOT NULL AND bp.bm_p30 IS NOT NULL
  WHERE month(f.month) = 6),
svp AS (
  SELECT s.month, l.portfolio, sum(s.w * s.ret) / NULLIF(sum(s.w), 0) AS ret, count(*) AS n_stocks
  FROM scrw s JOIN svl l ON l.permno = s.permno
   AND l.year = CASE WHEN month(s.month) >= 7 THEN year(s.month) ELSE year(s.month) - 1 END
  WHERE s.ret IS NOT NULL AND s.w IS NOT NULL
  GROUP BY s.month, l.portfolio)"""

SIZE_VALUE_PORTFOLIOS_SQL = f"WITH {SV_CTE}\nSELECT * FROM svp"


def smb_hml_frame(portfolios: DataFrame) -> DataFrame:
    """SMB and HML from the six portfolios; months where all six have a return."""
    p = {name: F.max(F.when(F.col("portfolio") == name, F.col("ret"))) for name in SIZE_VALUE_PORTFOLIOS}
    wide = portfolios.groupBy("month").agg(*[e.alias(n) for n, e in p.items()])
    wide = wide.where(F.greatest(*[F.col(n).isNull() for n in SIZE_VALUE_PORTFOLIOS]) == F.lit(False))
    return wide.select(
        "month",
        ((F.col("SL") + F.col("SM") + F.col("SH")) / 3 - (F.col("BL") + F.col("BM") + F.col("BH")) / 3).alias("smb"),
        ((F.col("SH") + F.col("BH")) / 2 - (F.col("SL") + F.col("BL")) / 2).alias("hml"))


def smb_hml_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly size (SMB) and value (HML) factors."""
    return smb_hml_frame(size_value_portfolios(spark, data_dir))


FF_CTE = SV_CTE + """,
ffw AS (
  SELECT month,
    max(CASE WHEN portfolio = 'SL' THEN ret END) AS SL, max(CASE WHEN portfolio = 'SM' THEN ret END) AS SM,
    max(CASE WHEN portfolio = 'SH' THEN ret END) AS SH, max(CASE WHEN portfolio = 'BL' THEN ret END) AS BL,
    max(CASE WHEN portfolio = 'BM' THEN ret END) AS BM, max(CASE WHEN portfolio = 'BH' THEN ret END) AS BH
  FROM svp GROUP BY month),
ff AS (
  SELECT month, (SL + SM + SH) / 3 - (BL + BM + BH) / 3 AS smb, (SH + BH) / 2 - (SL + BL) / 2 AS hml
  FROM ffw WHERE SL IS NOT NULL AND SM IS NOT NULL AND SH IS NOT NULL
    AND BL IS NOT NULL AND BM IS NOT NULL AND BH IS NOT NULL)"""

SMB_HML_FACTORS_SQL = f"WITH {FF_CTE}\nSELECT * FROM ff"


def investment_portfolios_frame(screen, fme, bm, fund, links) -> DataFrame:
    """Size and asset-growth portfolios each June and the conservative-minus-aggressive factor."""
    std = standard_statements(fund).select("gvkey", "fyear", "at")
    a1 = std.select("gvkey", (F.col("fyear") + 1).alias("year"), F.col("at").alias("at1"))
    a2 = std.select("gvkey", (F.col("fyear") + 2).alias("year"), F.col("at").alias("at2"))
    inv = (a1.join(a2, ["gvkey", "year"]).where((F.col("at1") > 0) & (F.col("at2") > 0))
           .select("gvkey", "year", (F.col("at1") / F.col("at2") - 1).alias("inv")))
    linked = (linked_june(fme, links).join(inv, ["gvkey", "year"])
              .groupBy("permno", "year")
              .agg(F.min_by(F.struct("inv", "me_firm"), "gvkey").alias("_p"))
              .select("permno", "year", "_p.inv", "_p.me_firm"))
    ex1 = linked.join(june_exchange(screen).where(F.col("exchcd") == 1), ["permno", "year"])
    ibp = ex1.groupBy("year").agg(F.percentile("inv", 0.3).alias("inv_p30"),
                                  F.percentile("inv", 0.7).alias("inv_p70"))
    bp = nyse_breakpoints_frame(fme, bm, screen).where(F.col("size_median").isNotNull())
    lab = linked.join(ibp, "year").join(bp.select("year", "size_median"), "year")
    size = F.when(F.col("me_firm") <= F.col("size_median"), "S").otherwise("B")
    grp = (F.when(F.col("inv") <= F.col("inv_p30"), "C")
           .when(F.col("inv") > F.col("inv_p70"), "A").otherwise("N"))
    labels = lab.select("permno", "year", F.concat(size, grp).alias("portfolio"))
    pr = portfolio_returns(screen, labels)
    leg = lambda n: F.max(F.when(F.col("portfolio") == n, F.col("ret"))).over(Window.partitionBy("month"))
    cma = (leg("SC") + leg("BC")) / 2 - (leg("SA") + leg("BA")) / 2
    return pr.withColumn("cma", cma)


def investment_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size/asset-growth portfolios and the CMA factor."""
    screen, fme, bm, fund, links = _bm_chain(spark, data_dir)
    return investment_portfolios_frame(screen, fme, bm, fund, links)


INVESTMENT_PORTFOLIOS_SQL = f"""WITH {BP_CTE},
inv AS (
  SELECT a1.gvkey, a1.fyear + 1 AS year, a1.at / a2.at - 1 AS inv
  FROM std a1 JOIN std a2 ON a2.gvkey = a1.gvkey AND a2.fyear = a1.fyear - 1
  WHERE a1.at > 0 AND a2.at > 0),
il AS (
  SELECT lnk.permno, lnk.year, arg_min(inv.inv, lnk.gvkey) AS inv, arg_min(lnk.me_firm, lnk.gvkey) AS me_firm
  FROM lnk JOIN inv ON inv.gvkey = lnk.gvkey AND inv.year = lnk.year GROUP BY lnk.permno, lnk.year),
ibp AS (
  SELECT il.year, quantile_cont(inv, 0.3) AS p30, quantile_cont(inv, 0.7) AS p70
  FROM il JOIN scr s ON s.permno = il.permno AND s.month = make_date(il.year, 6, 1) AND s.exchcd = 1
  GROUP BY il.year),
ilab AS (
  SELECT il.permno, il.year,
    (CASE WHEN il.me_firm <= bp.size_median THEN 'S' ELSE 'B' END) ||
    (CASE WHEN il.inv <= ibp.p30 THEN 'C' WHEN il.inv > ibp.p70 THEN 'A' ELSE 'N' END) AS portfolio
  FROM il JOIN ibp ON ibp.year = il.year JOIN bp ON bp.year = il.year AND bp.size_median IS NOT NULL),
ip AS (
  SELECT s.month, l.portfolio, sum(s.w * s.ret) / NULLIF(sum(s.w), 0) AS ret, count(*) AS n_stocks
  FROM scrw s JOIN ilab l ON l.permno = s.permno
   AND l.year = CASE WHEN month(s.month) >= 7 THEN year(s.month) ELSE year(s.month) - 1 END
  WHERE s.ret IS NOT NULL AND s.w IS NOT NULL GROUP BY s.month, l.portfolio)
SELECT month, portfolio, ret, n_stocks,
  (max(CASE WHEN portfolio = 'SC' THEN ret END) OVER m + max(CASE WHEN portfolio = 'BC' THEN ret END) OVER m) / 2
  - (max(CASE WHEN portfolio = 'SA' THEN ret END) OVER m + max(CASE WHEN portfolio = 'BA' THEN ret END) OVER m) / 2
  AS cma
FROM ip WINDOW m AS (PARTITION BY month)
"""


QUINTILES = (0.2, 0.4, 0.6, 0.8)


def size_value_groups(fme: DataFrame, bm: DataFrame, screen: DataFrame, size_cuts=QUINTILES, value_cuts=QUINTILES) -> DataFrame:
    """(permno, year, size, value): groups from 1 by exchange-1 percentiles each June; a value on a cut is in the lower group."""
    june = fme.where(F.month("month") == 6).select("permno", F.year("month").alias("year"), "me_firm")
    valued = june.join(bm.where(F.col("bm") > 0).select("permno", "year", "bm"), ["permno", "year"], "left")
    cuts = (valued.join(june_exchange(screen).where(F.col("exchcd") == 1), ["permno", "year"]).groupBy("year")
            .agg(F.percentile("me_firm", list(size_cuts)).alias("_size"), F.percentile("bm", list(value_cuts)).alias("_value"))
            .where(F.col("_size").isNotNull() & F.col("_value").isNotNull()))

    def group(value: str, of: str) -> F.Column:
        return (F.size(F.filter(of, lambda cut: cut < F.col(value))) + 1).cast("int")

    return valued.where(F.col("bm").isNotNull()).join(cuts, "year").select(
        "permno", "year", group("me_firm", "_size").alias("size"), group("bm", "_value").alias("value"))


def size_value_grid_frame(screen: DataFrame, fme: DataFrame, bm: DataFrame, size_cuts=QUINTILES, value_cuts=QUINTILES) -> DataFrame:
    """Value- and equal-weighted monthly returns of independent size and value groups, held July to June."""
    s = with_prior_month(screen, {"me": "w"}).where(F.col("ret").isNotNull() & F.col("w").isNotNull())
    return (s.withColumn("year", holding_year()).join(size_value_groups(fme, bm, screen, size_cuts, value_cuts), ["permno", "year"])
            .groupBy("month", "size", "value")
            .agg(weighted_mean_expr("ret", "w").alias("ret"), F.avg("ret").alias("ret_equal"), F.count(F.lit(1)).alias("n_stocks")))


def size_value_25_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 portfolios of size and book-to-market quintiles."""
    screen, fme, bm, _, _ = _bm_chain(spark, data_dir)
    return size_value_grid_frame(screen, fme, bm)


SIZE_VALUE_25_SQL = f"""WITH {BP_CTE},
cuts AS (
  SELECT year, quantile_cont(me_firm, [0.2, 0.4, 0.6, 0.8]) AS s, quantile_cont(bm, [0.2, 0.4, 0.6, 0.8]) AS v
  FROM bpj GROUP BY year HAVING count(bm) > 0),
lab AS (
  SELECT f.permno, cuts.year,
    1 + (f.me_firm > s[1])::INT + (f.me_firm > s[2])::INT + (f.me_firm > s[3])::INT + (f.me_firm > s[4])::INT AS size,
    1 + (b.bm > v[1])::INT + (b.bm > v[2])::INT + (b.bm > v[3])::INT + (b.bm > v[4])::INT AS value
  FROM fme f JOIN bm b ON b.permno = f.permno AND b.year = year(f.month) AND b.bm > 0 JOIN cuts ON cuts.year = b.year
  WHERE month(f.month) = 6)
SELECT s.month, l.size, l.value, sum(s.w * s.ret) / NULLIF(sum(s.w), 0) AS ret, avg(s.ret) AS ret_equal, count(*) AS n_stocks
FROM scrw s JOIN lab l ON l.permno = s.permno
 AND l.year = CASE WHEN month(s.month) >= 7 THEN year(s.month) ELSE year(s.month) - 1 END
WHERE s.ret IS NOT NULL AND s.w IS NOT NULL GROUP BY s.month, l.size, l.value
"""
