"""Dividend and distribution event panels: event classification, recurrence
hazards, market-wide dividend aggregates, daily dividend growth and a
proportional-hazards model of dividend increases.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_index, month_start
from ..operators.joins import asof_join
from ..sources.tables import read_table
from ..sources.store import materialize
from .equity import MONTHLY_CTE, SCREEN_CTE, monthly_file_table, monthly_stock_file_frame, screen_universe_frame

ORDINARY_QUARTERLY = 1232
SPECIAL_CASH = 1272
INCREASE_THRESHOLD = 1.05
INCREASE_GAP_DAYS = (20, 90)


def distributions(events: DataFrame) -> DataFrame:
    """Distinct distribution rows."""
    return events.where(F.col("event") == "DIST").distinct()


def trading_day_numbers(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Map dates to the count of trading days on or before them.

    The trading calendar (distinct panel dates) and the looked-up dates are
    both bounded by the number of calendar days, so the single ordered pass
    over their union is small.
    """
    cal = daily.select("date").distinct().withColumn("_td", F.lit(1))
    q = dates.select(F.col("date")).distinct().withColumn("_td", F.lit(0))
    u = cal.unionByName(q).groupBy("date").agg(F.max("_td").alias("_td"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return u.select("date", F.sum("_td").over(w).alias("td_num"))


def distribution_events_frame(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Classify distributions: dividend increases, decreases, regular, specials, splits, other."""
    d = (distributions(events).groupBy("permno", "exdt", "distcd").agg(F.max("divamt").alias("divamt")))
    tdn = trading_day_numbers(daily, d.select(F.col("exdt").alias("date")))
    d = d.join(F.broadcast(tdn.withColumnRenamed("date", "exdt")), "exdt", "left")
    reg = d.where(F.col("distcd") == ORDINARY_QUARTERLY)
    w = Window.partitionBy("permno").orderBy("exdt")
    reg = reg.withColumns({"_pamt": F.lag("divamt").over(w), "_ptd": F.lag("td_num").over(w)})
    gap = F.col("td_num") - F.col("_ptd")
    kind = (F.when(F.col("_pamt").isNull(), "regular")
            .when((F.col("divamt") >= INCREASE_THRESHOLD * F.col("_pamt"))
                  & gap.between(*INCREASE_GAP_DAYS), "increase")
            .when(F.col("divamt") < F.col("_pamt"), "decrease").otherwise("regular"))
    reg = reg.select("permno", "exdt", "distcd", "divamt", kind.alias("event_type"),
                     gap.cast("int").alias("days_since_prev"))
    other = d.where(F.col("distcd") != ORDINARY_QUARTERLY).select(
        "permno", "exdt", "distcd", "divamt",
        F.when(F.col("distcd") == SPECIAL_CASH, "special")
        .when((F.col("distcd") >= 5000) & (F.col("distcd") <= 5999), "split").otherwise("other").alias("event_type"),
        F.lit(None).cast("int").alias("days_since_prev"))
    nulls = d.where(F.col("distcd").isNull()).select(
        "permno", "exdt", "distcd", "divamt", F.lit("other").alias("event_type"),
        F.lit(None).cast("int").alias("days_since_prev"))
    return reg.unionByName(other).unionByName(nulls)


def distribution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified distribution events."""
    return distribution_events_frame(read_table(spark, data_dir, "stock_daily"),
                                     read_table(spark, data_dir, "stock_events"))


DIST_CTE = """
de AS (SELECT permno, exdt, distcd, max(divamt) AS divamt
       FROM (SELECT DISTINCT * FROM stock_events WHERE event = 'DIST') GROUP BY permno, exdt, distcd),
cal AS (SELECT DISTINCT date FROM stock_daily),
dn AS (SELECT de.*, (SELECT count(*) FROM cal WHERE cal.date <= de.exdt) AS td FROM de),
dr AS (SELECT *, lag(divamt) OVER w AS pamt, lag(td) OVER w AS ptd
       FROM dn WHERE distcd = 1232 WINDOW w AS (PARTITION BY permno ORDER BY exdt)),
dist AS (
  SELECT permno, exdt, distcd, divamt,
    CASE WHEN pamt IS NULL THEN 'regular'
         WHEN divamt >= 1.05 * pamt AND td - ptd BETWEEN 20 AND 90 THEN 'increase'
         WHEN divamt < pamt THEN 'decrease' ELSE 'regular' END AS event_type,
    CAST(td - ptd AS INTEGER) AS days_since_prev
  FROM dr
  UNION ALL
  SELECT permno, exdt, distcd, divamt,
    CASE WHEN distcd = 1272 THEN 'special' WHEN distcd BETWEEN 5000 AND 5999 THEN 'split' ELSE 'other' END,
    NULL
  FROM dn WHERE distcd IS DISTINCT FROM 1232)"""

DISTRIBUTION_EVENTS_SQL = f"WITH {DIST_CTE}\nSELECT * FROM dist"


def event_recurrence_frame(monthly: DataFrame, dist: DataFrame) -> DataFrame:
    """Hazard of a dividend increase by months since the previous one."""
    ev = (dist.where(F.col("event_type") == "increase")
          .select("permno", month_start("exdt").alias("month")).distinct().withColumn("_ev", F.lit(1)))
    panel = monthly.select("permno", "month").withColumn("_p", F.lit(1))
    u = (panel.unionByName(ev, allowMissingColumns=True)
         .groupBy("permno", "month").agg(F.max("_p").alias("_p"), F.max("_ev").alias("_ev")))
    w = Window.partitionBy("permno").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_last", F.last(F.when(F.col("_ev") == 1, F.col("month")), ignorenulls=True).over(w))
    risk = u.where((F.col("_p") == 1) & F.col("_last").isNotNull()).withColumn(
        "elapsed", (month_index("month") - month_index("_last")).cast("int"))
    return (risk.groupBy("elapsed")
            .agg(F.count(F.lit(1)).alias("at_risk"), F.count(F.col("_ev")).alias("events"))
            .withColumn("hazard", F.col("events") / F.col("at_risk")))


def event_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend-increase hazard by months since the previous increase."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    return event_recurrence_frame(monthly_stock_file_frame(daily, events),
                                  distribution_events_frame(daily, events))


EVENT_RECURRENCE_SQL = f"""WITH {MONTHLY_CTE}, {DIST_CTE},
ev AS (SELECT DISTINCT permno, date_trunc('month', exdt)::DATE AS month FROM dist WHERE event_type = 'increase'),
u AS (
  SELECT permno, month, max(p) AS p, max(e) AS e FROM (
    SELECT permno, month, 1 AS p, NULL AS e FROM msf UNION ALL SELECT permno, month, NULL, 1 FROM ev)
  GROUP BY permno, month),
l AS (
  SELECT *, last(CASE WHEN e = 1 THEN month END IGNORE NULLS) OVER (PARTITION BY permno ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lastm
  FROM u)
SELECT CAST((year(month) * 12 + month(month)) - (year(lastm) * 12 + month(lastm)) AS INTEGER) AS elapsed,
       count(*) AS at_risk, count(e) AS events, count(e) / count(*) AS hazard
FROM l WHERE p = 1 AND lastm IS NOT NULL GROUP BY 1
"""


def monthly_dividends(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Market-wide distributions in dollars by type (ordinary, liquidation, merger) for every month with any."""
    d = distributions(events)
    mb = lambda c: F.year(c) * 12 + F.month(c)
    j = asof_join(d, daily.select("permno", "date", "shrout"), ["permno"], [F.col("exdt")], [F.col("date")],
                  {"shrout": F.col("shrout")}, bucket_left=mb(F.col("exdt")), bucket_right=mb(F.col("date")),
                  prefix="_")
    dollars = F.col("divamt") * F.col("_shrout") * 1000.0
    cd = F.col("distcd")
    liq = (cd >= 2000) & (cd <= 2999) & ((cd % 10 == 2) | (cd % 10 == 8))
    return (j.groupBy(month_start("exdt").alias("month"))
            .agg(F.sum(F.when((cd >= 1000) & (cd <= 1999), dollars)).alias("ordinary"),
                 F.sum(F.when(liq, dollars)).alias("liquidation"),
                 F.sum(F.when((cd >= 3000) & (cd <= 3400), dollars)).alias("merger")))


def aggregate_dividends_frame(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Market-wide dividend dollars by type each month, trailing yield and yearly growth."""
    m = monthly_dividends(daily, events)
    # one row per month: a market-wide series, so the window below is small
    mi = month_index("month")
    w = Window.orderBy(mi)
    s12 = F.sum(F.coalesce("ordinary", F.lit(0.0))).over(w.rangeBetween(-11, 0))
    s12_prev = F.sum(F.coalesce("ordinary", F.lit(0.0))).over(w.rangeBetween(-23, -12))
    m = m.withColumns({"_s12": s12, "_s12p": s12_prev, "_n12p": F.count(F.lit(1)).over(w.rangeBetween(-23, -12))})
    cap = (screen_universe_frame(monthly_stock_file_frame(daily, events))
           .groupBy("month").agg((F.sum("me") * 1000.0).alias("_cap")))
    m = m.join(cap, "month", "left")
    return m.select("month", "ordinary", "liquidation", "merger",
                    F.try_divide(F.col("_s12"), F.col("_cap")).alias("yield12"),
                    F.when(F.col("_n12p") > 0, F.try_divide(F.col("_s12"), F.col("_s12p")) - 1.0).alias("growth12"))


def aggregate_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dividend cash by type, trailing yield and growth."""
    return aggregate_dividends_frame(read_table(spark, data_dir, "stock_daily"),
                                     read_table(spark, data_dir, "stock_events"))


def daily_dividend_growth_frame(events: DataFrame) -> DataFrame:
    """Dividends announced each day over the same firms' dividends four quarters earlier."""
    reg = distributions(events).where(F.col("distcd") == ORDINARY_QUARTERLY)
    q = lambda c: F.year(c) * 4 + F.quarter(c)
    ann = reg.where(F.col("dclrdt").isNotNull())
    per_firm = ann.groupBy("dclrdt", "permno").agg(F.sum("divamt").alias("_num"))
    base = reg.groupBy("permno", q("exdt").alias("_q")).agg(F.sum("divamt").alias("_den"))
    j = per_firm.withColumn("_q", q("dclrdt") - 4).join(base, ["permno", "_q"], "left")
    out = j.groupBy("dclrdt").agg(F.countDistinct("permno").alias("n_firms"), F.sum("_num").alias("numer"),
                                  F.sum("_den").alias("denom"))
    return out.withColumn("growth", F.try_divide(F.col("numer"), F.col("denom")))


def daily_dividend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily announced-dividend growth against the same firms a year earlier."""
    return daily_dividend_growth_frame(read_table(spark, data_dir, "stock_events"))


DAILY_DIVIDEND_GROWTH_SQL = """
WITH reg AS (SELECT DISTINCT * FROM stock_events WHERE event = 'DIST' AND distcd = 1232),
pf AS (SELECT dclrdt, permno, sum(divamt) AS num FROM reg WHERE dclrdt IS NOT NULL GROUP BY ALL),
b AS (SELECT permno, year(exdt) * 4 + quarter(exdt) AS q, sum(divamt) AS den FROM reg GROUP BY ALL),
j AS (SELECT pf.*, b.den FROM pf LEFT JOIN b ON b.permno = pf.permno
        AND b.q = year(pf.dclrdt) * 4 + quarter(pf.dclrdt) - 4)
SELECT dclrdt, count(DISTINCT permno) AS n_firms, sum(num) AS numer, sum(den) AS denom,
       sum(num) / NULLIF(sum(den), 0) AS growth
FROM j GROUP BY dclrdt
"""


AGGREGATE_DIVIDENDS_SQL = f"""WITH {SCREEN_CTE},
d AS (SELECT DISTINCT * FROM stock_events WHERE event = 'DIST'),
j AS (SELECT d.*, (SELECT arg_max(s.shrout, s.date) FROM stock_daily s
                   WHERE s.permno = d.permno AND s.date <= d.exdt) AS shrout FROM d),
m AS (
  SELECT date_trunc('month', exdt)::DATE AS month,
    sum(CASE WHEN distcd BETWEEN 1000 AND 1999 THEN divamt * shrout * 1000 END) AS ordinary,
    sum(CASE WHEN distcd BETWEEN 2000 AND 2999 AND distcd % 10 IN (2, 8) THEN divamt * shrout * 1000 END) AS liquidation,
    sum(CASE WHEN distcd BETWEEN 3000 AND 3400 THEN divamt * shrout * 1000 END) AS merger
  FROM j GROUP BY 1),
mi AS (SELECT *, year(month) * 12 + month(month) AS k FROM m),
s AS (
  SELECT mi.*,
    (SELECT sum(coalesce(ordinary, 0)) FROM mi x WHERE x.k BETWEEN mi.k - 11 AND mi.k) AS s12,
    (SELECT sum(coalesce(ordinary, 0)) FROM mi x WHERE x.k BETWEEN mi.k - 23 AND mi.k - 12) AS s12p,
    (SELECT count(*) FROM mi x WHERE x.k BETWEEN mi.k - 23 AND mi.k - 12) AS n12p
  FROM mi),
cap AS (SELECT month, sum(me) * 1000 AS cap FROM scr GROUP BY month)
SELECT s.month, ordinary, liquidation, merger, s12 / NULLIF(cap.cap, 0) AS yield12,
  CASE WHEN n12p > 0 THEN s12 / NULLIF(s12p, 0) - 1 END AS growth12
FROM s LEFT JOIN cap ON cap.month = s.month
"""


# --------------------------------------------------------------------------- #
# Proportional hazards model of dividend increases
# --------------------------------------------------------------------------- #

def hazard_panel(monthly: DataFrame, dist: DataFrame, events: DataFrame) -> DataFrame:
    """Security-months at risk with covariates and the event indicator.

    Duration is months since the previous increase (or since the security's
    first month); covariates are the trailing 12-month return and the
    trailing dividend yield, both known at the start of the month.
    """
    from .characteristics import trailing_dividend_yield_frame
    ev = (dist.where(F.col("event_type") == "increase")
          .select("permno", month_start("exdt").alias("month")).distinct().withColumn("event", F.lit(1)))
    dy = trailing_dividend_yield_frame(monthly, events).select("permno", "month", "dy")
    m = (monthly.select("permno", "month", "ret").join(dy, ["permno", "month"], "left")
         .join(ev, ["permno", "month"], "left").withColumn("event", F.coalesce("event", F.lit(0))))
    w = Window.partitionBy("permno").orderBy(month_index("month"))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumns({
        "_start": F.coalesce(F.last(F.when(F.col("event") == 1, F.col("month")), ignorenulls=True).over(prior),
                             F.min("month").over(w.rowsBetween(Window.unboundedPreceding, 0))),
        "x_mom": F.coalesce(F.product(1.0 + F.coalesce("ret", F.lit(0.0))).over(w.rangeBetween(-12, -1)) - 1.0,
                            F.lit(0.0)),
        "x_dy": F.coalesce(F.lag("dy").over(w), F.lit(0.0))})
    return m.withColumn("duration", (month_index("month") - month_index("_start")).cast("int")).drop("_start")


def _with_risk(panel: DataFrame, covariates, beta) -> DataFrame:
    """``panel`` with ``eta`` = x'b, its greatest value ``top`` among equal durations, and ``risk`` = exp(eta - top), at most 1."""
    eta = sum((F.col(c) * float(b) for c, b in zip(covariates, beta)), F.lit(0.0))
    scored = panel.withColumn("eta", eta)
    tops = scored.groupBy("duration").agg(F.max("eta").alias("top"))
    return scored.join(F.broadcast(tops), "duration").withColumn("risk", F.exp(F.col("eta") - F.col("top")))


def fit_cox(panel: DataFrame, covariates=("x_mom", "x_dy"), iterations: int = 50, tol: float = 1e-9) -> np.ndarray:
    """Breslow partial-likelihood fit by Newton's method.

    Each iteration is one Spark aggregation: per duration, sums of
    exp(x'b), exp(x'b) x and exp(x'b) x x' over the risk set and the event
    sums; the few resulting numbers (a model-sized result) are combined on
    the driver.  A step that lowers the likelihood, as a single extreme
    covariate can cause, is halved until it does not.
    """
    k = len(covariates)
    best, best_beta, step = -np.inf, np.zeros(k), np.zeros(k)
    for _ in range(iterations):
        beta = best_beta + step
        r = F.col("risk")
        aggs = [F.first("top").alias("top"), F.sum(r).alias("s0"), F.sum("event").alias("d")]
        aggs += [F.sum(r * F.col(c)).alias(f"s1_{i}") for i, c in enumerate(covariates)]
        aggs += [F.sum(r * F.col(a) * F.col(b)).alias(f"s2_{i}_{j}")
                 for i, a in enumerate(covariates) for j, b in enumerate(covariates) if j >= i]
        aggs += [F.sum(F.col("event") * F.col(c)).alias(f"xe_{i}") for i, c in enumerate(covariates)]
        rows = _with_risk(panel, covariates, beta).groupBy("duration").agg(*aggs).where(F.col("d") > 0).collect()
        if not rows:
            return beta
        likelihood, grad, hess = 0.0, np.zeros(k), np.zeros((k, k))
        for row in rows:
            s0, d = row["s0"], row["d"]
            xe = np.array([row[f"xe_{i}"] for i in range(k)])
            s1 = np.array([row[f"s1_{i}"] for i in range(k)])
            s2 = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    s2[i, j] = s2[j, i] = row[f"s2_{i}_{j}"]
            likelihood += xe @ beta - d * (row["top"] + np.log(s0))
            grad += xe - d * s1 / s0
            hess -= d * (s2 / s0 - np.outer(s1, s1) / s0 ** 2)
        if not likelihood >= best - 1e-9 * abs(best):
            step = step / 2
            continue
        best, best_beta = likelihood, beta
        try:
            step = -np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            break
        if not np.isfinite(step).all():
            break
        if np.max(np.abs(step), initial=0.0) < tol:
            return best_beta + step
    return best_beta


def hazard_scores_frame(panel: DataFrame, cutoff: _dt.date, covariates=("x_mom", "x_dy")) -> DataFrame:
    """Fit on months before ``cutoff``; score later months with P(event) = 1 - exp(-H0 e^{x'b}).

    H0 is the Breslow baseline hazard of the security's duration, estimated
    on the fitting months, and kept as a logarithm.  Scores are ranked into
    quintile portfolios each month (5 = most likely to raise its dividend).
    """
    train = panel.where(F.col("month") < F.lit(cutoff))
    beta = fit_cox(train, covariates)
    eta = sum((F.col(c) * float(b) for c, b in zip(covariates, beta)), F.lit(0.0))
    events = F.sum("event")
    base = _with_risk(train, covariates, beta).groupBy("duration").agg(
        F.when(events > 0, F.log(events) - F.first("top") - F.log(F.sum("risk"))).alias("log_h0"))
    test = panel.where(F.col("month") >= F.lit(cutoff)).join(base, "duration", "left")
    score = F.when(F.col("log_h0").isNull(), 0.0).otherwise(1.0 - F.exp(-F.exp(F.col("log_h0") + eta)))
    out = test.select("permno", "month", "duration", *covariates, "event", score.alias("score"))
    q = Window.partitionBy("month").orderBy("score")
    out = out.withColumn("quintile", F.ntile(5).over(q))
    for i, c in enumerate(covariates):
        out = out.withColumn(f"beta_{c}", F.lit(float(beta[i])))
    return out


def hazard_scores(spark: SparkSession, data_dir: str, cutoff: _dt.date = _dt.date(2022, 1, 1)) -> DataFrame:
    """Proportional-hazards scores of dividend increases for months from ``cutoff`` on."""
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    panel = materialize(hazard_panel(monthly_file_table(spark, data_dir), distribution_events_frame(daily, events),
                                     events), "hazard-panel")
    return hazard_scores_frame(panel, cutoff)
