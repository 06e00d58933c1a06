"""Panel construction and cross-sectional reports: series spliced from
overlapping sources, indices rebuilt from dated membership, and Brinson
attribution of a portfolio against a benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, sector_key
from ..operators.aggregates import weighted_mean_expr
from ..operators.joins import interval_join
from ..sources.tables import read_table
from .equity import monthly_stock_file_frame, screen_universe_frame, with_prior_month


# --------------------------------------------------------------------------- #
# Splicing
# --------------------------------------------------------------------------- #

def splice(sources: Sequence[tuple[str, DataFrame]], keys: Sequence[str], value: str = "value") -> DataFrame:
    """One value per key from sources in priority order, recording the supplier.

    The sources are stacked and reduced with one aggregation: per key, the
    non-null value of the highest-priority source (``min_by`` on the
    priority), plus how many sources had a value.  One shuffle whatever the
    number of sources, instead of a chain of full outer joins.
    """
    keys = list(keys)
    stacked = None
    for prio, (name, df) in enumerate(sources):
        s = df.select(*keys, F.col(value).alias("_v"), F.lit(name).alias("_src"), F.lit(prio).alias("_prio"))
        stacked = s if stacked is None else stacked.unionByName(s)
    stacked = stacked.where(F.col("_v").isNotNull())
    return (stacked.groupBy(*keys)
            .agg(F.min_by(F.struct("_v", "_src"), "_prio").alias("_best"), F.count(F.lit(1)).alias("n_sources"))
            .select(*keys, F.col("_best._v").alias(value), F.col("_best._src").alias("source"), "n_sources"))


def splice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns spliced from reported total returns, price-only returns and price changes.

    Priority: the reported total return, then the reported price-only
    return, then the return implied by consecutive prices of the security.
    """
    d = read_table(spark, data_dir, "stock_daily")
    w = Window.partitionBy("permno").orderBy("date")
    from_prices = d.select("permno", "date", (F.try_divide(F.abs("prc"), F.lag(F.abs("prc")).over(w)) - 1.0)
                           .alias("value"))
    return splice([("ret", d.select("permno", "date", F.col("ret").alias("value"))),
                   ("retx", d.select("permno", "date", F.col("retx").alias("value"))),
                   ("price_change", from_prices)], ["permno", "date"])


SPLICE_SERIES_SQL = """
WITH s AS (
  SELECT permno, date, ret AS v, 'ret' AS src, 0 AS prio FROM stock_daily
  UNION ALL SELECT permno, date, retx, 'retx', 1 FROM stock_daily
  UNION ALL SELECT permno, date, abs(prc) / NULLIF(lag(abs(prc)) OVER (PARTITION BY permno ORDER BY date), 0) - 1,
                   'price_change', 2 FROM stock_daily)
SELECT permno, date, arg_min(v, prio) AS value, arg_min(src, prio) AS source, count(*) AS n_sources
FROM s WHERE v IS NOT NULL GROUP BY permno, date
"""


# --------------------------------------------------------------------------- #
# Constituent index
# --------------------------------------------------------------------------- #

def sector_membership(daily: DataFrame) -> DataFrame:
    """Dated index membership from each security's sector history.

    A new span starts whenever the security's sector changes; spans are
    (index, permno, valid_from, valid_to) with inclusive dates.
    """
    d = daily.select("permno", "date", sector_key("sector").alias("index_name"))
    w = Window.partitionBy("permno").orderBy("date")
    # a run starts at the first row and wherever the sector changes (a missing sector is its own run)
    start = ~F.lag("index_name").over(w).eqNullSafe(F.col("index_name")) | F.lag("date").over(w).isNull()
    d = d.withColumn("_run", F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (d.groupBy("permno", "_run")
            .agg(F.first("index_name").alias("index_name"), F.min("date").alias("valid_from"),
                 F.max("date").alias("valid_to"))
            .where(F.col("index_name").isNotNull()).drop("_run"))


def constituent_index_frame(daily: DataFrame, membership: DataFrame, base: float = 100.0) -> DataFrame:
    """Index return and level from members valid on each date, weighted by prior-day market value.

    Membership is attached with an interval join (equality on the security
    plus the validity range); the running level is a window over each
    index's own dates, so it holds one row per index and date.
    """
    w = Window.partitionBy("permno").orderBy("date")
    r = daily.select("permno", "date", "ret", F.lag(F.abs("prc") * F.col("shrout")).over(w).alias("w"))
    j = interval_join(r, membership, "permno", r["date"], "valid_from", "valid_to")
    idx = (j.groupBy("index_name", "date")
           .agg(weighted_mean_expr("ret", "w").alias("index_ret"),
                F.count(F.when(F.col("ret").isNotNull() & F.col("w").isNotNull(), 1)).alias("n_members")))
    lw = Window.partitionBy("index_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return idx.withColumn("level", F.lit(base) * F.product(1.0 + F.coalesce("index_ret", F.lit(0.0))).over(lw))


def constituent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector indices rebuilt from dated membership: daily return, member count and level."""
    d = read_table(spark, data_dir, "stock_daily")
    return constituent_index_frame(d, sector_membership(d))


CONSTITUENT_INDEX_SQL = """
WITH d AS (SELECT permno, date, upper(trim(sector)) AS index_name, ret,
                  lag(abs(prc) * shrout) OVER (PARTITION BY permno ORDER BY date) AS w FROM stock_daily),
x AS (
  SELECT index_name, date,
    sum(CASE WHEN ret IS NOT NULL AND w IS NOT NULL THEN w * ret END)
      / NULLIF(sum(CASE WHEN ret IS NOT NULL AND w IS NOT NULL THEN w END), 0) AS index_ret,
    count(CASE WHEN ret IS NOT NULL AND w IS NOT NULL THEN 1 END) AS n_members
  FROM d WHERE index_name IS NOT NULL GROUP BY index_name, date)
SELECT index_name, date, index_ret, n_members,
  100 * product(1 + coalesce(index_ret, 0)) OVER (PARTITION BY index_name ORDER BY date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM x
"""


# --------------------------------------------------------------------------- #
# Brinson attribution
# --------------------------------------------------------------------------- #

def monthly_sector(daily: DataFrame) -> DataFrame:
    """Each security's sector at its last panel date of the month."""
    return (daily.groupBy("permno", month_start("date").alias("month"))
            .agg(F.max_by(sector_key("sector"), "date").alias("sector")))


def brinson_frame(holdings: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Allocation, selection and interaction effects by (month, sector).

    Both inputs have (month, permno, sector, weight, ret) with weights
    summing to one per month.  Per sector: portfolio and benchmark weights
    wp, wb and returns rp, rb; allocation = (wp - wb) rb, selection =
    wb (rp - rb), interaction = (wp - wb)(rp - rb) (Brinson, Hood and
    Beebower); the three add up to the portfolio's active return.  A sector
    held by only one side counts with zero weight on the other.
    """
    columns = ("month", "sector", "weight", "ret")
    both = holdings.select(*columns, F.lit("p").alias("side")).union(benchmark.select(*columns, F.lit("b").alias("side")))

    def side(p):
        w = F.when(F.col("side") == p, F.col("weight"))
        return F.sum(w).alias(f"w{p}"), F.try_divide(F.sum(w * F.col("ret")), F.sum(w)).alias(f"r{p}")

    # grouping keeps securities without a sector together, which a join on the sector would not
    j = both.groupBy("month", "sector").agg(*side("p"), *side("b"))
    wp, wb = F.coalesce("wp", F.lit(0.0)), F.coalesce("wb", F.lit(0.0))
    rp, rb = F.coalesce("rp", F.lit(0.0)), F.coalesce("rb", F.lit(0.0))
    return j.select("month", "sector", wp.alias("wp"), wb.alias("wb"), F.col("rp"), F.col("rb"),
                    ((wp - wb) * rb).alias("allocation"), (wb * (rp - rb)).alias("selection"),
                    ((wp - wb) * (rp - rb)).alias("interaction"))


def brinson_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution of an equal-weighted portfolio of the screened universe against the value-weighted market.

    Both sides hold the screened securities with a return and a prior-month
    market value; the benchmark weights by that market value.
    """
    daily, events = read_table(spark, data_dir, "stock_daily"), read_table(spark, data_dir, "stock_events")
    s = with_prior_month(screen_universe_frame(monthly_stock_file_frame(daily, events)), {"me": "w"})
    s = s.where(F.col("ret").isNotNull() & F.col("w").isNotNull()).join(monthly_sector(daily), ["permno", "month"])
    tot = Window.partitionBy("month")
    bench = s.select("month", "permno", "sector", "ret", (F.col("w") / F.sum("w").over(tot)).alias("weight"))
    port = s.select("month", "permno", "sector", "ret", (1.0 / F.count(F.lit(1)).over(tot)).alias("weight"))
    return brinson_frame(port, bench)
