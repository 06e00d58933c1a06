"""Yearly country panels: consumption's deviation from its shared trend with
wealth and income, and how often crises follow credit and price booms.

Every series comes from several sources that overlap.  A country has at most
one row per year, so work on one country's whole history is small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .panels import splice

#: Sources from the most to the least trusted.
SOURCES = ("central", "fund", "history")
#: Years before and after a year whose changes enter the trend regression.
LEADS_AND_LAGS = 2
#: The credit measure and the asset price whose growth together mark a boom, by sector.
BOOMS = {"business": ("credit_business", "equity_price"), "household": ("credit_household", "house_price")}


def country_panel(observations: DataFrame, series: Sequence[str], sources: Sequence[str] = SOURCES) -> DataFrame:
    """(country_id, year) with one column per series, each value from the first of ``sources`` that has one."""
    seen = observations.where(F.col("series").isin(*series)).select("country_id", "year", "series", "source", "value").distinct()
    values = splice([(s, seen.where(F.col("source") == s)) for s in sources], ["country_id", "year", "series"])
    return values.groupBy("country_id", "year").pivot("series", list(series)).agg(F.first("value"))


def _in_year(value: str | Column, ahead: int) -> Column:
    """The country's value ``ahead`` calendar years later; null if that year has no row."""
    return F.max(value).over(Window.partitionBy("country_id").orderBy("year").rangeBetween(ahead, ahead))


# --------------------------------------------------------------------------- #
# Deviation from a shared trend
# --------------------------------------------------------------------------- #

def _trend_slopes(y: np.ndarray, x: np.ndarray) -> np.ndarray | None:
    """Least-squares slopes of ``y`` on a constant and ``x``; None if the columns are collinear."""
    x, y = x - x.mean(axis=0), y - y.mean()
    scale = np.linalg.norm(x, axis=0)
    if not scale.all():
        return None
    slopes, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=1e-10)
    return slopes / scale if rank == x.shape[1] else None


def trend_deviation_frame(panel: DataFrame, min_years: int = 20, reach: int = LEADS_AND_LAGS) -> DataFrame:
    """How far each country's consumption lies above the trend that it shares with wealth and income.

    ``panel`` has consumption, wealth and income per (country_id, year).  In
    logarithms, consumption is regressed on the other two and on their yearly
    changes from ``reach`` years before to ``reach`` years after, which keeps
    the two long-run coefficients free of short-run movements.  The deviation
    is what those two leave, with a mean of zero in each country; it also
    covers years at the ends, which lack some of the changes.  Countries with
    fewer than ``min_years`` complete years, or with collinear terms, are left out.
    """
    log = lambda name: F.when(F.col(name) > 0, F.ln(name))
    logs = panel.select("country_id", "year", log("consumption").alias("c"), log("wealth").alias("a"), log("income").alias("y"))
    steps = {f"d{v}_{k + reach}": _in_year(v, k) - _in_year(v, k - 1) for v in "ay" for k in range(-reach, reach + 1)}
    rows = logs.select("*", *(step.alias(name) for name, step in steps.items())).where("c is not null and a is not null and y is not null")
    terms = ["a", "y", *steps]

    def fit(country: pd.DataFrame) -> pd.DataFrame:
        whole = country.dropna()
        slopes = _trend_slopes(whole["c"].to_numpy(), whole[terms].to_numpy()) if len(whole) >= min_years else None
        if slopes is None:
            return pd.DataFrame(columns=["country_id", "year", "b_wealth", "b_income", "deviation"])
        left = country["c"] - slopes[0] * country["a"] - slopes[1] * country["y"]
        return pd.DataFrame({"country_id": country["country_id"], "year": country["year"], "b_wealth": slopes[0], "b_income": slopes[1],
                             "deviation": left - left.mean()})

    return rows.groupBy("country_id").applyInPandas(fit, "country_id bigint, year int, b_wealth double, b_income double, deviation double")


def trend_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of each country's consumption from its trend with wealth and income, by year."""
    observations = read_table(spark, data_dir, "country_series")
    return trend_deviation_frame(country_panel(observations, ["consumption", "wealth", "income"]))


# --------------------------------------------------------------------------- #
# Crises after booms
# --------------------------------------------------------------------------- #

def booms_frame(observations: DataFrame, growth_years: int = 3, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Growth of credit and prices per (sector, country, year), and whether a crisis starts within each horizon.

    Credit growth is the change of credit to output in percentage points and
    price growth the logarithmic change of the real price, both over
    ``growth_years``.  ``crisis_h`` is null unless all of the next h years are
    on record, whatever those on record say: a window cut off by the end of
    the data would otherwise count mostly when it holds a crisis.
    """
    names = sorted({name for pair in BOOMS.values() for name in pair})
    values = country_panel(observations, names)
    crises = observations.where("series = 'crisis'").groupBy("country_id", "year").agg(F.max("value").alias("crisis"))
    rows = crises.join(values, ["country_id", "year"], "full")
    change = lambda value: value - _in_year(value, -growth_years)
    price = lambda name: F.when(F.col(name) > 0, F.ln(name))

    def ahead(h: int) -> Column:
        window = Window.partitionBy("country_id").orderBy("year").rangeBetween(1, h)
        return F.when(F.count("crisis").over(window) == h, F.max("crisis").over(window)).cast("int")

    outcomes = [f"crisis_{h}" for h in horizons]
    growth = {sector: F.struct(change(F.col(credit)).alias("credit_growth"), change(price(asset)).alias("price_growth")) for sector, (credit, asset) in BOOMS.items()}
    rows = rows.select("country_id", "year", *(ahead(h).alias(c) for h, c in zip(horizons, outcomes)), *(g.alias(sector) for sector, g in growth.items()))
    return rows.unpivot(["country_id", "year", *outcomes], [*BOOMS], "sector", "growth").select(
        "sector", "country_id", "year", "growth.*", *outcomes).where("credit_growth is not null and price_growth is not null")


def _bucket(value: str, cuts: str) -> Column:
    return F.size(F.filter(cuts, lambda c: F.col(value) > c)) + 1


def with_buckets(booms: DataFrame, credit_buckets: int = 5, price_buckets: int = 3) -> DataFrame:
    """``booms`` with their quantile of credit growth and of price growth among all country-years of the sector."""
    quantiles = lambda n: F.array(*(F.lit(i / n) for i in range(1, n)))
    cuts = booms.groupBy("sector").agg(F.percentile("credit_growth", quantiles(credit_buckets)).alias("credit_cuts"),
                                       F.percentile("price_growth", quantiles(price_buckets)).alias("price_cuts"))
    sorted_rows = booms.join(cuts, "sector").withColumns({"credit_bucket": _bucket("credit_growth", "credit_cuts"), "price_bucket": _bucket("price_growth", "price_cuts")})
    top = (F.col("credit_bucket") == credit_buckets) & (F.col("price_bucket") == price_buckets)
    return sorted_rows.withColumn("top_cell", top).drop("credit_cuts", "price_cuts")


def crisis_probabilities_frame(booms: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Per sector, horizon and cell of the two sorts: country-years with a known outcome, crises, their frequency and the cell's share."""
    known = with_buckets(booms).select("sector", "credit_bucket", "price_bucket", "top_cell",
                                       F.explode(F.array(*(F.struct(F.lit(h).alias("horizon"), F.col(f"crisis_{h}").alias("crisis")) for h in horizons))).alias("outcome"))
    cells = (known.where("outcome.crisis is not null").groupBy("sector", "outcome.horizon", "credit_bucket", "price_bucket", "top_cell")
             .agg(F.count("*").alias("n_obs"), F.sum("outcome.crisis").alias("n_crises")))
    total = F.sum("n_obs").over(Window.partitionBy("sector", "horizon"))
    return cells.withColumns({"crisis_prob": F.col("n_crises") / F.col("n_obs"), "share": F.col("n_obs") / total})


def crisis_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a crisis starts within one to three years of each mix of credit growth and price growth."""
    return crisis_probabilities_frame(booms_frame(read_table(spark, data_dir, "country_series")))


def boom_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year, the share of countries with both credit growth and price growth in the top cell."""
    rows = with_buckets(booms_frame(read_table(spark, data_dir, "country_series")))
    return rows.groupBy("sector", "year").agg(F.count("*").alias("n_countries"), F.avg(F.col("top_cell").cast("int")).alias("share"))


CRISIS_PROBABILITIES_SQL = """
WITH best AS (
  SELECT country_id, year, series, arg_min(value, list_position(['central', 'fund', 'history'], source)) AS v
  FROM country_series WHERE value IS NOT NULL AND source IN ('central', 'fund', 'history') GROUP BY ALL),
grown AS (
  SELECT s.sector, c.country_id, c.year, c.v - c0.v AS credit_growth, ln(p.v) - ln(p0.v) AS price_growth
  FROM (VALUES ('business', 'credit_business', 'equity_price'), ('household', 'credit_household', 'house_price')) s(sector, credit, price)
  JOIN best c ON c.series = s.credit
  JOIN best c0 ON c0.series = c.series AND c0.country_id = c.country_id AND c0.year = c.year - 3
  JOIN best p ON p.series = s.price AND p.country_id = c.country_id AND p.year = c.year AND p.v > 0
  JOIN best p0 ON p0.series = s.price AND p0.country_id = c.country_id AND p0.year = c.year - 3 AND p0.v > 0),
cut AS (SELECT sector, quantile_cont(credit_growth, [0.2, 0.4, 0.6, 0.8]) AS cc, quantile_cont(price_growth, [1/3, 2/3]) AS pc FROM grown GROUP BY sector),
crises AS (SELECT country_id, year, max(value) AS crisis FROM country_series WHERE series = 'crisis' GROUP BY ALL),
placed AS (
  SELECT sector, country_id, year, len(list_filter(cc, lambda x: credit_growth > x)) + 1 AS credit_bucket, len(list_filter(pc, lambda x: price_growth > x)) + 1 AS price_bucket
  FROM grown JOIN cut USING (sector)),
known AS (
  SELECT g.*, h.horizon, max(k.crisis) AS crisis FROM placed g, (VALUES (1), (2), (3)) h(horizon), crises k
  WHERE k.country_id = g.country_id AND k.year BETWEEN g.year + 1 AND g.year + h.horizon AND k.crisis IS NOT NULL
  GROUP BY ALL HAVING count(*) = h.horizon)
SELECT sector, horizon, credit_bucket, price_bucket, credit_bucket = 5 AND price_bucket = 3 AS top_cell, count(*) AS n_obs, sum(crisis)::BIGINT AS n_crises,
  avg(crisis) AS crisis_prob, count(*) / sum(count(*)) OVER (PARTITION BY sector, horizon) AS share
FROM known GROUP BY sector, horizon, credit_bucket, price_bucket
"""

BOOM_SHARES_SQL = CRISIS_PROBABILITIES_SQL.split("crises AS")[0].rstrip().rstrip(",") + """
SELECT sector, year, count(*) AS n_countries, avg((credit_growth > cc[4] AND price_growth > pc[2])::INT) AS share
FROM grown JOIN cut USING (sector) GROUP BY ALL
"""
