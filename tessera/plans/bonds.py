"""Corporate bond trade cleaning and bond analytics.

Cleaning turns raw trade reports into surviving trades: repeated deliveries
are collapsed, ineligible bonds dropped, cancellations and corrections
applied (following chains through one anti-join on the pointed-at ids),
reversals paired one-to-one with matching trades, and the buy side of
inter-dealer trades dropped.  Everything runs over the whole period at once,
so chains and reversals that cross months are matched.

Each rule is a function that marks rows it removes instead of filtering
them, so the same code yields both the surviving trades and a count of rows
removed by each rule.

Analytics: the daily bond panel (VWAP, last price, volume, ratings as of each
day), yields solved in Spark expressions (Newton with a bisection fallback), cash-flow schedules,
present values, valuation measures under each day-count convention and
monthly total returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bonds import (coupon_count_after, coupon_dates_after, coupon_frequency, with_yield,
                               year_fraction)
from ..functions.columns import nan_to_null, parse_decimal_text
from ..operators.joins import asof_join
from ..session import new_output_dir
from ..sources.store import month_range_predicate, read_month_store, replace_months, write_month_store
from ..sources.tables import SCHEMAS, read_table

# Eligibility rules of the trade-analytics universe.
ELIGIBLE_SECURITY_TYPES = ("CDEB", "CMTN", "CZ", "CPIK")
ELIGIBLE_COUPON_TYPES = ("F", "Z")
RATING_AGENCIES = {"SPR": "rating_spr", "MR": "rating_mr", "FR": "rating_fr"}
# Fields that must agree for a reversal to cancel a trade report.
REVERSAL_MATCH_FIELDS = ("bond_id", "trd_exctn_dt", "trd_exctn_tm", "rptd_pr", "entrd_vol_qt",
                         "rpt_side_cd", "cntra_mp_id")


# --------------------------------------------------------------------------- #
# Universe and schema enforcement
# --------------------------------------------------------------------------- #

def bond_universe_frame(issues: DataFrame) -> DataFrame:
    """Bonds eligible for trade analytics: USD, plain, fixed or zero coupon, dated."""
    ok = ((F.col("currency") == "USD") & (F.col("convertible") == "N") & (F.col("asset_backed") == "N")
          & (F.col("private_placement") == "N") & F.col("coupon_type").isin(*ELIGIBLE_COUPON_TYPES)
          & F.col("security_type").isin(*ELIGIBLE_SECURITY_TYPES)
          & F.col("maturity").isNotNull() & F.col("offering_date").isNotNull()
          & (F.col("maturity") > F.col("offering_date")))
    return issues.where(F.coalesce(ok, F.lit(False))).select(
        "bond_id", "cusip", "offering_date", "maturity", "coupon", "interest_frequency",
        F.upper(F.trim("day_count")).alias("day_count"))


def bond_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible bonds from issue data."""
    return bond_universe_frame(read_table(spark, data_dir, "bond_issues"))


BOND_UNIVERSE_SQL = """
SELECT bond_id, cusip, offering_date, maturity, coupon, interest_frequency, upper(trim(day_count)) AS day_count
FROM bond_issues
WHERE currency = 'USD' AND convertible = 'N' AND asset_backed = 'N' AND private_placement = 'N'
  AND coupon_type IN ('F', 'Z') AND security_type IN ('CDEB', 'CMTN', 'CZ', 'CPIK')
  AND maturity IS NOT NULL AND offering_date IS NOT NULL AND maturity > offering_date
"""

ENFORCED_COLUMNS = ("msg_id", "orig_msg_id", "bond_id", "cusip", "trd_exctn_dt", "trd_exctn_tm",
                    "trd_rpt_dt", "trc_st", "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id",
                    "year", "month")


def enforce_trade_types(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed trade reports and a one-row count of values that failed to convert.

    ``rptd_pr`` NaN becomes null; ``entrd_vol_qt`` becomes a double from its
    trimmed text, null unless it is a plain decimal number.  Both results
    come from one pass: the counts are conditional counts over the raw and
    converted value side by side.
    """
    conv = {"rptd_pr": nan_to_null("rptd_pr"), "entrd_vol_qt": parse_decimal_text("entrd_vol_qt")}
    both = raw.select(*[conv.get(c, F.col(c)).alias(c) for c in ENFORCED_COLUMNS],
                      *[F.col(c).alias(f"_raw_{c}") for c in conv])
    typed = both.select(*ENFORCED_COLUMNS)
    failures = both.agg(*[F.count(F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), 1)).alias(c)
                          for c in conv])
    return typed, failures


def enforce_trade_schema(spark: SparkSession, data_dir: str, counts_path: str | None = None) -> DataFrame:
    """Trade reports with normalised price and volume types.

    The number of values per column that failed to convert is written to
    ``counts_path``, by default a fresh ``failed-casts`` folder in the shared location.
    """
    typed, failures = enforce_trade_types(read_table(spark, data_dir, "bond_trades"))
    failures.write.parquet(counts_path or new_output_dir(spark, "failed-casts"))
    return typed


ENFORCE_TRADE_SCHEMA_SQL = """
SELECT msg_id, orig_msg_id, bond_id, cusip, trd_exctn_dt, trd_exctn_tm, trd_rpt_dt, trc_st,
  CASE WHEN isnan(rptd_pr) THEN NULL ELSE rptd_pr END AS rptd_pr,
  CASE WHEN regexp_matches(regexp_replace(entrd_vol_qt, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
       THEN CAST(regexp_replace(entrd_vol_qt, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS entrd_vol_qt,
  rpt_side_cd, cntra_mp_id, year, month
FROM bond_trades
"""


# --------------------------------------------------------------------------- #
# Cleaning rules (each marks the rows it removes among rows still alive)
# --------------------------------------------------------------------------- #

def one_per_report(raw: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in msg_id are copies, keep one.

    The reports are hash-partitioned by msg_id once; the de-duplication of
    whole (identical) rows then runs as a hash aggregate inside each
    partition, and the result stays partitioned by msg_id for the
    cancellation join that follows.
    """
    return raw.repartition("msg_id").distinct()


def correction_pointers(reports: DataFrame, eligible: DataFrame | None = None) -> DataFrame:
    """Distinct ids that a cancel or correction report points at.

    Read straight from the raw reports (a repeated delivery points at the
    same id, so no de-duplication is needed), optionally only from reports of
    eligible bonds; the distinct is pre-aggregated on every executor.
    """
    p = reports.where(F.col("trc_st").isin("C", "W") & F.col("orig_msg_id").isNotNull())
    if eligible is not None:
        p = p.join(eligible.select("bond_id").distinct(), "bond_id", "left_semi")
    return p.select(F.col("orig_msg_id").alias("msg_id")).distinct()


def mark_cancels_corrections(df: DataFrame, alive: Column, flag: str = "_rm_cc",
                             pointers: DataFrame | None = None) -> DataFrame:
    """Flag reports removed by cancellations and corrections.

    A report goes when its msg_id is the orig_msg_id of any live C or W
    report, and every live C report goes.  Applying the pointer rule to all
    reports at once follows chains: a corrected correction leaves the last W,
    a cancelled correction leaves nothing.  One left join on msg_id, with the
    reports already partitioned by msg_id.
    """
    if pointers is None:
        pointers = (df.where(alive & F.col("trc_st").isin("C", "W") & F.col("orig_msg_id").isNotNull())
                    .select(F.col("orig_msg_id").alias("msg_id")).distinct())
    ptr = pointers.withColumn("_pointed", F.lit(True))
    out = df.join(ptr, "msg_id", "left")
    removed = alive & (F.coalesce(F.col("_pointed"), F.lit(False)) | (F.col("trc_st") == "C"))
    return out.withColumn(flag, removed).drop("_pointed")


def mark_reversals(df: DataFrame, alive: Column, flag: str = "_rm_rev") -> DataFrame:
    """Flag reversals and the trade reports they reverse.

    Within a group of equal match fields (none null or NaN), the k-th R by
    msg_id removes the k-th T/W candidate by msg_id; every live R goes,
    matched or not.  A group lists its n reversals first, so the candidates
    to remove are those among its first 2n reports.  Reports that cannot match
    stand alone under their own msg_id, so that null match fields never
    gather in one partition.
    """
    full = F.lit(True)
    for c in REVERSAL_MATCH_FIELDS:
        full = full & F.col(c).isNotNull()
    full = full & ~F.isnan("rptd_pr")
    can_match = F.coalesce(alive & F.col("trc_st").isin("T", "W", "R") & full, F.lit(False))
    is_r = F.col("trc_st") == "R"
    d = df.withColumn("_alone", F.when(~can_match, F.col("msg_id")))
    group = Window.partitionBy(*REVERSAL_MATCH_FIELDS, "_alone").orderBy(is_r.desc(), "msg_id")
    d = d.withColumns({"_rn": F.row_number().over(group),
                       "_nr": F.count(F.when(is_r, 1)).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    reversed_ = F.col("_alone").isNull() & ~is_r & (F.col("_rn") <= 2 * F.col("_nr"))
    return d.withColumn(flag, (alive & is_r) | reversed_).drop("_alone", "_rn", "_nr")


def mark_interdealer_buys(df: DataFrame, alive: Column, flag: str = "_rm_id") -> DataFrame:
    """Flag the dealer buy-side report of inter-dealer trades."""
    return df.withColumn(flag, alive & (F.col("cntra_mp_id") == "D") & (F.col("rpt_side_cd") == "B"))


def remove_cancels_corrections_frame(trades: DataFrame) -> DataFrame:
    d = mark_cancels_corrections(one_per_report(trades), F.lit(True), pointers=correction_pointers(trades))
    return d.where(~F.col("_rm_cc")).drop("_rm_cc")


def remove_cancels_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports left after applying cancellations and corrections (T, W and R)."""
    d = remove_cancels_corrections_frame(read_table(spark, data_dir, "bond_trades"))
    return d.select("msg_id", "bond_id", "trc_st", "trd_exctn_dt", nan_to_null("rptd_pr").alias("rptd_pr"),
                    "entrd_vol_qt")


CC_CTE = """
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS _rn FROM bond_trades) WHERE _rn = 1),
cc AS (
  SELECT * FROM dd
  WHERE trc_st <> 'C'
    AND msg_id NOT IN (SELECT orig_msg_id FROM dd WHERE trc_st IN ('C', 'W') AND orig_msg_id IS NOT NULL))"""

REMOVE_CANCELS_CORRECTIONS_SQL = f"""WITH {CC_CTE}
SELECT msg_id, bond_id, trc_st, trd_exctn_dt, CASE WHEN isnan(rptd_pr) THEN NULL ELSE rptd_pr END AS rptd_pr,
       entrd_vol_qt
FROM cc
"""


def remove_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade reports left after pairing each reversal with one matching trade."""
    d = remove_cancels_corrections_frame(read_table(spark, data_dir, "bond_trades"))
    d = mark_reversals(d, F.lit(True))
    return d.where(~F.col("_rm_rev")).select("msg_id", "bond_id", "trc_st", "trd_exctn_dt",
                                            nan_to_null("rptd_pr").alias("rptd_pr"))


REV_CTE = CC_CTE + """,
rv AS (
  SELECT *,
    (bond_id IS NOT NULL AND trd_exctn_dt IS NOT NULL AND trd_exctn_tm IS NOT NULL AND rptd_pr IS NOT NULL
     AND NOT isnan(rptd_pr) AND entrd_vol_qt IS NOT NULL AND rpt_side_cd IS NOT NULL
     AND cntra_mp_id IS NOT NULL) AS full_key
  FROM cc),
rk AS (
  SELECT *,
    row_number() OVER (PARTITION BY bond_id, trd_exctn_dt, trd_exctn_tm, rptd_pr, entrd_vol_qt, rpt_side_cd,
                       cntra_mp_id, trc_st = 'R' ORDER BY msg_id) AS rn,
    sum(CASE WHEN trc_st = 'R' THEN 1 ELSE 0 END) OVER (PARTITION BY bond_id, trd_exctn_dt, trd_exctn_tm,
                       rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id) AS n_r
  FROM rv WHERE full_key),
rv_out AS (
  SELECT * FROM rk WHERE trc_st <> 'R' AND rn > n_r
  UNION ALL
  SELECT *, NULL, NULL FROM rv WHERE NOT full_key AND trc_st <> 'R')"""

REMOVE_REVERSALS_SQL = f"""WITH {REV_CTE}
SELECT msg_id, bond_id, trc_st, trd_exctn_dt, CASE WHEN isnan(rptd_pr) THEN NULL ELSE rptd_pr END AS rptd_pr
FROM rv_out
"""


def remove_interdealer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports left after dropping the dealer buy side of inter-dealer trades."""
    d = mark_interdealer_buys(one_per_report(read_table(spark, data_dir, "bond_trades")), F.lit(True))
    return d.where(~F.col("_rm_id")).select("msg_id", "bond_id", "trc_st", "rpt_side_cd", "cntra_mp_id")


REMOVE_INTERDEALER_DUPLICATES_SQL = """
SELECT DISTINCT ON (msg_id) msg_id, bond_id, trc_st, rpt_side_cd, cntra_mp_id
FROM bond_trades WHERE NOT (cntra_mp_id = 'D' AND rpt_side_cd = 'B')
"""

# Report fields the cleaning rules and the cleaned output use (copies agree on all of them).
CLEANING_INPUT_COLUMNS = ("msg_id", "orig_msg_id", "bond_id", "cusip", "trd_exctn_dt", "trd_exctn_tm", "trc_st",
                          "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id")
CLEAN_COLUMNS = ("msg_id", "bond_id", "cusip", "trd_exctn_dt", "exctn_time", "trc_st", "price", "volume",
                 "rpt_side_cd", "cntra_mp_id", "year", "month")


def tag_trade_reports(raw: DataFrame, universe: DataFrame, keep_removed: bool = True) -> DataFrame:
    """One row per report id with ``removed_by``: the rule that removed it, or null.

    Rules in order: ineligible bond, cancellation/correction, reversal,
    inter-dealer buy side.  The universe is a per-bond dimension; the join is
    planned as a broadcast when it is measured small.  Reports of ineligible
    bonds only count, so they keep their msg_id and no other field.

    Without ``keep_removed`` only surviving reports come back, and the others
    are dropped as early as they are known.  Inter-dealer buys can go before
    reversals are paired, as a reversal of such a buy matches nothing else.
    """
    elig = universe.select("bond_id").distinct().withColumn("_elig", F.lit(True))
    d = raw.select(*CLEANING_INPUT_COLUMNS).join(elig, "bond_id", "left").withColumn("_elig", F.coalesce("_elig", F.lit(False)))
    without = lambda df, removed: df.where(~F.coalesce(removed, F.lit(False)))
    if keep_removed:
        d = d.withColumns({c: F.when(F.col("_elig"), F.col(c)) for c in CLEANING_INPUT_COLUMNS if c != "msg_id"})
    else:
        is_cancel = F.col("trc_st") == "C"
        d = without(mark_interdealer_buys(d.where("_elig"), ~is_cancel), is_cancel | F.col("_rm_id")).drop("_rm_id")
    d = mark_cancels_corrections(one_per_report(d), F.col("_elig"), pointers=correction_pointers(raw, universe))
    if not keep_removed:
        d = without(d, F.col("_rm_cc"))
    alive = F.col("_elig") & ~F.col("_rm_cc")
    d = mark_reversals(d, alive)
    alive = alive & ~F.col("_rm_rev")
    d = mark_interdealer_buys(d, alive)
    removed_by = (F.when(~F.col("_elig"), "ineligible").when(F.col("_rm_cc"), "cancel_correction")
                  .when(F.col("_rm_rev"), "reversal").when(F.col("_rm_id"), "interdealer"))
    d = d.withColumn("removed_by", removed_by).drop("_elig", "_rm_cc", "_rm_rev", "_rm_id")
    return d if keep_removed else d.where(F.col("removed_by").isNull())


def clean_columns(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("removed_by").isNull()).select(
        "msg_id", "bond_id", "cusip", "trd_exctn_dt", F.col("trd_exctn_tm").alias("exctn_time"), "trc_st",
        nan_to_null("rptd_pr").alias("price"), parse_decimal_text("entrd_vol_qt").alias("volume"),
        "rpt_side_cd", "cntra_mp_id", F.year("trd_exctn_dt").alias("year"),
        F.month("trd_exctn_dt").alias("month"))


def clean_bond_trades_frame(raw: DataFrame, issues: DataFrame) -> DataFrame:
    """Surviving trades of eligible bonds (lazy, no writes)."""
    return clean_columns(tag_trade_reports(raw, bond_universe_frame(issues), keep_removed=False))


def run_bond_cleaning(spark: SparkSession, raw_path: str, issues_path: str, out_path: str,
                      months: tuple[tuple[int, int], tuple[int, int]] | None = None) -> dict:
    """Batch job: read raw reports with the declared schema, clean, and store by month.

    Writes cleaned trades partitioned by year and month under ``out_path``
    (only the months inside ``months`` when given, leaving other partitions
    untouched), and returns the failed-cast counts and rows removed per rule,
    which it also writes as rows (item, n_rows) to ``{out_path}-report``.
    Matching always uses every report read, so a correction or reversal in a
    later month still removes its trade in the rewritten range.
    """
    raw = spark.read.schema(SCHEMAS["bond_trades"]).parquet(raw_path)
    issues = spark.read.schema(SCHEMAS["bond_issues"]).parquet(issues_path)
    _, failures = enforce_trade_types(raw)
    tagged = tag_trade_reports(raw, bond_universe_frame(issues))
    staged = new_output_dir(spark, "clean-stage")
    tagged.write.parquet(staged)          # one pass over the raw data; cuts lineage
    tagged = spark.read.parquet(staged)
    clean = clean_columns(tagged)
    if months is not None:
        clean = clean.where(month_range_predicate(*months))
    replace_months(clean, out_path, *(months or ()))
    removed = {r["removed_by"]: r["count"] for r in
               tagged.where(F.col("removed_by").isNotNull()).groupBy("removed_by").count().collect()}
    n_raw, n_reports = raw.count(), tagged.count()
    removed["duplicate_delivery"] = n_raw - n_reports
    failed = failures.collect()[0].asDict()
    report = [*removed.items(), *((f"failed_cast_{c}", n) for c, n in failed.items())]
    spark.createDataFrame(report, "item string, n_rows bigint").coalesce(1).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}-report")
    return {"failed_casts": failed, "removed": removed}


def cleaning_report_frame(raw: DataFrame, issues: DataFrame) -> DataFrame:
    """(item, n_rows): reports read, repeated deliveries, rows removed by each rule, rows kept,
    and values per column that failed to convert.

    Every figure is an aggregate over the same tagged reports or the raw
    reports, stacked into one small table; nothing is collected.
    """
    tagged = tag_trade_reports(raw, bond_universe_frame(issues))
    rules = tagged.groupBy(F.coalesce("removed_by", F.lit("kept")).alias("item")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    n_raw = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw_reports").alias("item"), F.col("n").alias("n_rows"))
    n_dup = raw.agg((F.count(F.lit(1)) - F.countDistinct("msg_id")).alias("n")).select(
        F.lit("duplicate_delivery").alias("item"), F.col("n").alias("n_rows"))
    _, failures = enforce_trade_types(raw)
    casts = failures.select(F.explode(F.array(*[
        F.struct(F.lit(f"failed_cast_{c}").alias("item"), F.col(c).alias("n_rows")) for c in failures.columns
    ])).alias("_r")).select("_r.*")
    return n_raw.unionByName(n_dup).unionByName(rules).unionByName(casts)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit table of the bond-trade cleaning: counts per rule and failed conversions."""
    return cleaning_report_frame(read_table(spark, data_dir, "bond_trades"), read_table(spark, data_dir, "bond_issues"))


def bond_trade_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bond trades, written to a month-partitioned store and read back."""
    out = new_output_dir(spark, "clean-trades")
    run_bond_cleaning(spark, f"{data_dir}/bond_trades.parquet", f"{data_dir}/bond_issues.parquet", out)
    d = read_month_store(spark, out)
    return d.select(*CLEAN_COLUMNS)


CLEAN_CTE = REV_CTE.replace("FROM bond_trades) WHERE _rn = 1)",
                            "FROM bond_trades WHERE bond_id IN (SELECT bond_id FROM uni)) WHERE _rn = 1)") + """,
clean AS (
  SELECT msg_id, bond_id, cusip, trd_exctn_dt, trd_exctn_tm AS exctn_time, trc_st,
    CASE WHEN isnan(rptd_pr) THEN NULL ELSE rptd_pr END AS price,
    CASE WHEN regexp_matches(regexp_replace(entrd_vol_qt, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN CAST(regexp_replace(entrd_vol_qt, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS volume,
    rpt_side_cd, cntra_mp_id, year(trd_exctn_dt) AS year, month(trd_exctn_dt) AS month
  FROM rv_out WHERE NOT (cntra_mp_id = 'D' AND rpt_side_cd = 'B'))"""

UNI_CTE = f"uni AS ({BOND_UNIVERSE_SQL})"

BOND_TRADE_CLEANING_SQL = f"WITH {UNI_CTE}, {CLEAN_CTE}\nSELECT * FROM clean"


# --------------------------------------------------------------------------- #
# Daily panel and yields
# --------------------------------------------------------------------------- #

def rating_history(ratings: DataFrame) -> DataFrame:
    """One rating per (bond, agency, date): repeated rows collapse, several ratings keep the greatest."""
    return ratings.groupBy("bond_id", "rating_type", "rating_date").agg(F.max("rating").alias("rating"))


def daily_bond_panel_frame(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per bond and day: VWAP, last price, volume, trade count and each agency's current rating.

    Ratings are attached with an as-of join (latest rating date on or before
    the trade date), one running window per bond over panel days and rating
    changes together, so no bond-day is compared with more than its own
    history.
    """
    t = clean.where(F.col("price").isNotNull() & (F.col("price") > 0) & (F.col("volume") > 0))
    day = (t.groupBy("bond_id", "trd_exctn_dt")
           .agg(F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum("volume")).alias("vwap"),
                F.max_by("price", F.struct("exctn_time", "msg_id")).alias("last_price"),
                F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_trades")))
    hist = rating_history(ratings)
    wide = hist.select("bond_id", "rating_date",
                       *[F.when(F.col("rating_type") == k, F.col("rating")).alias(v)
                         for k, v in RATING_AGENCIES.items()])
    wide = wide.groupBy("bond_id", "rating_date").agg(*[F.max(v).alias(v) for v in RATING_AGENCIES.values()])
    return asof_join(day, wide, ["bond_id"], [F.col("trd_exctn_dt")], [F.col("rating_date")],
                     {v: F.col(v) for v in RATING_AGENCIES.values()}, fieldwise=True)


def daily_bond_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bond panel, written partitioned by year and month and read back."""
    clean = clean_bond_trades_frame(read_table(spark, data_dir, "bond_trades"),
                                    read_table(spark, data_dir, "bond_issues"))
    panel = daily_bond_panel_frame(clean, read_table(spark, data_dir, "bond_ratings"))
    path = new_output_dir(spark, "daily-bond-panel")
    write_month_store(panel.withColumns({"year": F.year("trd_exctn_dt"), "month": F.month("trd_exctn_dt")}), path)
    return spark.read.parquet(path).select(
        "bond_id", "trd_exctn_dt", "vwap", "last_price", "total_volume", "n_trades",
        "rating_spr", "rating_mr", "rating_fr")


PANEL_CTE = CLEAN_CTE + """,
pd AS (
  SELECT bond_id, trd_exctn_dt, sum(price * volume) / NULLIF(sum(volume), 0) AS vwap,
         arg_max(price, (exctn_time, msg_id)) AS last_price, sum(volume) AS total_volume, count(*) AS n_trades
  FROM clean WHERE price IS NOT NULL AND price > 0 AND volume > 0 GROUP BY bond_id, trd_exctn_dt),
rh AS (SELECT bond_id, rating_type, rating_date, max(rating) AS rating FROM bond_ratings GROUP BY ALL),
panel AS (
  SELECT pd.*,
    (SELECT arg_max(rating, rating_date) FROM rh WHERE rh.bond_id = pd.bond_id AND rh.rating_type = 'SPR'
       AND rh.rating_date <= pd.trd_exctn_dt) AS rating_spr,
    (SELECT arg_max(rating, rating_date) FROM rh WHERE rh.bond_id = pd.bond_id AND rh.rating_type = 'MR'
       AND rh.rating_date <= pd.trd_exctn_dt) AS rating_mr,
    (SELECT arg_max(rating, rating_date) FROM rh WHERE rh.bond_id = pd.bond_id AND rh.rating_type = 'FR'
       AND rh.rating_date <= pd.trd_exctn_dt) AS rating_fr
  FROM pd)"""

DAILY_BOND_PANEL_SQL = f"WITH {UNI_CTE}, {PANEL_CTE}\nSELECT * FROM panel"


def bond_yield_frame(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Yield to maturity of every bond-day, by bisection on the VWAP."""
    j = panel.join(universe.select("bond_id", "maturity", "coupon", "interest_frequency"), "bond_id")
    j = j.where(F.col("maturity") > F.col("trd_exctn_dt"))
    f = coupon_frequency(F.col("interest_frequency"))
    j = j.select("bond_id", "trd_exctn_dt", "vwap", "coupon", f.alias("_f"),
                 coupon_count_after(F.col("maturity"), f, F.col("trd_exctn_dt")).cast("int").alias("periods"))
    return with_yield(j, "vwap", "coupon", "_f", "periods").select(
        "bond_id", "trd_exctn_dt", "vwap", "periods", "ytm")


def _clean_and_panel(spark: SparkSession, data_dir: str):
    issues = read_table(spark, data_dir, "bond_issues")
    clean = clean_bond_trades_frame(read_table(spark, data_dir, "bond_trades"), issues)
    panel = daily_bond_panel_frame(clean, read_table(spark, data_dir, "bond_ratings"))
    return issues, clean, panel


def bond_yield_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield to maturity for every bond-day of the daily panel."""
    issues, _, panel = _clean_and_panel(spark, data_dir)
    uni = bond_universe_frame(issues)
    zero = issues.select("bond_id", "coupon_type")
    uni = uni.join(zero, "bond_id").withColumn(
        "coupon", F.when(F.col("coupon_type") == "Z", F.lit(0.0)).otherwise(F.col("coupon"))).drop("coupon_type")
    return bond_yield_frame(panel, uni)


# --------------------------------------------------------------------------- #
# Cash flows, present value, valuation
# --------------------------------------------------------------------------- #

def cashflow_schedule_frame(universe: DataFrame, issues: DataFrame) -> DataFrame:
    """Dated coupon and principal payments of every eligible bond (per 100 face)."""
    u = universe.join(issues.select("bond_id", "coupon_type"), "bond_id")
    f = coupon_frequency(F.col("interest_frequency"))
    dates = F.when(F.col("coupon_type") == "Z", F.array(F.col("maturity"))).otherwise(
        coupon_dates_after(F.col("maturity"), f, F.col("offering_date")))
    e = u.select("bond_id", "maturity", "coupon", "coupon_type", f.alias("_f"),
                 F.explode(dates).alias("pay_date"))
    cpn = F.when(F.col("coupon_type") == "Z", F.lit(0.0)).otherwise(F.col("coupon") / F.col("_f"))
    prin = F.when(F.col("pay_date") == F.col("maturity"), F.lit(100.0)).otherwise(F.lit(0.0))
    return e.select("bond_id", "pay_date", cpn.alias("coupon_amount"), prin.alias("principal"),
                    (cpn + prin).alias("cash_flow"))


def bond_cashflow_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon and principal payment schedule of every eligible bond."""
    issues = read_table(spark, data_dir, "bond_issues")
    return cashflow_schedule_frame(bond_universe_frame(issues), issues)


CASHFLOW_CTE = f"""{UNI_CTE},
cf0 AS (
  SELECT u.bond_id, u.maturity, u.coupon, i.coupon_type,
    CASE WHEN u.interest_frequency IN (1, 2, 4, 12) THEN u.interest_frequency ELSE 2 END AS f,
    u.offering_date
  FROM uni u JOIN bond_issues i ON i.bond_id = u.bond_id),
cfd AS (
  SELECT bond_id, maturity, coupon, coupon_type, f, maturity AS pay_date FROM cf0 WHERE coupon_type = 'Z'
  UNION ALL
  SELECT bond_id, maturity, coupon, coupon_type, f,
         CAST(maturity - to_months(CAST(k * 12 / f AS INTEGER)) AS DATE) AS pay_date
  FROM cf0, range(0, 1300) t(k)
  WHERE coupon_type = 'F' AND k * 12 / f <= 12 * (year(maturity) - year(offering_date) + 1)
    AND CAST(maturity - to_months(CAST(k * 12 / f AS INTEGER)) AS DATE) > offering_date),
cf AS (
  SELECT bond_id, pay_date,
    CASE WHEN coupon_type = 'Z' THEN 0.0 ELSE coupon / f END AS coupon_amount,
    CASE WHEN pay_date = maturity THEN 100.0 ELSE 0.0 END AS principal,
    (CASE WHEN coupon_type = 'Z' THEN 0.0 ELSE coupon / f END)
      + CASE WHEN pay_date = maturity THEN 100.0 ELSE 0.0 END AS cash_flow
  FROM cfd)"""

BOND_CASHFLOW_SCHEDULE_SQL = f"WITH {CASHFLOW_CTE}\nSELECT * FROM cf"


def present_value_frame(flows: DataFrame, valuation_date: _dt.date = _dt.date(2020, 6, 30),
                        rate: float = 0.05) -> DataFrame:
    """Sum of cash_flow / (1 + r)^t over flows after the valuation date, t in years of 365 days."""
    v = F.lit(valuation_date)
    f = flows.where((F.col("pay_date") > v) & F.col("cash_flow").isNotNull())
    t = F.datediff("pay_date", v) / 365.0
    return (f.groupBy("bond_id")
            .agg(F.sum(F.col("cash_flow") / F.pow(F.lit(1.0 + rate), t)).alias("pv"),
                 F.count(F.lit(1)).alias("n_flows")))


def present_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present value of each bond's remaining cash flows at a flat 5% rate on 2020-06-30."""
    return present_value_frame(bond_cashflow_schedule(spark, data_dir))


PRESENT_VALUE_SQL = f"""WITH {CASHFLOW_CTE}
SELECT bond_id, sum(cash_flow / pow(1.05, (pay_date - DATE '2020-06-30') / 365.0)) AS pv, count(*) AS n_flows
FROM cf WHERE pay_date > DATE '2020-06-30' AND cash_flow IS NOT NULL GROUP BY bond_id
"""


def bond_valuation_frame(panel: DataFrame, universe: DataFrame, issues: DataFrame) -> DataFrame:
    """Dirty price, accrued interest, yield, duration and convexity for every bond-day.

    ``panel`` has (bond_id, trd_exctn_dt, vwap, periods).  Settlement is the
    trade date.  Accrued interest runs from the previous coupon date, or the
    issue date if later, under the bond's day-count convention.  The yield
    discounts the remaining payments to the dirty price, with the first coupon
    as far away as its part of the coupon period that is left; duration and
    convexity use the same yield and times.
    """
    u = (universe.join(issues.select("bond_id", "coupon_type"), "bond_id")
         .select("bond_id", "maturity", "offering_date", "day_count",
                 F.when(F.col("coupon_type") == "Z", F.lit(0.0)).otherwise(F.col("coupon")).alias("cpn"),
                 coupon_frequency(F.col("interest_frequency")).alias("f")))
    d = panel.select("bond_id", "trd_exctn_dt", "vwap", "periods").join(u, "bond_id")
    step = (F.lit(12) / F.col("f")).cast("int")
    d = d.withColumns({"_next": F.add_months("maturity", -(F.col("periods") - 1) * step),
                       "_prev": F.add_months("maturity", -F.col("periods") * step)})
    period_days = F.datediff("_next", "_prev")
    accr = year_fraction(F.greatest("_prev", "offering_date"), F.col("trd_exctn_dt"), F.col("day_count"), period_days, F.col("f"))
    d = d.withColumns({"accrued": F.col("cpn") * F.greatest(accr, F.lit(0.0)),
                       "_w": F.try_divide(F.datediff("_next", "trd_exctn_dt").cast("double"), period_days)})
    d = with_yield(d.withColumn("dirty_price", F.col("vwap") + F.col("accrued")), "dirty_price", "cpn", "f", "periods", first="_w")
    g = 1.0 + F.col("ytm") / F.col("f")
    cf = lambda k: F.col("cpn") / F.col("f") + F.when(k == F.col("periods"), F.lit(100.0)).otherwise(0.0)
    tk = lambda k: k - 1 + F.col("_w")
    init = F.struct(F.lit(0.0).alias("tpv"), F.lit(0.0).alias("ttpv"))

    def acc(a, k):
        pv = cf(k) / F.pow(g, tk(k))
        return F.struct((a["tpv"] + tk(k) * pv).alias("tpv"), (a["ttpv"] + tk(k) * (tk(k) + 1) * pv).alias("ttpv"))

    d = d.withColumn("_s", F.aggregate(F.sequence(F.lit(1), F.col("periods")), init, acc))
    mac = F.try_divide(F.col("_s.tpv"), F.col("dirty_price")) / F.col("f")
    return d.select("bond_id", "trd_exctn_dt", "day_count", F.col("vwap").alias("clean_price"), "accrued", "dirty_price", "ytm",
                    mac.alias("macaulay_duration"), (mac / g).alias("modified_duration"),
                    (F.try_divide(F.col("_s.ttpv"), F.col("dirty_price")) / (F.col("f") * F.col("f")) / (g * g))
                    .alias("convexity"))


def bond_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation measures of every bond-day under its day-count convention."""
    issues = read_table(spark, data_dir, "bond_issues")
    return bond_valuation_frame(bond_yield_panel(spark, data_dir), bond_universe_frame(issues), issues)


def bond_monthly_returns_frame(panel: DataFrame, universe: DataFrame, issues: DataFrame) -> DataFrame:
    """Monthly total return from month-end prices, accrued interest and coupons paid.

    Month-end price is the last price of the bond's last trading day of the
    month; accrued interest at that day follows the day-count convention;
    coupons paid after the previous month-end day and up to this one count
    as income.  Returns need the immediately preceding calendar month.  A
    rating-group average (S&P rating at month end) is put on every row.
    """
    me = (panel.groupBy("bond_id", F.trunc("trd_exctn_dt", "month").alias("month"))
          .agg(F.max_by(F.struct("trd_exctn_dt", "last_price", "rating_spr"), "trd_exctn_dt").alias("_e"))
          .select("bond_id", "month", F.col("_e.trd_exctn_dt").alias("day"),
                  F.col("_e.last_price").alias("price"), F.col("_e.rating_spr").alias("rating")))
    u = (universe.join(issues.select("bond_id", "coupon_type"), "bond_id")
         .select("bond_id", "maturity", "offering_date", "day_count",
                 F.when(F.col("coupon_type") == "Z", F.lit(0.0)).otherwise(F.col("coupon")).alias("cpn"),
                 coupon_frequency(F.col("interest_frequency")).alias("f")))
    me = me.join(u, "bond_id").where(F.col("day") < F.col("maturity"))
    step = (F.lit(12) / F.col("f")).cast("int")
    n = coupon_count_after(F.col("maturity"), F.col("f"), F.col("day"))
    nxt = F.add_months("maturity", -(n - 1) * step)
    prev = F.greatest(F.add_months("maturity", -n * step), F.col("offering_date"))
    accr = year_fraction(prev, F.col("day"), F.col("day_count"), F.datediff(nxt, prev), F.col("f"))
    me = me.withColumn("accrued", F.col("cpn") * accr)
    w = Window.partitionBy("bond_id").orderBy("month")
    adjacent = F.lag("month").over(w) == F.add_months("month", -1)
    me = me.withColumns({"_pday": F.when(adjacent, F.lag("day").over(w)),
                         "_pval": F.when(adjacent, F.lag("price").over(w) + F.lag("accrued").over(w))})
    # coupons paid in (previous month-end day, this one]: difference of remaining coupon counts
    left_before = coupon_count_after(F.col("maturity"), F.col("f"), F.col("_pday"))
    left_now = coupon_count_after(F.col("maturity"), F.col("f"), F.col("day"))
    me = me.withColumn("coupon_paid", F.when(F.col("_pday").isNotNull(),
                                             (left_before - left_now) * F.col("cpn") / F.col("f")))
    ret = F.try_divide(F.col("price") + F.col("accrued") + F.col("coupon_paid"), F.col("_pval")) - 1.0
    out = me.select("bond_id", "month", "price", "accrued", "coupon_paid", "rating", ret.alias("ret"))
    grp = Window.partitionBy("month", "rating")
    return out.withColumn("rating_avg_ret", F.avg("ret").over(grp))


def bond_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bond total returns with rating-group averages."""
    issues, _, panel = _clean_and_panel(spark, data_dir)
    return bond_monthly_returns_frame(panel, bond_universe_frame(issues), issues)
