"""Storage jobs for trade reports: a month-partitioned store, pruned month
scans, schema-evolving reads, a named catalog table, incremental month
ingestion and month reprocessing, plus a year-sliced database pull.

All writes go to folders the caller names or to fresh folders of the shared
location (``spark.checkpoint.dir``); nothing is written next to the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir, shared_dir
from ..sources import store
from ..sources.tables import SCHEMAS, read_table
from .bonds import clean_bond_trades_frame

STORE_COLUMNS = ("msg_id", "bond_id", "trd_exctn_dt", "trc_st", "rptd_pr", "entrd_vol_qt", "year", "month")
ALL_MONTHS_2020 = tuple((2020, m) for m in range(1, 13))


def write_trade_store(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write every trade report, repeats kept, as a store partitioned by year and zero-padded month."""
    path = path or new_output_dir(spark, "trade-store")
    store.write_month_store(read_table(spark, data_dir, "bond_trades"), path, sort_within=["trd_exctn_dt"])
    return path


def partitioned_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trade reports partitioned by year/month and read the whole store back."""
    path = write_trade_store(spark, data_dir)
    return store.read_month_store(spark, path, SCHEMAS["bond_trades"]).select(*STORE_COLUMNS)


PARTITIONED_TRADE_STORE_SQL = """
SELECT msg_id, bond_id, trd_exctn_dt, trc_st, rptd_pr, entrd_vol_qt, year, month FROM bond_trades
"""


def count_months(spark: SparkSession, path: str, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Rows and distinct bonds of the listed months, reading only their partitions."""
    d = store.read_month_store(spark, path, SCHEMAS["bond_trades"]).where(store.months_predicate(months))
    return (d.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("bond_id").alias("n_bonds")))


def scan_partitioned_months(spark: SparkSession, data_dir: str,
                            months: Sequence[tuple[int, int]] = ALL_MONTHS_2020) -> DataFrame:
    """Store the trade reports, then count the chosen months with partition pruning."""
    return count_months(spark, write_trade_store(spark, data_dir), months)


SCAN_PARTITIONED_MONTHS_SQL = """
SELECT year, month, count(*) AS n_rows, count(DISTINCT bond_id) AS n_bonds
FROM bond_trades WHERE year = 2020 GROUP BY year, month
"""


def evolving_month_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per month: rows, rows with a settlement-days value and special-trade rows.

    Files written before a column existed read as null in that column
    (schemas are merged across files).
    """
    d = store.read_month_store(spark, path, merge_schema=True)
    if "days_to_sttl_ct" not in d.columns:
        d = d.withColumn("days_to_sttl_ct", F.lit(None).cast("int"))
    if "spcl_trd_fl" not in d.columns:
        d = d.withColumn("spcl_trd_fl", F.lit(None).cast("string"))
    return (d.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("days_to_sttl_ct").alias("n_sttl"),
                 F.count(F.when(F.col("spcl_trd_fl") == "Y", 1)).alias("n_special")))


def publish_table(df: DataFrame, name: str, location_root: str | None = None) -> str:
    """Save ``df`` as the catalog table ``name`` (db.table), replacing any earlier version.

    Each publication writes a fresh folder under the shared location and
    points the catalog entry at it, so a reader never sees a half-replaced
    table and a publication interrupted before the catalog update leaves the
    previous version in place.  While the columns stay the same the entry is
    only pointed elsewhere; with other columns it is dropped and made anew.
    Returns the new data folder.
    """
    spark = df.sparkSession
    root = location_root or shared_dir(spark)
    if "." in name:
        db = name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
    path = new_output_dir(spark, name.replace(".", "-"))
    df.write.parquet(path)
    fields = lambda d: [(f.name, f.dataType) for f in d.schema]
    if spark.catalog.tableExists(name) and fields(spark.table(name)) == fields(df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return path
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return path


def named_dataset_publish(spark: SparkSession, data_dir: str, name: str = "bonds.clean_trades") -> DataFrame:
    """Publish cleaned trades under a catalog name and read them by name from another session."""
    clean = clean_bond_trades_frame(read_table(spark, data_dir, "bond_trades"),
                                    read_table(spark, data_dir, "bond_issues"))
    publish_table(clean, name)
    reader = spark.newSession()
    return reader.table(name).select("msg_id", "bond_id", "trd_exctn_dt", "price", "volume")


def ingest_trade_months(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Append to a month store only the months it lacks; returns the store's full contents."""
    return store.ingest_new_months(spark, source, target_path, SCHEMAS["bond_trades"])


def dedupe_and_drop_dealer_buys(df: DataFrame) -> DataFrame:
    """One row per report id, without dealer buy-side reports (the month rewrite of reprocessing)."""
    return df.dropDuplicates(["msg_id"]).where(
        ~F.coalesce((F.col("cntra_mp_id") == "D") & (F.col("rpt_side_cd") == "B"), F.lit(False)))


def reprocess_trade_months(spark: SparkSession, table_path: str, first: tuple[int, int],
                           last: tuple[int, int]) -> DataFrame:
    """Rewrite the store's months in [first, last] with repeats collapsed and dealer buys removed."""
    return store.reprocess_months(spark, table_path, first, last, dedupe_and_drop_dealer_buys,
                                  SCHEMAS["bond_trades"])


def year_slices(date_col: str, years: Iterable[int]) -> list[str]:
    """SQL conditions that each row of a table meets exactly one of, cut at the turns of ``years``."""
    turns = [f"'{y}-01-01'" for y in sorted(set(years))[1:]]
    slices = [" AND ".join([f"{date_col} {sign} {turn}" for sign, turn in ((">=", a), ("<", z)) if turn]) for a, z in zip([None, *turns], [*turns, None])]
    return [s or f"{date_col} IS NOT NULL" for s in slices] + [f"{date_col} IS NULL"]


def pull_sql_by_year(spark: SparkSession, url: str, table: str, date_col: str, years: Iterable[int],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Load a database table as a DataFrame, one year per partition.

    Each year becomes one ``predicates`` entry, so the pull runs as parallel
    tasks and no single query returns the whole table; the predicates are
    evaluated by the database.  The first and last year also take all earlier
    and later rows, and rows without a date are a partition of their own.
    """
    return spark.read.jdbc(url, table, predicates=year_slices(date_col, years), properties=properties or {})
