"""Month-partitioned Parquet stores and small file sinks.

A store is a folder with one sub-folder per ``year=YYYY/month=MM``.  Months
are written zero-padded (``month=01``) and read back as integers.  All writes
go through Spark's commit protocol; partition replacement uses dynamic
partition overwrite, which swaps whole partitions at job commit, so a job
stopped half-way leaves either the old or the new content of a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_output_dir

PARTITION_COLS = ("year", "month")


def _padded(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))


def write_month_store(df: DataFrame, path: str, mode: str = "errorifexists",
                      sort_within: Sequence[str] | None = None) -> None:
    """Write ``df`` (with int ``year``/``month`` columns) as a month-partitioned store.

    Rows are clustered by partition first so each task writes few files, and
    adaptive execution splits large months over several tasks; an
    optional sort within partitions keeps row-group statistics tight for
    later filter pushdown.
    """
    out = _padded(df).hint("rebalance", *PARTITION_COLS)
    if sort_within:
        out = out.sortWithinPartitions(*PARTITION_COLS, *sort_within)
    out.write.mode(mode).partitionBy(*PARTITION_COLS).parquet(path)


def store_schema(data_schema: T.StructType) -> T.StructType:
    """Schema of a store read: the data columns followed by int partition columns."""
    fields = [f for f in data_schema.fields if f.name not in PARTITION_COLS]
    return T.StructType(fields + [T.StructField("year", T.IntegerType()),
                                  T.StructField("month", T.IntegerType())])


def read_month_store(spark: SparkSession, path: str, data_schema: T.StructType | None = None,
                     merge_schema: bool = False) -> DataFrame:
    """Read a store; partition columns come back as integers.

    With ``merge_schema`` the file schemas are unioned, so files written
    before a column was added read as null in that column.
    """
    reader = spark.read.option("basePath", path)
    if data_schema is not None:
        reader = reader.schema(store_schema(data_schema))
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def months_predicate(months: Iterable[tuple[int, int]]):
    """OR of (year = y AND month = m) terms; on partition columns this prunes directories."""
    cond = None
    for y, m in months:
        c = (F.col("year") == int(y)) & (F.col("month") == int(m))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def month_range_predicate(first: tuple[int, int], last: tuple[int, int]):
    """Partition predicate for an inclusive (year, month) range."""
    k = F.col("year") * 12 + F.col("month")
    return k.between(first[0] * 12 + first[1], last[0] * 12 + last[1])


def overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace exactly the (year, month) partitions present in ``df``; others stay untouched."""
    out = _padded(df).hint("rebalance", *PARTITION_COLS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(*PARTITION_COLS).parquet(path)


def replace_months(df: DataFrame, path: str, first: tuple[int, int] | None = None, last: tuple[int, int] | None = None) -> None:
    """Make the months from ``first`` to ``last`` hold exactly ``df``; without bounds, the whole store.

    Months that had rows and have none in ``df`` are overwritten with no rows,
    one by one, as a partition overwrite passes over them.  ``df`` must not
    read the store itself.
    """
    overwrite_partitions(df, path)
    spark = df.sparkSession
    had = read_month_store(spark, path, df.schema)
    if first and last:
        had = had.where(month_range_predicate(first, last))
    none = df.drop(*PARTITION_COLS).limit(0)
    for year, month in had.select(*PARTITION_COLS).distinct().join(df.select(*PARTITION_COLS).distinct(), [*PARTITION_COLS], "left_anti").collect():
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path.rstrip('/')}/year={year}/month={month:02d}")


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (year, month) partitions that hold rows."""
    return read_month_store(spark, path).select(*PARTITION_COLS).distinct()


def ingest_new_months(spark: SparkSession, source: DataFrame, target_path: str,
                      data_schema: T.StructType) -> DataFrame:
    """Append only the source months that the target does not hold yet.

    Months already stored are never touched, even if the source has more
    rows for them, so a rerun adds nothing.  New months are written with
    dynamic partition overwrite: a partition appears whole at job commit, and
    after an interrupted run the next run writes the missing months only.
    """
    # the few stored months are looked up first, so that the write does not read the target and rows move once
    have = stored_months(spark, target_path)
    have = spark.createDataFrame(have.collect(), have.schema)
    overwrite_partitions(source.join(F.broadcast(have), list(PARTITION_COLS), "left_anti"), target_path)
    return read_month_store(spark, target_path, data_schema)


def reprocess_months(spark: SparkSession, table_path: str, first: tuple[int, int], last: tuple[int, int],
                     transform, data_schema: T.StructType) -> DataFrame:
    """Rewrite only the partitions of an inclusive month range after ``transform``.

    The range is read with partition pruning, transformed, staged in the
    shared folder (which also cuts lineage from the table being replaced) and
    swapped in month by month; a month that keeps no row has none afterwards.
    Partitions outside the range are not read or written, and a rerun with the
    same range gives the same table as long as ``transform`` is idempotent.
    """
    part = read_month_store(spark, table_path, data_schema).where(month_range_predicate(first, last))
    staging = new_output_dir(spark, "reprocess-staging")
    transform(part).write.parquet(staging)
    replace_months(spark.read.parquet(staging), table_path, first, last)
    return read_month_store(spark, table_path, data_schema)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, one folder of part files."""
    df.write.option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line, read with a declared schema (no inference pass)."""
    return spark.read.option("header", True).schema(schema).csv(path)


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared location and read it back.

    Cuts the lineage (a lost executor then recomputes from the written files,
    not from the raw input) and leaves the table for other jobs to read.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)
