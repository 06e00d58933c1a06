"""Fixed-width text records: numbered lines and typed field slicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file with their 1-based position (``line_no``, ``line``).

    Positions come from each partition's row index plus the row count of the
    partitions before it (a tiny per-partition table), so no single task has
    to see every line.
    """
    t = spark.read.text(path).select(F.spark_partition_id().alias("_p"),
                                     F.monotonically_increasing_id().alias("_id"),
                                     F.col("value").alias("line"))
    counts = t.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    t = t.join(F.broadcast(offsets), "_p")
    idx = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return t.select((F.coalesce("_off", F.lit(0)) + idx + 1).alias("line_no"), "line")


def slice_fields(lines: DataFrame, layout: Sequence[tuple[str, int, int, str]], line_col: str = "line",
                 keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Cut each line into typed fields by 1-based inclusive character positions.

    A field is the substring cast to its integer type when it is all digits
    (leading zeros allowed); anything else, or a field past the end of the
    line, gives null.
    """
    cols = []
    for name, start, end, typ in layout:
        width = end - start + 1
        raw = F.substring(F.col(line_col), start, width)
        ok = (F.length(F.col(line_col)) >= end) & raw.rlike(r"^[0-9]+$")
        cols.append(F.when(ok, raw.try_cast(typ)).alias(name))
    return lines.select(*keep, *cols)
