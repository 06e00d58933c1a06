"""Input conventions shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_id(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """``rows`` reduced to the id and the named columns, with every id once.

    Rows without an id cannot be named in a result and are left out.  Rows that
    share an id are one item, for which the greatest row counts.  Looking for
    shared ids reads the id column only; the wide columns are shuffled only if
    there are any.
    """
    rows = rows.select(key, *columns).where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")


def rank_within(rows: DataFrame, keys: list[str], draw: str, *ties: str) -> DataFrame:
    """``rows`` with ``nth``, counting from 1 in each group of ``keys`` by the unsigned hash ``draw``, then ``ties``.

    A group is ranked in 256 slices of its hashes and the slices' counts are
    added up, so that a group holding much of the table is not sorted in one
    task.  ``keys`` must not be null.
    """
    sliced = rows.withColumn("slice", F.shiftrightunsigned(draw, 56))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*keys, "slice").count().select(
        *keys, "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(draw, *ties))
    numbered = sliced.withColumn("inside", inside).join(before, [*keys, "slice"])
    return numbered.withColumn("nth", F.col("before") + F.col("inside")).drop("slice", "inside", "before")
