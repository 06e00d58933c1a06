"""Removal of lines that many documents share, decided on line hashes alone.

Hashes of the lines are range-partitioned and sorted by document; the first
document met for a hash owns the line, and later ones lose it.  What
comes back is a bitmap of the lines to keep for each document, 64 lines to a
number, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from .common import one_row_per_id

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A hash holding more lines than this share of all lines (and than LEAST_HOT) is decided from counts
#: instead of being sorted in one task.  At most 1 / HOT_SHARE hashes do, which bounds what is broadcast.
HOT_SHARE, LEAST_HOT = 1e-5, 1000

SHARED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
decided AS (
    SELECT doc_id, place, line, owner IS NOT NULL AND doc_id < owner AS dropped
    FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM decided GROUP BY doc_id
"""


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, place, a, b) for every line that is long enough; a and b are 128 bits of its key."""
    lines = docs.select("doc_id", F.posexplode(_lines()).alias("place", "line"))
    key = F.translate(F.btrim("line", F.lit(" \t\n\x0b\f\r")), _UPPER, _LOWER)
    keyed = lines.select("doc_id", "place", key.alias("key")).where(F.length("key") >= min_chars)
    return keyed.select("doc_id", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


def dropped_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """(doc_id, place) of the lines that a document with a larger id owns."""
    key = ["a", "b"]
    least = max(LEAST_HOT, int(hashes.count() * HOT_SHARE))
    hot = materialize(hashes.groupBy(*key).count().where(F.col("count") > least).select(*key), "hot-lines")
    owners = (hashes.join(F.broadcast(hot), key).select(*key, "doc_id").distinct()
              .groupBy(*key).agg(F.max("doc_id").alias("owner"), F.count("*").alias("n_docs")))
    from_counts = (hashes.join(F.broadcast(owners), key)
                   .where((F.col("n_docs") >= min_docs) & (F.col("doc_id") < F.col("owner"))))
    in_order = Window.partitionBy(*key).orderBy(F.desc("doc_id"))
    streamed = (hashes.join(F.broadcast(hot), key, "left_anti").repartitionByRange(*key)
                .withColumn("nth", F.dense_rank().over(in_order))
                .withColumn("n_docs", F.last("nth").over(in_order.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
                .where((F.col("n_docs") >= min_docs) & (F.col("nth") > 1)))
    return from_counts.select("doc_id", "place").unionByName(streamed.select("doc_id", "place"))


def _bitmaps(dropped: DataFrame) -> DataFrame:
    """(doc_id, dropped array<bigint>): bit p % 64 of number p // 64 is set if line p goes; trailing zeros are left off."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("place") % 64).cast("int"))
    numbers = dropped.groupBy("doc_id", F.floor(F.col("place") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits"))
    sparse = numbers.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("sparse"))

    def with_gap(x, i):
        before = F.when(i == 0, F.lit(-1)).otherwise(F.get("sparse", i - 1)["at"])
        return F.concat(F.array_repeat(F.lit(0).cast("bigint"), x["at"] - before - 1), F.array(x["bits"]))

    return sparse.select("doc_id", F.flatten(F.transform("sparse", with_gap)).alias("dropped"))


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, dropped): the documents that lose lines, each with its bitmap.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  Keys of at least ``min_chars`` code points found in at least
    ``min_docs`` documents stay only in the largest doc_id holding them.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    return _bitmaps(dropped_lines(materialize(_line_hashes(docs, min_chars), "line-hashes"), min_docs))


def shared_lines_frame(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row per document: its lines, the lines dropped, the kept text and that text's digest.

    A null or empty text is one empty line.  Rows without a doc_id are left
    out; rows sharing one are one document (its greatest text).  No rows give
    no rows, and other columns are ignored.
    """
    docs = one_row_per_id(docs, "doc_id", "text")
    joined = docs.join(line_keep_bitmaps(docs, min_chars, min_docs), "doc_id", "left").withColumn("lines", _lines())

    def stays(line, i):
        number = F.coalesce(F.get("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.call_function("getbit", number, i % 64) == 0

    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    text = joined.select("doc_id", F.size("lines").cast("bigint").alias("n_lines"), kept.alias("kept"))
    return text.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.array_join("kept", "\n").alias("kept_text"))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boilerplate lines removed from every document that does not own them."""
    out = shared_lines_frame(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
